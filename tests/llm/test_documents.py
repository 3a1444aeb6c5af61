"""Operators on documents against brute force on small built rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import decontaminate, language_model, near_duplicates, quality, sharding

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words int"
SPACES = " \t\n\x0b\x0c\r"


def words_of(text):
    return re.findall(f"[^{SPACES}]+", text or "")


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}{rng.choice(['', '', ',', '.'])}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: prose, exact and near copies, repeated lines, nulls and very short texts."""
    rng = random.Random(3)
    rows = [prose(rng, rng.choice([3, 60, 200, 900])) for _ in range(60)]
    for k in range(12):
        words = rows[k + 10].split()
        for _ in range(1 + len(words) // 80):
            words[rng.randrange(len(words))] = "edited"
        rows.append(" ".join(words))
    return [*rows, *rows[:5], rows[1] + " " + rows[2], None, None, "", "!!", "!!", "a", "A", "same line\n" * 40,
            "a b c " * 30 + "\r\x0b\x85é", prose(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A column that clashes with names the operators use inside.
    return spark.createDataFrame([(k, t, "en", f"s{k % 3}" if k % 7 else None, 0, 1) for k, t in enumerate(texts)], SCHEMA)


def test_measures_match_brute_force(docs, texts):
    found = {r["doc_id"]: r for r in quality.judge(
        docs, {"doc_id": F.col("doc_id")}, F.col("text"), F.col("source")).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + j for i, w in enumerate(windows) if w in often for j in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert [found[k][m] for m in quality.MEASURES] + [found[k]["base_failed"]] == [
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in quality.SYMBOLS),
            len(lines) - len(set(lines)), len(covered), failed]


def test_a_bad_host_loses_its_good_documents_and_a_small_one_does_not(spark):
    good, bad = " ".join(f"x{k}" for k in range(80)), "too short"
    rows = [(k, bad if k % 10 else good, "en", "bad", 0, 1) for k in range(100)]
    rows += [(100 + k, good, "en", f"fine{k % 20}", 0, 1) for k in range(400)]
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(100, 500))


def test_short_hashes_do_not_repeat_words(docs, texts, monkeypatch):
    """In a very long text the packed hashes are short; here they are short in every text."""
    monkeypatch.setattr(quality, "_WINDOWS", quality._WINDOWS.replace("4611686018427387904", "1048576"))
    test_measures_match_brute_force(docs, texts)


def test_a_host_with_one_document_is_not_judged_by_its_symbols(spark):
    good, symbols = " ".join(f"x{k}" for k in range(80)), " ".join(f"x{k}#" for k in range(80))
    rows = [(k, symbols if k % 10 == 0 else good, "en", f"host{k}", 0, 1) for k in range(300)]
    rows += [(1000 + k, symbols, "en", "bad", 0, 1) for k in range(200)] + [(2000 + k, good, "en", "fine", 0, 1) for k in range(200)]
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {*range(300), *range(2000, 2200)}


def test_columns_may_have_the_names_used_inside(spark):
    good = " ".join(f"x{k}" for k in range(80))
    names = ["key", "host", "row", "class_id", "root", "text_key", "chosen", "_key", "_part", "part", "shard", "kept", "found"]
    df = spark.createDataFrame([(k, good + f" {k} {k}" * k, "s", *range(len(names))) for k in range(3)],
                               ["doc_id", "text", "source", *names])
    items = spark.createDataFrame([(1, "nothing of this kind is in there")], "item_id bigint, text string")
    for kept in (quality.keep_good(df), near_duplicates.keep_one_per_class(df), decontaminate.drop_contaminated(df, items)):
        assert kept.columns == df.columns and kept.where("class_id = 3 and _key = 7").count() == kept.count() > 0
    placed = sharding.histogram_sort(df, sharding.hex_key(F.col("doc_id")), F.lit(1), shards=2)
    assert placed.columns == [c for c in df.columns if c != "shard"] + ["shard", "slot"]
    assert placed.where("_part = 8").count() == 3


def test_a_chain_of_slightly_similar_texts_stays_in_small_nodes(spark):
    words = prose(random.Random(11), 30_000, 10_000).split()
    rows = [(k, " ".join(words[50 * k:50 * k + 200])) for k in range(500)]  # neighbours share 3 words in 5
    df = spark.createDataFrame(rows, "text_key bigint, text string")
    texts = df.select("text_key", F.col("text_key").alias("first_id"), F.lit(1).alias("copies"), F.length("text").alias("chars"))
    for depth in (near_duplicates.FULL_DEPTH, 4):
        found = near_duplicates.candidates(near_duplicates.forest_nodes(df, depth), texts)
        nodes = found.select(F.explode("cells").alias("c")).groupBy("c.tree", "c.node").count()
        assert (nodes.agg(F.max("count")).first()[0] or 0) <= 6


def test_paths_are_shortened_until_enough_links_are_found(spark):
    """With few trees whole paths miss half of the links; their similarities give that away."""
    rng, rows = random.Random(12), []
    for k in range(150):
        words = prose(rng, 200, 10_000).split()
        rows.append((2 * k, " ".join(words)))
        for at in (30, 90, 150):
            words[at] = "edited"
        rows.append((2 * k + 1, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    for recall, least, most in ((0.0, 40, 110), (0.95, 138, 150)):
        found = near_duplicates.near_duplicate_classes(df, target_recall=recall, trees=3).collect()
        assert least <= sum(r["class_id"] != r["doc_id"] for r in found) <= most
        assert max(r["n_links"] for r in found) == 1


def test_near_duplicates_match_brute_force(docs, texts):
    def shingles(text):
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    links, parent = Counter(), list(range(len(texts)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for a, b in combinations(range(len(texts)), 2):
        union = len(sets[a] | sets[b])
        if texts[a] is not None and texts[a] == texts[b] or union and len(sets[a] & sets[b]) >= 0.8 * union:
            links[a] += 1
            links[b] += 1
            parent[max(root(a), root(b))] = min(root(a), root(b))
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {k: (root(k), links[k]) for k in range(len(texts))}


def test_one_document_of_each_class_stays_with_all_columns(docs, texts):
    twice = docs.unionByName(docs.where("doc_id < 3"))
    kept = near_duplicates.keep_one_per_class(twice)
    assert kept.columns == docs.columns
    ids = sorted(r["doc_id"] for r in kept.collect())
    classes = {r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert ids == sorted(classes)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(5)
    base = prose(rng, 300).split()
    rows = []
    for k in range(60):
        words = list(base)
        words[rng.randrange(300)] = f"edit{k}"
        rows.append((k, " ".join(words), "en", "s", 0, 1))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 13)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 59)}


def test_links_are_counted_once_with_more_blocks_than_texts(spark, monkeypatch):
    # So many texts that some share a block while others are empty.
    base = prose(random.Random(6), 300)
    rows = [(k, f"{base} end{k}", "en", "s", 0, 1) for k in range(12)]
    monkeypatch.setattr(near_duplicates, "BLOCK_CHARS", len(base) * 3 // 4)
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["class_id"], r["n_links"]) for r in found] == [(0, 11)] * 12


def test_different_texts_with_null_or_repeated_ids_all_stay(spark):
    rng = random.Random(8)
    texts = [prose(rng, 100) for _ in range(6)]
    rows = list(zip([None, None, 1, 1, 2, None], texts)) + [(None, texts[0] + " end"), (3, texts[4] + " end")]
    kept = near_duplicates.keep_one_per_class(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = sorted((r["doc_id"] or 0, texts.index(r["text"].removesuffix(" end"))) for r in kept)
    assert found == [(0, 0), (0, 1), (0, 5), (1, 2), (1, 3), (2, 4)]


def test_benchmark_items_are_found_inside_long_documents(spark, docs):
    rng = random.Random(9)
    items = [prose(rng, n, 10_000) for n in (3, 14, 40, 200)] + [None, "..."]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    long = prose(rng, 5_000)
    changed = items[2].split()
    changed[0] = "changed"
    half = " ".join(items[3].split()[:100])
    rows = [(1000 + k, f"{long}\n{t.upper()} {long}", "en", "s", 0, 1) for k, t in enumerate([*items[:4], " ".join(changed), half])]
    all_docs = docs.unionByName(spark.createDataFrame(rows, SCHEMA))
    pairs = decontaminate.contained_items(all_docs, table)
    ids = all_docs.select("doc_id", decontaminate.text_key_of(F.col("text")).alias("text_key")).join(pairs, "text_key")
    assert {(r["doc_id"], r["item_id"]) for r in ids.collect()} == {(1000, 0), (1001, 1), (1002, 2), (1003, 3), (1004, 2)}
    kept = decontaminate.drop_contaminated(all_docs, table, min_item_words=1)
    assert kept.columns == docs.columns and kept.count() == docs.count() + 1
    # An item of three words is no reason to drop a document unless asked for.
    assert decontaminate.drop_contaminated(all_docs, table).count() == docs.count() + 2


def test_shards_are_near_equal_and_slots_gapless(spark):
    # One key holds a third of the rows.
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id")).alias("k"),
                                    (F.col("id") % 50 + 1).alias("size"))
    placed = sharding.histogram_sort(rows, sharding.hex_key(F.col("k"), F.col("id")), F.col("size"), shards=9).collect()
    assert len(placed) == 6000
    total = sum(r["size"] for r in placed)
    order = []
    for shard in range(9):
        own = sorted((r for r in placed if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 9) <= 0.01 * total / 9 + 100
        order += [(r["k"] % (1 << 64), r["id"]) for r in own]
    assert order == sorted(order)


def test_likelihoods_match_the_counts_and_beat_them(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "HELD_WORDS", 200)  # the rest goes through the join
    lower = [[w.lower() for w in re.findall(rb"[^\x20\x09-\x0d]+", (t or "").encode())] for t in texts]
    held = [zlib.crc32(str(k).encode()) % 5 == 1 for k in range(len(texts))]
    counts = Counter(w for k, ws in enumerate(lower) if not held[k] for w in [*ws, None])
    total = sum(counts.values())
    found = {r["doc_id"]: r for r in language_model.score_documents(docs).collect()}
    assert len(found) == len(texts)
    for k, ws in enumerate(lower):
        tokens, row = [*ws, None], found[k]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            held[k], len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)
        assert row["score"] < 0


def test_held_out_text_is_likelier_under_the_network(spark, data_dir):
    rows = language_model.document_likelihoods(spark, f"{data_dir}/sf0.01").where("held_out").collect()
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert quality.keep_good(none).count() == 0
    assert near_duplicates.keep_one_per_class(none).count() == 0
    assert decontaminate.drop_contaminated(none, items).count() == 0
    assert language_model.score_documents(none).count() == 0
    assert sharding.histogram_sort(none, sharding.hex_key(F.col("doc_id")), F.col("n_chars")).count() == 0
