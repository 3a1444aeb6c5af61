"""Filter audit, resampling and near-duplicate vectors against brute force on small built rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from reelhouse.llm import filter_audit, resampling, vector_duplicates


@pytest.fixture(scope="module")
def texts():
    """Made-up documents of all lengths, with copies, capitals, symbols, nulls and words beyond ASCII."""
    rng = random.Random(8)
    rows = []
    for k in range(90):
        vocabulary = rng.choice([5, 60, 5000])
        words = [rng.choice(["w", "W", "É", "w", "w"]) + str(rng.randrange(vocabulary)) for _ in range(rng.choice([3, 190, 260]))]
        rows.append(rng.choice([" ", "\n", "\x0b"]).join(words) + rng.choice(["", "", " a|b", " 5%", ";x\x85y\xa0z"]))
    return [*rows, *rows[:20], None, "", None, rows[3], "x " * 40_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # ``digest`` and ``score`` clash with names used inside.
    return spark.createDataFrame([(k, t, ["en", "fr", None][k % 3], k, 1) for k, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, digest int, score int")


def test_audit_matches_every_order_applied_one_by_one(spark, docs, texts):
    labels = {k: (k % 2, k % 5 == 0) for k in range(0, len(texts), 2)}
    table = spark.createDataFrame([(k, q, int(t)) for k, (q, t) in labels.items()] + [(None, 1, 1), (4, None, None)],
                                  "doc_id bigint, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit(docs, table).collect()}
    fails = []
    for k, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({c for c, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": text in [t or "" for t in texts[:k]]}.items() if failed})
    expected, totals = {}, Counter()
    for part, k3 in (("en", 0), ("fr", 1), ("", 2)):
        for order in permutations("ABCDE"):
            left = list(range(k3, len(texts), 3))
            gone = []
            for step, c in enumerate(order, 1):
                out = [k for k in left if c in fails[k]]
                left = [k for k in left if c not in fails[k]]
                totals[part, c] += len(out)
                expected[part, "".join(order), step] = (
                    len(left), len(out), sum(c in fails[k] for k in gone),
                    sum(fails[k] == {c} for k in range(k3, len(texts), 3)),
                    sum(labels.get(k, (0, 0))[0] for k in out), sum(labels.get(k, (0, 0))[1] for k in out), c)
                gone += out
    assert found == {k: (*v[:6], totals[k[0], v[6]]) for k, v in expected.items()}


def test_audit_of_repeated_and_missing_ids(spark):
    """Rows that share an id are no copies of each other, and rows without one are no copies at all."""
    text = " ".join(f"w{k}" for k in range(300))
    rows = [(5, text), (5, text), (6, text), (6, text), (None, text)]
    df = spark.createDataFrame([(k, t, "en") for k, t in rows], "doc_id bigint, text string, lang string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    first = filter_audit.audit(df, none).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"], first["shapley"]) == (3, 2, 240)
    assert filter_audit.audit(df.limit(0), none).count() == 0


def test_draw_matches_plain_counting(spark, docs, texts):
    target = ["w1 w2 w3 w1", "w7 É5 and w9", None]
    found = {r["doc_id"]: tuple(r)[1:] for r in resampling.resample(
        docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}

    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    corpus, wanted = (Counter(b for t in some for b in features(t)[1]) for some in (texts, target))
    rows, eligible = {}, []
    for k, text in enumerate(texts):
        n, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10000)
                                            / ((corpus[b] + 1) * (wanted.total() + 10000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
        if n >= 20:
            eligible.append((-rows[k][2], k))
    ranks = {k: rank for rank, (_, k) in enumerate(sorted(eligible)[:25 * len(eligible) // 100], 1)}
    assert ranks and found == {k: (*row, ranks.get(k)) for k, row in rows.items()}


def test_draw_of_odd_tables(spark, docs):
    nothing = docs.limit(0)
    assert resampling.resample(nothing, nothing).count() == 0
    same = spark.createDataFrame([(1, "one two " * 20)] * 8 + [(None, None)], "doc_id bigint, text string")
    assert sorted(r["rank"] or 0 for r in resampling.resample(same, nothing).collect()) == [0] * 7 + [1, 2]


def vectors_like_these():
    """Made-up vectors: loners, tight and loose groups, a chain, copies and unusable ones."""
    rng = np.random.default_rng(5)
    rows = [*rng.standard_normal((300, 16))]
    for spread, size in ((0.02, 60), (0.25, 60), (0.3, 40)):
        rows += [*(rng.standard_normal(16) + spread * rng.standard_normal((size, 16)))]
    turn = np.arange(12) * 0.4
    rows += [*np.stack([np.cos(turn), np.sin(turn), *np.zeros((14, 12))], axis=1)]
    rows = [np.float32(r).tolist() for r in rows]
    rows += [rows[0], rows[0], (2 * np.float32(rows[1])).tolist(), [1.0, 2.0], [2.0, 4.0]]
    return rows + [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15]


@pytest.mark.parametrize("block", [1000, 7])
def test_vector_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rows = vectors_like_these()
    table = spark.createDataFrame([(k, v, 0) for k, v in enumerate(rows)], "vec_id bigint, embedding array<float>, key int")
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_duplicates.vector_groups(table, recall=1 - 1e-7).collect()}
    usable = [k for k, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    links, group = {k: set() for k in range(len(rows))}, list(range(len(rows)))
    for a in usable:
        for b in usable:
            if a < b and len(rows[a]) == len(rows[b]):
                x, y = np.array(rows[a]), np.array(rows[b])
                if x @ y >= 0.9 * math.sqrt(x @ x) * math.sqrt(y @ y):
                    links[a].add(b)
                    links[b].add(a)
    for _ in rows:
        group = [min([group[k], *(group[o] for o in links[k])]) for k in range(len(rows))]
    assert found == {k: (len(links[k]), group[k], group[k] == k) for k in range(len(rows))}
    assert group[460 + 11] == 460  # the chain holds together over many steps


def test_vector_recall_at_the_smallest_cosine(spark):
    rng = np.random.default_rng(6)
    one = rng.standard_normal((3000, 24))
    other = rng.standard_normal((3000, 24))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(1)[:, None] * one
    other = 0.901 * one + math.sqrt(1 - 0.901 ** 2) * other / np.linalg.norm(other, axis=1)[:, None]
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([one, other]).astype(np.float32))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    groups = {r["vec_id"]: r["component_id"] for r in vector_duplicates.vector_groups(table).collect()}
    assert sum(groups[k] == groups[k + 3000] for k in range(3000)) >= 0.94 * 3000
    assert vector_duplicates.vector_groups(table.limit(0)).count() == 0
