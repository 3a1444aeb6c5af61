"""Benchmark items that leaked into documents, found by containment and not by likeness.

A test item is short and a document may be long, so the likeness of the two sets of
word shingles says little; what counts is the share of the item's shingles that the
document contains. Items are partitioned by their number of shingles. Each partition
has its own MinHash sketch size: the smallest hashes of an item, just as many as make it
certain that a document with the required share holds at least one of them. Documents
that hold a sketch hash become candidates, and the item's whole shingle set then settles
each candidate exactly.

Words are runs of letters, digits and marks, in lower case. An item of fewer words than a
shingle is one shingle of all its words. Items or documents that are null or have no words
match nothing. Repeated documents each get their rows; repeated items with one id are
searched as one item of all their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.scratch import stored

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Documents are dropped only for items of this many words or more; shorter ones occur in clean text as well.
MIN_ITEM_WORDS = 8

_NO_WORD = r"[^\p{L}\p{M}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _NO_WORD), lambda w: w != "")


def _shingles(width: int) -> Column:
    """Hashes of the windows of ``width`` words in column ``_words``; none if it has fewer words."""
    parts = ", ".join(f"_words[i + {k}]" for k in range(width))
    return F.expr(f"case when size(_words) >= {width} then transform(sequence(0, size(_words) - {width}), "
                  f"i -> xxhash64({width}, {parts})) else cast(array() as array<bigint>) end")


def item_shingles(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per item and distinct shingle: ``item_id``, ``width``, ``shingle``, ``n_shingles``."""
    words = items.select(F.col(item_id).alias("item_id"), _words(F.col(text)).alias("_words"))
    width = F.least(F.size("_words"), F.lit(SHINGLE_WORDS))
    by_width = F.when(F.lit(False), F.array().cast("array<bigint>"))
    for k in range(1, SHINGLE_WORDS + 1):
        by_width = by_width.when(width == k, _shingles(k))
    rows = words.select("item_id", width.alias("width"), F.explode(by_width).alias("shingle")).distinct()
    sizes = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_shingles")).withColumnRenamed("item_id", "_item")
    return rows.join(sizes, F.col("item_id").eqNullSafe(F.col("_item"))).drop("_item")


def sketches(shingles: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """The MinHash sketch of every item: its smallest hashes.

    With n shingles, a document that contains a share c of them lacks at most (1 - c) n,
    so one more than that many hashes can't all be missing. The sketch size depends on n
    alone and is the same for all items of a size.
    """
    size = F.floor(F.round((1 - min_containment) * F.col("n_shingles"), 6)) + 1
    # The hashes of one item at a time: an item is a short text.
    kept = shingles.groupBy("item_id", "n_shingles").agg(F.sort_array(F.collect_set("shingle")).alias("all"))
    return kept.select("item_id", F.explode(F.slice("all", F.lit(1), size.cast("int"))).alias("shingle"))


def contained_items(docs: DataFrame, items: DataFrame, text: str = "text",
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of ``text_key`` and ``item_id`` where the document contains the item.

    ``text_key`` is ``text_key_of`` the text; ``n_shared`` and ``n_shingles`` give the
    containment. All items are searched in all documents, over whole texts.
    """
    shingles = stored(item_shingles(items), "benchmark-shingles")
    sketch = stored(sketches(shingles, min_containment).select("shingle", "item_id").distinct(), "benchmark-sketches")
    widths = sorted(r["width"] for r in shingles.select("width").distinct().collect())  # five values at most
    if not widths:
        widths = [SHINGLE_WORDS]

    def exploded(rows: DataFrame, keep: list[str]) -> DataFrame:
        found = F.concat(*[_shingles(k) for k in widths]) if len(widths) > 1 else _shingles(widths[0])
        return rows.select(*keep, F.explode(found).alias("shingle"))

    texts = docs.select(text_key_of(F.col(text)).alias("text_key"), _words(F.col(text)).alias("_words"))
    candidates = stored(exploded(texts, ["text_key"]).join(sketch, "shingle").select("text_key", "item_id").distinct(),
                        "benchmark-candidates")
    of_candidates = exploded(texts.join(candidates.select("text_key").distinct(), "text_key", "left_semi"), ["text_key"])
    shared = of_candidates.join(shingles.drop("width"), "shingle").groupBy("text_key", "item_id", "n_shingles").agg(
        F.count_distinct("shingle").alias("n_shared"))
    exact = shared.where(F.col("n_shared") >= F.round(min_containment * F.col("n_shingles"), 6))
    return exact.select("text_key", "item_id", "n_shared", "n_shingles")


def text_key_of(text: Column) -> Column:
    """What identifies a text: equal texts contain the same items."""
    return F.xxhash64(text, F.length(text))


def drop_contaminated(docs: DataFrame, items: DataFrame, min_item_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """The rows of ``docs`` that contain no item of ``min_item_words`` or more, with all their columns; null texts stay."""
    long_enough = items.where(F.size(_words(F.col("text"))) >= min_item_words)
    found = contained_items(docs, long_enough).select("text_key").distinct()
    return docs.join(found, text_key_of(docs["text"]) == found["text_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains to at least 80 per cent."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = docs.select("doc_id", text_key_of(F.col("text")).alias("text_key"))
    return ids.join(found, "text_key").select(
        "doc_id", "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
