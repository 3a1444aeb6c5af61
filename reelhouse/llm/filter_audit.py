"""How document filters interact: what each one removes in any order, and its fair share of all removals.

Five filters judge every document on its own, so a document is described by the set of filters that it
fails. Counting documents per set gives the removal game: a coalition of filters removes the documents that
fail at least one of its members. Everything else follows from the 32 coalitions of the game:

* The Hart-Mas-Colell potential of a coalition is its removals plus the potentials of the coalitions that
  lack one member, divided by its size. A filter's Shapley value is the potential of all filters minus the
  potential without that filter.
* A step of a filter order removes the difference between two coalitions.

A null text is empty, and a null part is the empty string. Labels that are missing or null count as neither good
nor toxic. Repeated rows count as often as they occur; with one id they are not copies of each other. Rows
without an id are no copies either. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Filters by letter; their places are the bits of a coalition.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "under half of the words are distinct",
    "C": "more than 3 per cent capital letters A to Z",
    "D": "a symbol of #$%&*|",
    "E": "the same text as a document with a smaller id",
}
LETTERS = "".join(FILTERS)
_COPY = 1 << LETTERS.index("E")
_EVERY = (1 << len(LETTERS)) - 1
ORDERS = ["".join(order) for order in permutations(LETTERS)]

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes that continue a UTF-8 character

STEP_SCHEMA = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
               "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def failed_alone(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words = text.split()  # of bytes: at the six ASCII spaces only
    characters = len(text) - _count(text, _CONTINUED)
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * _count(text, _CAPITALS) > MAX_CAPITAL_PERCENT * characters) << 2
            | (_count(text, SYMBOLS) > 0) << 3)


def _count(text: bytes, of: bytes) -> int:
    return len(text) - len(text.translate(None, of))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or b"" for text in batch.column("text")]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "part": batch.column("part"),
            "digest": pa.array([hashlib.md5(t, usedforsecurity=False).digest() for t in texts], pa.binary()),
            "fails": pa.array([failed_alone(t) for t in texts], pa.int32())})


def failure_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: ``part``, ``fails``, ``n``, ``good``, ``toxic``.

    Equal texts fail the same filters, so copies are first counted together and then told apart from the one
    with the smallest id; no task sees the rows of a large group of copies.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    judged = texts.mapInArrow(_judge, f"doc_id {kind}, part string, digest binary, fails int")
    known = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    same = ["digest", "part", "fails", "good", "toxic"]
    by_id = judged.join(known, F.col("doc_id") == F.col("_labelled"), "left").groupBy(
        "doc_id", "digest", "part", "fails", F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.count(F.lit(1)).alias("n"))
    copies = by_id.groupBy(*same).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first_id"), F.min_by("n", "doc_id").alias("n_first"),
        F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("n_no_id"))
    # One row per distinct text and kind of document from here on.
    lowest = copies.groupBy("digest").agg(F.min("first_id").alias("lowest"))
    first = F.coalesce(F.when(F.col("first_id") == F.col("lowest"), F.col("n_first")), F.lit(0)) + F.col("n_no_id")
    split = copies.join(lowest, "digest").select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("fails"), first.alias("n")),
        F.struct(F.col("fails").bitwiseOR(F.lit(_COPY)).alias("fails"), (F.col("n") - first).alias("n")))).alias("c"))
    return split.groupBy("part", "c.fails").agg(
        F.sum("c.n").alias("n"), F.sum(F.when(F.col("good"), F.col("c.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("c.n")).otherwise(0)).alias("toxic"))


def removals(counts: np.ndarray) -> np.ndarray:
    """For each coalition, the documents that fail one of its filters; ``counts`` holds those of each failure set."""
    sets = np.arange(_EVERY + 1)
    return ((sets[:, None] & sets[None, :]) != 0) @ counts


def potentials(game: np.ndarray) -> list[int]:
    """The potential of every coalition, times the number of orders so that it stays a whole number."""
    found = [0] * len(game)
    for coalition in range(1, len(game)):
        members = [1 << k for k in range(len(LETTERS)) if coalition >> k & 1]
        found[coalition] = (len(ORDERS) * int(game[coalition]) + sum(found[coalition ^ m] for m in members)) // len(members)
    return found


def steps(part: str, counts: np.ndarray) -> pd.DataFrame:
    """Every step of every filter order in one part; ``counts`` has all, good and toxic documents per failure set."""
    game = removals(counts)
    removed_by = game[:, 0]
    potential = potentials(removed_by)
    rows = []
    for order in ORDERS:
        before = 0
        for step, letter in enumerate(order, start=1):
            own = 1 << LETTERS.index(letter)
            removed, good, toxic = game[before | own] - game[before]
            rows.append((part, order, step, counts[:, 0].sum() - removed_by[before | own], removed, removed_by[own] - removed,
                         removed_by[_EVERY] - removed_by[_EVERY ^ own], good, toxic,
                         potential[_EVERY] - potential[_EVERY ^ own]))
            before |= own
    return pd.DataFrame(rows, columns=[field.split()[0] for field in STEP_SCHEMA.split(", ")])


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (the language), order of the filters and step.

    * ``kept``, ``removed``: documents left after the step, and those that it takes out
    * ``redundant``: documents that fail its filter but were removed before
    * ``unique_fails``: documents that fail this filter only
    * ``good_lost``, ``toxic_lost``: removed documents labelled as good, as toxic
    * ``shapley``: the filter's removals summed over all orders
    """
    per_part = failure_sets(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))  # 32 at most

    def play(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, sets in zip(frame["part"], frame["sets"]):
                counts = np.zeros((_EVERY + 1, 3), np.int64)
                for found in sets:
                    counts[found["fails"]] = found["n"], found["good"], found["toxic"]
                yield steps(part, counts)

    return per_part.mapInPandas(play, STEP_SCHEMA)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the five filters over all documents, by language."""
    return audit(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
