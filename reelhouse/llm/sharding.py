"""Shards of near equal size in key order, found by an exact histogram sort.

Boundaries between shards are searched before any row moves: each round counts the
bytes and rows below a set of candidate boundaries, exactly and over all partitions,
and refines only the ranges in which a boundary still lies. When every boundary is
within tolerance of its target, the rows are exchanged once, in key order.

Keys are text: candidate boundaries are the prefixes that occur in the data, three
characters longer than what all keys of the searched range share. A key that holds
a large part of all rows therefore takes few rounds, and ``tie`` splits it.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.scratch import stored

SHARDS = 40
#: Largest distance of a boundary from its target, as a share of a shard's bytes.
TOLERANCE = 0.002
_PROBE_CHARS = 3


def hex_key(*parts: Column) -> Column:
    """A sortable text key of fixed length from integers; null sorts first."""
    return F.concat(*[F.lpad(F.hex(F.coalesce(p, F.lit(0).cast("bigint"))), 16, "0") for p in parts])


def splitters(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """The ``shards - 1`` lower bounds that cut ``keyed`` (``key``, ``size``) into near equal bytes.

    Each round collects one row per prefix inside the open ranges: at most
    16^3 rows for hexadecimal keys and each open range, whatever the input size.
    """
    total = keyed.agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high")).first()
    if not total["bytes"]:
        return []
    slack = tolerance * total["bytes"] / shards
    targets = [total["bytes"] * k / shards for k in range(1, shards)]
    found: dict[int, str] = {}
    # An open range: shared prefix, bytes below it, and the numbers of the boundaries inside.
    open_ranges = [(_shared(total["low"], total["high"]), 0, list(range(len(targets))))]
    while open_ranges:
        probe = reduce(lambda rest, r: F.when(F.col("key").startswith(r[0]), F.substring("key", 1, len(r[0]) + _PROBE_CHARS))
                       .otherwise(rest), open_ranges, F.lit(None).cast("string"))
        counted = (keyed.select(probe.alias("probe"), "key", "size").where(F.col("probe").isNotNull())
                   .groupBy("probe").agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
                   .orderBy("probe").collect())
        following = []
        for prefix, below, inside in open_ranges:
            cells = [c for c in counted if c["probe"].startswith(prefix)]
            starts = [below]
            for c in cells:
                starts.append(starts[-1] + c["bytes"])
            narrower: dict[int, list[int]] = {}
            for k in inside:
                at = min(max(bisect_right(starts, targets[k]) - 1, 0), len(cells) - 1)
                cell = cells[at]
                if targets[k] - starts[at] <= slack or cell["low"] == cell["high"] and 2 * targets[k] <= starts[at] + starts[at + 1]:
                    found[k] = cell["low"]
                elif starts[at + 1] - targets[k] <= slack or cell["low"] == cell["high"]:
                    found[k] = cells[at + 1]["low"] if at + 1 < len(cells) else cell["high"] + "~"
                else:
                    narrower.setdefault(at, []).append(k)
            following += [(_shared(cells[at]["low"], cells[at]["high"]), starts[at], ks) for at, ks in narrower.items()]
        open_ranges = following
    return [found[k] for k in range(len(targets))]


def _shared(low: str, high: str) -> str:
    same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    return low[:same]


def shard_of(key: Column, bounds: list[str]) -> Column:
    """The shard of a key: a balanced tree of comparisons over the bounds."""
    def between(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < bounds[middle], between(low, middle)).otherwise(between(middle + 1, high))
    return between(0, len(bounds))


def histogram_sort(df: DataFrame, key: Column, size: Column, shards: int = SHARDS,
                   tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` and ``slot`` to the rows of ``df``: shards of near equal ``size``, slots in key order.

    ``key`` is a text without nulls whose order is the order of the rows; rows with
    equal keys stay in one shard, so end it with something that tells rows apart. Existing
    columns of ``df`` named ``shard`` or ``slot`` are replaced. An empty table stays empty.
    The exchange is by range, so a shard may span many partitions; slots are numbered
    from the counts of each partition and shard, never in one task per shard.
    """
    spark = df.sparkSession
    bounds = splitters(stored(df.select(key.alias("key"), size.cast("bigint").alias("size")), "shard-keys"),
                       shards, tolerance)
    # The whole row travels as one column, so that its names can't clash.
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in ("shard", "slot")])
    placed = df.select(row.alias("row"), key.alias("key")).withColumn("shard", shard_of(F.col("key"), bounds).cast("int"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(partitions, "shard", "key").sortWithinPartitions("shard", "key")
    # Stored, since sampled range limits may differ if a lost partition is computed again.
    exchanged = stored(ordered.withColumns({
        "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "shard-exchange")
    pieces = exchanged.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("shard", "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per partition and shard inside it: at most partitions + shards rows.
    return (exchanged.join(F.broadcast(starts), ["shard", "_part"])
            .withColumn("slot", (F.col("_row") - F.col("_first") + F.col("_before")).cast("bigint"))
            .select("row.*", "shard", "slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; equal texts lie next to each other.

    The key starts with the text's hash, which spreads documents evenly and brings
    copies together, and ends with the id, which splits a text with very many copies.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = histogram_sort(docs, hex_key(F.col("text_hash"), F.col("doc_id")), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
