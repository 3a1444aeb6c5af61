"""Stable surrogate keys: dense bigint ids in key order, without a global sort task.

A global ``row_number()`` would run in one task, and
``monotonically_increasing_id()`` alone depends on partitioning. Instead the
rows are range-partitioned by the key, sorted within each partition and
written once with their positions (range bounds are sampled, so a
recomputation could cut differently). Each row's id is then the number of
rows in earlier partitions plus its position within its own partition. Only
one count per partition travels to the driver side of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import scratch_path
from reelhouse.sources import fs
from reelhouse.sources.snapshots import COMPRESSION

# The partition index occupies the bits above this in monotonically_increasing_id.
_PARTITION_SHIFT = 33

# Bytes of Parquet files behind one sorted part.
_PART_BYTES = 4 << 20


def key_order(keys: Sequence[str]):
    """Ascending key order with NULL first, strings by code point."""
    return [F.col(k).asc_nulls_first() for k in keys]


def assign_ids(df: DataFrame, keys: Sequence[str], id_col: str, start: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start + 1, start + 2, ...`` in ascending key order.

    ``keys`` must be unique in ``df``. The returned frame holds every column
    of ``df`` plus ``id_col``; it reads the written rows, so it is cheap to
    scan more than once.
    """
    order = key_order(keys)
    n = partitions or range_count(df)
    return number_in_order(df.repartitionByRange(n, *order).sortWithinPartitions(*order), id_col, start,
                           scratch_path(df.sparkSession, "numbered"))


def range_count(df: DataFrame) -> int:
    """How many parts to cut ``df`` into before each is sorted: one for each shuffle partition, more for large inputs.

    Rows take many times the room of their Parquet files once they are sorted, so the number follows the size of the files
    that ``df`` reads. Parts keep their size as tables grow, and fit in memory.
    """
    spark = df.sparkSession
    folders = {path.rsplit("/", 1)[0] for path in df.inputFiles()}
    size = sum(length for folder in folders for _, length, _ in fs.data_files(spark, folder))
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // _PART_BYTES)


def number_in_order(ranged: DataFrame, id_col: str, start: int, path: str) -> DataFrame:
    """Number rows that already lie in order, within each partition and from one to the next.

    They are written to ``path``, which the returned frame reads.
    """
    spark = ranged.sparkSession
    part = F.spark_partition_id()
    ranged = ranged.withColumns({
        "_id_part": part,
        "_id_pos": F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _PARTITION_SHIFT),
    })
    ranged.write.parquet(path, compression=COMPRESSION)
    tagged = spark.read.schema(ranged.schema).parquet(path)
    # One row per partition: a bounded, tiny table, safe to broadcast.
    counts = tagged.groupBy("_id_part").agg(F.count(F.lit(1)).alias("_id_n"))
    before = Window.orderBy("_id_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_id_part", F.coalesce(F.sum("_id_n").over(before), F.lit(0)).alias("_id_off"))
    numbered = tagged.join(F.broadcast(offsets), "_id_part")
    return numbered.withColumn(
        id_col, (F.lit(start) + F.col("_id_off") + F.col("_id_pos") + F.lit(1)).cast("bigint")
    ).drop("_id_part", "_id_pos", "_id_off")
