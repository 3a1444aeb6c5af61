"""Near-duplicate embeddings: pairs of vectors with a high cosine, and the groups that they connect.

Candidates come from random-hyperplane hashing. In each of several tables a vector's bucket is made of the
signs of its products with random directions; vectors at a small angle agree in most signs and so meet in at
least one table. The number of signs follows the number of vectors, so that unlike vectors rarely meet, and the
number of tables follows from the recall wanted at the smallest cosine that counts. Vectors that meet are then
compared exactly, in double precision. A pair that meets in several tables counts in the first one alone.

Equal vectors are searched as one and only counted. Buckets with many vectors are cut into blocks, and pairs of
blocks are compared in tasks of bounded size that send on counts and a spanning set of links, never pairs.

Vectors that are null, empty or zero, or that hold a null or a number that is not finite, are like no other.
Vectors of different lengths are never alike. Repeated rows are copies of each other. An empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.scratch import stored

MIN_COSINE = 0.9
#: Share of the pairs at exactly the smallest cosine that are found; closer pairs are found more surely.
TARGET_RECALL = 0.97
#: Signs per bucket beyond one for each doubling of the vectors: more of them let fewer unlike vectors meet.
SPARE_SIGNS = 2

#: Vectors of one bucket that meet in one half of a comparison at most.
BLOCK = 1000


def table_shape(vectors: int, min_cosine: float = MIN_COSINE, recall: float = TARGET_RECALL) -> tuple[int, int]:
    """The number of tables, and of signs in each."""
    signs = max(8, math.ceil(math.log2(max(vectors, 2))) + SPARE_SIGNS)
    agree = (1 - math.acos(min_cosine) / math.pi) ** signs
    return math.ceil(math.log(1 - recall) / math.log(1 - agree)), signs


def _matrix(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy()
    found = np.zeros((len(column), lengths.max()), dtype)
    found[np.arange(lengths.max()) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return found


def hashed(vectors: DataFrame, tables: int, signs: int) -> DataFrame:
    """``vectors`` with ``buckets``, its bucket in every table."""
    factors = np.random.default_rng(13).integers(0, 1 << 62, signs, np.int64) | 1

    def hash_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                if length not in planes:
                    planes[length] = np.random.default_rng(int(length)).standard_normal((length, tables * signs))
                above = _matrix(part.column("embedding")) @ planes[length] > 0
                buckets = above.reshape(-1, tables, signs) @ factors + int(length)
                ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * tables)
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(ends, pa.array(buckets.reshape(-1)))],
                                      names=[*part.schema.names, "buckets"])

    return vectors.mapInArrow(hash_batch, f"{_ddl(vectors)}, buckets array<bigint>")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted rows in tables of about one batch that never part rows with equal ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        numbers = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        begins = np.flatnonzero(np.any([n[1:] != n[:-1] for n in numbers], axis=0)) + 1
        last = int(begins[-1]) if len(begins) else 0
        if held and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys):
            if not last:
                held.append(batch)
                continue
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
        elif held or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held)


def _linked_pairs(group: np.ndarray, table: np.ndarray, second: np.ndarray, split: np.ndarray, vectors: np.ndarray,
                  buckets: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of linked vectors, each pair once; rows of a group stand together.

    Each row meets the one after it, then the next but one, and so on as long as the group lasts, all groups
    at a time. In a comparison of two blocks only pairs across them are new, and a pair that shares a bucket of an
    earlier table was found there.
    """
    length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    rows = np.arange(len(group))
    pairs = []
    for apart in range(1, len(group)):
        rows = rows[rows + apart < len(group)]
        rows = rows[group[rows] == group[rows + apart]]
        if not len(rows):
            break
        others = rows + apart
        new = ~split[rows] | (second[rows] != second[others])
        a, b = rows[new], others[new]
        near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= min_cosine * length[a] * length[b]
        a, b = a[near], b[near]
        if len(a):
            earlier = np.arange(buckets.shape[1]) < table[a, None]
            new = ~((buckets[a] == buckets[b]) & earlier).any(axis=1)
            pairs.append((a[new], b[new]))
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _lowest_reached(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the lowest row that the pairs connect it with."""
    lowest = np.arange(size)
    while True:
        reached = lowest.copy()
        np.minimum.at(reached, a, lowest[b])
        np.minimum.at(reached, b, lowest[a])
        reached = reached[reached]
        if (reached == lowest).all():
            return lowest
        lowest = reached


def verified_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per vector and comparison: ``key``, ``links`` and ``other``, a vector that it is connected with.

    ``vectors`` holds ``key``, ``copies``, ``embedding`` and ``buckets``. Vectors alone in all their buckets are
    never moved; the others travel to each bucket that they share.
    """
    cells = vectors.select("key", F.posexplode("buckets").alias("place", "bucket"))
    sizes = cells.groupBy("place", "bucket").count().where("count > 1").select(
        F.col("place").alias("_place"), F.col("bucket").alias("_bucket"), F.ceil(F.col("count") / BLOCK).alias("blocks"))
    shared = cells.join(sizes, (F.col("place") == F.col("_place")) & (F.col("bucket") == F.col("_bucket"))).groupBy(
        F.col("key").alias("_key")).agg(F.collect_list(F.struct("place", "bucket", "blocks")).alias("cells"))  # one a table
    placed = vectors.join(shared, F.col("key") == F.col("_key")).select(
        "key", "copies", "embedding", "buckets", F.explode("cells").alias("cell"))
    own = F.pmod(F.xxhash64("key", "cell.place"), F.col("cell.blocks")).cast("int")
    met = placed.withColumn("own", own).withColumn(
        "meets", F.explode(F.sequence(F.lit(0), (F.col("cell.blocks") - 1).cast("int")))).select(
        "cell.place", "cell.bucket", F.least("own", "meets").alias("i"), F.greatest("own", "meets").alias("j"),
        (F.col("own") > F.col("meets")).alias("second"), "key", "copies", "embedding", "buckets")
    cell = ["place", "bucket", "i", "j"]
    schema = pa.schema([("key", pa.int64()), ("other", pa.int64()), ("links", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, cell):
            place, bucket, i, j, second, key, copies = (rows.column(k).to_numpy() for k in [*cell, "second", "key", "copies"])
            begins = np.r_[True, np.any([n[1:] != n[:-1] for n in (place, bucket, i, j)], axis=0)]
            a, b = _linked_pairs(np.cumsum(begins), place, second, i < j, _matrix(rows.column("embedding").combine_chunks()),
                                 _matrix(rows.column("buckets").combine_chunks(), np.int64), min_cosine)
            links = (np.bincount(a, copies[b], len(key)) + np.bincount(b, copies[a], len(key))).astype(np.int64)
            some = np.flatnonzero(links)
            other = key[_lowest_reached(len(key), a, b)]
            yield pa.record_batch([pa.array(c[some]) for c in (key, other, links)], schema=schema)

    return met.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(compare, "key bigint, other bigint, links bigint")


def vector_groups(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                  min_cosine: float = MIN_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """One row per row of ``vectors``.

    * ``n_links``: other vectors whose cosine with this one is ``min_cosine`` or more
    * ``component_id``: the smallest id that links lead to, over any number of steps
    * ``kept``: whether this is the vector with that id
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Adding zero makes one of the two zeros, so that equal vectors have equal keys.
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding")).withColumn(
        "key", F.when(usable, F.xxhash64(F.transform("embedding", lambda x: x + F.lit(0).cast("float")))))
    ids = stored(rows.select("vec_id", "key"), "vector-keys")
    distinct = stored(rows.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")), "distinct-vectors")
    tables, signs = table_shape(distinct.count(), min_cosine, recall)
    links = stored(verified_links(stored(hashed(distinct, tables, signs), "hashed-vectors"), min_cosine), "vector-links")
    groups = components(links.select(F.col("key").alias("a"), F.col("other").alias("b")))

    linked = links.groupBy("key").agg(F.sum("links").alias("links"))
    per_key = (ids.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
               .join(linked, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
               .select("key", "first_id", F.coalesce("root", "key").alias("root"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    per_key = stored(per_key, "vector-groups")
    lowest = per_key.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = ids.join(per_key.join(lowest, "root").select("key", "n_links", "component_id"), "key", "left")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding, whatever its label."""
    return vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
