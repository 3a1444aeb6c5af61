"""Near-duplicate join: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a MinHash LSH forest. Every text has a path of hashes in each of several trees, and texts
that begin with the same hashes stand together. The search starts with whole paths and compares the texts that share
one. The similarities found say how many links such long paths are likely to have missed; while that is too many,
the paths are shortened by a hash and the texts that meet only now are compared. A corpus of close copies is settled
with long paths, which few unlike texts share; one with many links near the threshold gets shorter ones.

Only texts that share a node are ever compared, exactly and on their whole sets of shingles. Nodes with the same
texts count as one. Equal texts are searched as one, and only counted. Large nodes are cut into blocks, and pairs of
blocks are compared in tasks of bounded size that send on counts and a spanning set of links, never pairs.

A null text resembles nothing. Texts without words resemble equal texts alone. Repeated rows are
copies of each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.components import components
from reelhouse.llm.scratch import stored
from reelhouse.llm.shingles import shingle_hashes

MIN_SIMILARITY = 0.8
#: Share of all links that the search has to find, by its own estimate.
TARGET_RECALL = 0.99
TREES = 32
#: Hashes in a whole path; a link at exactly the smallest similarity is found with these alone in 99 of 100 cases.
FULL_DEPTH = 9

#: Texts, and characters of texts, that meet in one half of a comparison at most.
BLOCK_TEXTS = 400
BLOCK_CHARS = 8_000_000

#: Words of 64 bits in the filter that keeps other texts out of the search for candidates' texts: 8 MB at most.
FILTER_WORDS = 1 << 18

_COLUMNS = 8192
_SLICE_CHARS = 400_000


def text_key_of(text: Column) -> Column:
    return F.xxhash64(text, F.length(text))


def chance_to_meet(similarity: float | np.ndarray, depth: int, trees: int) -> float | np.ndarray:
    """How likely two texts are to share a path of this length in some tree."""
    return 1 - (1 - similarity ** depth) ** trees


def _slices(column: pa.Array, most: int = _SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` bytes of text each."""
    start, held = 0, 0
    for k, size in enumerate(pc.binary_length(column).to_pylist()):
        if held and held + size > most:
            yield start, k
            start, held = k, 0
        held += size
    if start < len(column):
        yield start, len(column)


def forest_nodes(texts: DataFrame, depth: int, trees: int = TREES) -> DataFrame:
    """``text_key`` and ``nodes``: for each tree, the node that the first ``depth`` hashes of the text's path lead to."""
    functions = trees * FULL_DEPTH
    random = np.random.default_rng(20)
    factors = random.integers(0, 1 << 32, functions, np.uint32) | np.uint32(1)
    path_factors = random.integers(0, 1 << 63, functions, np.uint64) | np.uint64(1)
    used = np.tile(np.arange(FULL_DEPTH) < depth, trees)
    schema = pa.schema([("text_key", pa.int64()), ("nodes", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _slices(batch.column(1)):
                part = batch.slice(start, end - start)
                hashes, owner = shingle_hashes(part.column(1).to_pylist())
                if not len(hashes):
                    continue
                first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                low = (hashes >> np.uint64(32)).astype(np.uint32)
                smallest = np.zeros((functions, len(first)), np.uint32)
                hashed = np.empty_like(low)
                for k in np.flatnonzero(used):
                    np.multiply(low, factors[k], out=hashed)
                    np.minimum.reduceat(hashed, first, out=smallest[k])
                steps = (smallest.astype(np.uint64) + np.uint64(1)) * path_factors[:, None]
                steps = (steps ^ (steps >> np.uint64(29))) * path_factors[::-1, None] * used[:, None]
                nodes = steps.reshape(trees, FULL_DEPTH, -1).sum(axis=1, dtype=np.uint64)
                nodes ^= nodes >> np.uint64(32)
                keys = part.column(0).take(pa.array(owner[first]))
                values = pa.array(nodes.T.reshape(-1).view(np.int64))
                offsets = pa.array(np.arange(len(first) + 1, dtype=np.int32) * trees)
                yield pa.record_batch([keys, pa.ListArray.from_arrays(offsets, values)], schema=schema)

    return texts.mapInArrow(sketch, "text_key bigint, nodes array<bigint>")


def _similarities(texts: list[str]) -> np.ndarray:
    """The Jaccard similarity of every two texts; 0 where they share nothing."""
    hashes, owner = shingle_hashes(texts)
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(hashes)]
    hashes, owner = hashes[new], owner[new]
    sizes = np.bincount(owner, minlength=len(texts)).astype(np.float32)
    begins = np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]
    column = np.cumsum(begins) - 1
    shared = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.r_[True, column[1:] != column[:-1]][:len(column)]) - 1
    common = np.zeros((len(texts), len(texts)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        has = np.zeros((len(texts), min(_COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common.astype(np.float64) / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def _met_before(nodes: np.ndarray, tree: int, earlier: np.ndarray) -> np.ndarray:
    """Pairs that share a node of a tree before ``tree``, or one of the longer paths of the search before."""
    met = np.zeros((len(nodes), len(nodes)), bool)
    for column in [*nodes.T[:tree], *earlier.T]:
        met |= (column[:, None] == column[None, :]) & (column != 0)
    return met


def _lowest_reached(keys: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each text, the smallest key among the texts that it is connected with."""
    lowest = keys.copy()
    while True:
        reached = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reached == lowest).all():
            return lowest
        lowest = reached


def _by_tree(cells: list[list[dict]], trees: int) -> np.ndarray:
    """For each text, its node in every tree; 0 where it is alone."""
    nodes = np.zeros((len(cells), trees), np.int64)
    for row, found in enumerate(cells):
        for cell in found:
            nodes[row, cell["tree"]] = cell["node"]
    return nodes


def verified_links(members: DataFrame, depth: int, min_similarity: float, trees: int = TREES) -> DataFrame:
    """Links among the texts of each node, compared exactly.

    ``members`` holds ``text_key``, ``copies``, ``text``, ``cells`` (the nodes that the text shares with others, with the
    number of blocks in each) and ``earlier`` (its nodes in the search before). The result holds, per text and
    comparison, ``links``, ``likely`` (how many such links there are if as many were missed as paths of this depth
    miss) and ``other``, a text that it is connected with.
    """
    own = F.pmod(F.xxhash64("text_key", "cell.tree"), F.col("cell.blocks")).cast("int")
    halves = members.withColumn("cell", F.explode("cells")).withColumn("own", own).withColumn(
        "meets", F.explode(F.sequence(F.lit(0), (F.col("cell.blocks") - 1).cast("int")))).select(
        "cell.tree", "cell.node", F.least("own", "meets").alias("i"), F.greatest("own", "meets").alias("j"),
        (F.col("own") > F.col("meets")).alias("second"), "text_key", "copies", "cells", "earlier", "text")
    dealt = halves.repartition("tree", "node", "i", "j").sortWithinPartitions("tree", "node", "i", "j")
    schema = pa.schema([("text_key", pa.int64()), ("other", pa.int64()), ("links", pa.int64()), ("likely", pa.float64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start, end in _slices(batch.column("text"))
                for row in zip(*[c.to_pylist() for c in batch.slice(start, end - start).columns]))
        for (tree, _, i, j), group in groupby(rows, key=lambda r: r[:4]):
            # A row that occurs twice in the input is one text here.
            once = {r[5]: r for r in group}
            second, keys, copies, cells, earlier, texts = zip(*[r[4:] for r in once.values()])
            if i < j and len(set(second)) == 1:
                continue  # The other block is empty; links inside this one are counted where it meets itself.
            similar = _similarities(list(texts))
            linked = similar >= min_similarity - 1e-9
            np.fill_diagonal(linked, False)
            if i < j:
                second = np.array(second)
                linked &= second[:, None] != second[None, :]
            if linked.any():
                before = np.array([e or [0] * trees for e in earlier], np.int64)
                linked &= ~_met_before(_by_tree(cells, trees), tree, before)
            links = linked @ np.array(copies, np.int64)
            some = np.flatnonzero(links)
            if len(some):
                chance = chance_to_meet(np.maximum(similar, 0.1), depth, trees)
                likely = np.where(linked, 1 / chance, 0) @ np.array(copies, float)
                keys = np.array(keys, np.int64)
                yield pa.record_batch([pa.array(c[some]) for c in (keys, _lowest_reached(keys, linked), links, likely)],
                                      schema=schema)

    return dealt.mapInArrow(compare, "text_key bigint, other bigint, links bigint, likely double")


def candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts that share a node with another: ``text_key``, ``first_id``, ``copies`` and the ``cells`` where they meet."""
    cell = ["tree", "node"]
    met = nodes.select("text_key", F.posexplode("nodes").alias(*cell))
    shared = met.groupBy(*cell).agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low < high")
    members = met.join(shared, cell).select(*cell, "text_key").distinct().join(texts, "text_key")
    sizes = members.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("text_key")).alias("x"),
        F.bit_xor(F.xxhash64("text_key", F.lit(1))).alias("y"), F.sum("chars").alias("chars"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("chars") / BLOCK_CHARS)).cast("int")
    # Texts that meet in several trees, and there only each other, need one comparison.
    kept = sizes.groupBy("n", "x", "y").agg(F.min(F.struct(*cell, blocks.alias("blocks"))).alias("cell")).select("cell.*")
    return members.join(kept, cell).groupBy("text_key", "first_id", "copies").agg(
        F.collect_list(F.struct(*cell, "blocks")).alias("cells"))  # one a tree at most


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with their texts.

    Every member sets one bit of a filter whose size is bounded. Documents without that bit are left out
    before the join, so that their texts aren't shuffled; the join then settles the others exactly.
    """
    def word(of: Column) -> Column:
        return F.shiftrightunsigned(of, 6).bitwiseAND(F.lit(FILTER_WORDS - 1))

    def bit(of: str) -> Column:
        return F.expr(f"shiftleft(1L, cast({of} & 63 as int))")

    marks = members.select(F.xxhash64("first_id", "text_key").alias("_mark"))
    marks = marks.groupBy(word(F.col("_mark")).alias("_word")).agg(F.bit_or(bit("_mark")).alias("_bits"))
    keyed = docs.select(F.col("doc_id").alias("id"), text_key_of(F.col("text")).alias("key"), "text")
    hashed = keyed.withColumn("_hash", F.xxhash64("id", "key"))
    likely = hashed.join(F.broadcast(marks), (word(F.col("_hash")) == F.col("_word"))
                         & (F.col("_bits").bitwiseAND(bit("_hash")) != 0)).select("id", "key", "text")
    return likely.join(members, (F.col("key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("first_id")))


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY,
                           target_recall: float = TARGET_RECALL, trees: int = TREES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its class of near duplicates.

    * ``class_id``: the smallest ``doc_id`` in the class; links connect a class, also over several steps
    * ``n_links``: other documents whose texts are equal or similar enough, by direct comparison
    * ``text_key``: ``text_key_of`` the text, null for a null text
    * ``root``: the smallest ``text_key`` in the class, which tells classes apart where ids are null or repeated
    """
    ids = stored(docs.select("doc_id", F.when(F.col("text").isNotNull(), text_key_of(F.col("text"))).alias("text_key"),
                             F.col("text").isNull().alias("no_text"), F.length("text").alias("chars")), "document-texts")
    texts = ids.where("not no_text").groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("chars").alias("chars"))
    sketched = docs.where(F.col("text").isNotNull()).select(text_key_of(F.col("text")).alias("text_key"), "text")
    found, earlier = [], None
    for depth in range(FULL_DEPTH, 0, -1):
        nodes = stored(forest_nodes(sketched, depth, trees), "forest-nodes")
        members = stored(candidates(nodes, texts), "candidate-texts")
        before = F.lit(None).cast("array<bigint>").alias("earlier")
        if earlier is not None:
            before = earlier.groupBy("text_key").agg(F.first("nodes").alias("earlier"))
            members = members.join(before, "text_key", "left")
        else:
            members = members.select("*", before)
        found.append(stored(verified_links(_texts_of(docs, members), depth, min_similarity, trees), "verified-links"))
        links = reduce(DataFrame.unionByName, found)
        # Each text counts once, however many copies and links it has.
        recall = links.groupBy("text_key").agg((F.sum("links") / F.sum("likely")).alias("r")).agg(F.avg("r")).first()[0]
        if recall is None or recall >= target_recall:
            break
        earlier = nodes
    classes = components(links.select(F.col("text_key").alias("a"), F.col("other").alias("b")))

    per_text = (texts.join(links.groupBy("text_key").agg(F.sum("links").alias("links")), "text_key", "left")
                .join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
                .select("text_key", "first_id", F.coalesce("root", "text_key").alias("root"),
                        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    lowest = per_text.groupBy("root").agg(F.min("first_id").alias("class_id"))
    per_text = stored(per_text.join(lowest, "root").select("text_key", "root", "class_id", "n_links"), "text-classes")
    with_class = ids.join(per_text, "text_key", "left")
    return with_class.select(
        "doc_id", F.when(F.col("no_text"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(F.col("no_text"), 0).otherwise(F.col("n_links")).cast("bigint").alias("n_links"), "text_key", "root")


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row per class, with all its columns.

    The row with the smallest id stays; of equal rows, any one. Null texts all stay. Ids may be null or repeated.
    """
    chosen = near_duplicate_classes(docs).where("text_key is not null").groupBy("root", "class_id").agg(
        F.min(F.when(F.col("doc_id").eqNullSafe(F.col("class_id")), F.col("text_key"))).alias("chosen"))
    # The whole row travels as one column, so that its names can't clash.
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", text_key_of(F.col("row.text")))
    first = rows.join(chosen, (F.col("key") == F.col("chosen")) & F.col("row.doc_id").eqNullSafe(F.col("class_id")), "left_semi")
    return first.dropDuplicates(["key"]).select("row.*").unionByName(docs.where(F.col("text").isNull()))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id", "n_links")
