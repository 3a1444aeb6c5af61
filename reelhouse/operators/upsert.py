"""Keyed upserts (type 1 slowly changing tables) as an order-free DataFrame fold.

Each stored value is *the non-NULL value with the greatest (sequence,
tie-break) seen for its key*. The state keeps, next to each value column, the
sequence (and tie-break) that value came from. Applying a batch is a union of
state and batch followed by one ``groupBy(keys)`` taking ``max`` of
``struct(seq, tie, value)`` per column. ``max`` is associative, commutative
and idempotent, so late rows, replays and any split into batches give the
same table, and ``groupBy`` treats NULL key parts as equal.

In later loads, partial aggregation runs map-side before the shuffle, so repeated
rows for a key are combined before they travel. The shuffle is by the full key, so one
frequent value in a single key column does not create a hot partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.columns import parse_ddl
from reelhouse.operators.ids import key_order, number_in_order, range_count
from reelhouse.session import scratch_path
from reelhouse.sources import fs
from reelhouse.sources.snapshots import COMPRESSION
from reelhouse.sources.tsv import AUDIT_COLUMNS

SEQ_PREFIX = "_seq__"
TIE_PREFIX = "_tie__"


def ddl_names(ddl: str) -> list[str]:
    """Field names of a ``name type, ...`` DDL string, splitting only at top-level commas."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            field = ddl[start:i].strip()
            if field:
                names.append(field.split()[0].strip("`"))
            start = i + 1
    return names


@dataclass(frozen=True)
class KeyedTarget:
    """Declared shape of a keyed table.

    ``schema`` lists the key and value columns (no id, no audit) as DDL;
    ``id_col`` names a bigint surrogate id that is assigned once per key;
    ``tie_break`` names an input column that orders rows of equal sequence
    (when absent, the greater value wins). ``from_keys`` names value columns
    that follow from the key, such as looked-up ids: all rows of a key agree on them.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    id_col: str | None = None
    tie_break: str | None = None
    sequence_by: str = "load_dt"
    ignore_nulls: bool = True
    from_keys: tuple[str, ...] = ()

    @property
    def struct(self) -> StructType:
        return parse_ddl(self.schema)

    @property
    def columns(self) -> list[str]:
        """Declared column names, read from the DDL text (no session needed)."""
        return ddl_names(self.schema)

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    @property
    def public_columns(self) -> list[str]:
        """Columns a reader sees: id, declared columns, audit."""
        head = [self.id_col] if self.id_col else []
        return head + self.columns + list(AUDIT_COLUMNS)

    def state_columns(self) -> list[str]:
        hidden = [SEQ_PREFIX + c for c in self.value_columns]
        if self.tie_break:
            hidden += [TIE_PREFIX + c for c in self.value_columns]
        return self.public_columns + hidden


def _typed(target: KeyedTarget, df: DataFrame) -> DataFrame:
    """Cast declared columns to their declared types; keep audit and tie-break."""
    fields = {f.name: f.dataType for f in target.struct.fields}
    have = set(df.columns)
    cols = [(F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in fields.items()]
    extra = list(AUDIT_COLUMNS)
    if target.tie_break and target.tie_break not in fields and target.tie_break not in extra:
        extra.append(target.tie_break)
    return df.select(*cols, *[F.col(c) for c in extra])


def changes_as_state(target: KeyedTarget, changes: DataFrame) -> DataFrame:
    """Shape a change batch like stored state, with per-column versions."""
    typed = _typed(target, changes)
    seq = F.col(target.sequence_by)
    tie = F.col(target.tie_break) if target.tie_break else None
    cols = {}
    if target.id_col:
        cols[target.id_col] = F.lit(None).cast("bigint")
    for c in target.value_columns:
        present = F.col(c).isNotNull() if target.ignore_nulls else F.lit(True)
        cols[SEQ_PREFIX + c] = F.when(present, seq)
        if tie is not None:
            cols[TIE_PREFIX + c] = F.when(present, tie)
    return typed.withColumns(cols).select(*target.state_columns())


def row_versions(target: KeyedTarget) -> dict[str, Column]:
    """Hidden version columns that follow from a row's audit: those of values that follow from its key.

    Every row of a key brings such a value, so its newest version is the row's own. These columns need not be moved or stored.
    """
    if target.sequence_by != "load_dt" or target.tie_break not in (None, "source_file_path"):
        return {}
    out = {SEQ_PREFIX + c: F.when(F.col(c).isNotNull(), F.col("load_dt")) for c in target.from_keys}
    if target.tie_break:
        out |= {TIE_PREFIX + c: F.when(F.col(c).isNotNull(), F.col("source_file_path")) for c in target.from_keys}
    return out


def _aggregate(target: KeyedTarget, rows: DataFrame, stored: bool = True) -> DataFrame:
    """One row per key: per-column greatest (sequence, tie, value), latest audit, kept id.

    Unless ``stored``, the rows are changes without ids, and each value ranks by its row's own sequence and tie-break.
    """
    aggs = []
    derived = row_versions(target)
    plain = [c for c in target.value_columns if SEQ_PREFIX + c in derived]
    versioned = [c for c in target.value_columns if c not in plain]
    aggs += [F.max(c).alias(c) for c in plain]
    for c in versioned:
        parts = [F.col(SEQ_PREFIX + c if stored else target.sequence_by).alias("s")]
        if target.tie_break:
            parts.append(F.col(TIE_PREFIX + c if stored else target.tie_break).alias("t"))
        parts.append(F.col(c).alias("v"))
        version = F.struct(*parts)
        if target.ignore_nulls:
            version = F.when(F.col(c).isNotNull(), version)
        aggs.append(F.max(version).alias("_w__" + c))
    aggs.append(F.max(F.struct(*[F.col(a) for a in AUDIT_COLUMNS])).alias("_w__audit"))
    if target.id_col:
        aggs.append((F.max(target.id_col) if stored else F.lit(None).cast("bigint")).alias(target.id_col))
    merged = rows.groupBy(*target.keys).agg(*aggs)
    out = {}
    for c in versioned:
        out[c] = F.col(f"_w__{c}.v")
        out[SEQ_PREFIX + c] = F.col(f"_w__{c}.s")
        if target.tie_break:
            out[TIE_PREFIX + c] = F.col(f"_w__{c}.t")
    for a in AUDIT_COLUMNS:
        out[a] = F.col(f"_w__audit.{a}")
    return merged.withColumns(out).withColumns(derived).select(*target.state_columns())


def _split_state(target: KeyedTarget, state: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """State rows whose key the batch touches, and the rest (NULL-safe key match)."""
    keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in target.keys]).distinct()
    on = key_columns_match(target.keys, "_k_")
    stored = state.select(*target.state_columns())
    return stored.join(keys, on, "left_semi"), stored.join(keys, on, "left_anti")


def fold(target: KeyedTarget, state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into ``state`` by key; new keys get a NULL id.

    Only state rows whose key occurs in the batch are re-aggregated; the
    others pass through a semi/anti join unchanged. When the batch is small
    (a daily load against a large table), adaptive execution broadcasts the
    batch's keys and the untouched state is never shuffled. The result has
    the state layout (public plus hidden version columns).
    """
    touched, untouched = fold_parts(target, state, changes)
    return touched if untouched is None else untouched.unionByName(touched)


def fold_parts(target: KeyedTarget, state: DataFrame | None, changes: DataFrame,
               all_touched: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """(re-aggregated rows of keys in the batch, untouched state rows or None).

    With ``all_touched``, all stored rows are aggregated; those of other keys come out as they were.
    """
    if state is None:
        return _aggregate(target, _typed(target, changes), stored=False), None
    batch = changes_as_state(target, changes)
    if all_touched:
        # Nearly every key has one row on each side, so combining rows before they travel would only sort them once more.
        rows = state.select(*target.state_columns()).unionByName(batch)
        return _aggregate(target, rows.repartition(range_count(rows), *target.keys)), None
    touched, untouched = _split_state(target, state, batch)
    return _aggregate(target, touched.unionByName(batch)), untouched


def state_max_id(target: KeyedTarget, state: DataFrame | None) -> int:
    """Largest id stored so far (0 for an empty target): one scalar."""
    if state is None or not target.id_col:
        return 0
    return int(state.agg(F.max(target.id_col)).first()[0] or 0)


@dataclass
class UpsertResult:
    """The new state of a keyed table, plus the folder of intermediate rows that it reads."""

    table: DataFrame
    folder: str | None = None

    def release(self) -> None:
        if self.folder:
            fs.delete(self.table.sparkSession, self.folder)
            self.folder = None


def _first_load(target: KeyedTarget, changes: DataFrame, in_ranges: bool = False) -> UpsertResult:
    """Fold and number a first load, in which every key is new.

    The rows move once, to the range that their key lies in, unless they are ``in_ranges`` already. There they are sorted,
    folded and numbered, and values carry no versions of their own until the fold is done, so that few bytes are moved and
    sorted.
    """
    order = key_order(target.keys)
    rows = _typed(target, changes)
    ranged = rows if in_ranges else rows.repartitionByRange(range_count(rows), *order)
    folded = _aggregate(target, ranged, stored=False)
    derived = row_versions(target)
    folder = scratch_path(rows.sparkSession, "numbered")
    numbered = number_in_order(folded.drop(target.id_col, *derived).sortWithinPartitions(*order), target.id_col, 0, folder)
    return UpsertResult(numbered.withColumns(derived).select(*folded.columns), folder)


def upsert(target: KeyedTarget, state: DataFrame | None, changes: DataFrame,
           max_id: int | None = None, all_touched: bool = False, in_ranges: bool = False) -> UpsertResult:
    """Fold ``changes`` into ``state``; keys without an id get the next ids.

    Ids are dense and follow ascending key order within the batch of new
    keys; existing ids never change. The re-aggregated rows are written to a
    scratch folder because they are read twice: once for rows that keep their
    id and once for new keys. Call ``release()`` after writing.
    ``max_id``, when the caller knows the largest stored id, saves a scan of
    the id column. ``all_touched``, when the caller knows that ``changes`` hold
    most keys of ``state``, as a whole dump does, saves looking for the others;
    the result is the same either way. ``in_ranges`` tells that the partitions of
    a first load hold ranges of its leading key, in ascending order.
    """
    if target.id_col and state is None:
        return _first_load(target, changes, in_ranges)
    touched, untouched = fold_parts(target, state, changes, all_touched)
    folder = None
    if target.id_col:
        idc, order = target.id_col, key_order(target.keys)
        top = max_id if max_id is not None else state_max_id(target, state)
        folder = scratch_path(touched.sparkSession, "folded")
        derived = row_versions(target)
        touched = touched.drop(*derived)
        touched.write.parquet(f"{folder}/rows", compression=COMPRESSION)
        written = touched.sparkSession.read.schema(touched.schema).parquet(f"{folder}/rows")
        known = written.filter(F.col(idc).isNotNull())
        fresh = written.filter(F.col(idc).isNull()).drop(idc)
        ranged = fresh.repartitionByRange(range_count(fresh), *order).sortWithinPartitions(*order)
        numbered = number_in_order(ranged, idc, top, f"{folder}/numbered")
        touched = known.unionByName(numbered.select(*known.columns)).withColumns(derived)
    table = touched if untouched is None else untouched.unionByName(touched)
    return UpsertResult(table, folder)


def public_view(target: KeyedTarget, state: DataFrame) -> DataFrame:
    """What readers see: the id, declared columns and audit columns."""
    return state.select(*target.public_columns)


def with_unknown_member(df: DataFrame, values: dict, load_dt: dt.datetime,
                        source: str = "SYSTEM") -> DataFrame:
    """Append one sentinel row, assigned by column name.

    Columns not in ``values`` are NULL; the audit path is ``source`` and both
    audit times are the run's load time.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    row = spark.range(1).select(*[
        (F.lit(values[c]) if c in values else F.lit(None)).cast(types[c]).alias(c)
        for c in df.columns if c not in AUDIT_COLUMNS
    ]).withColumns({
        "load_dt": F.lit(load_dt).cast("timestamp"),
        "source_file_path": F.lit(source),
        "source_file_version": F.lit(load_dt).cast("timestamp"),
    })
    return df.unionByName(row.select(*df.columns))


def key_columns_match(keys: Sequence[str], prefix: str):
    """NULL-safe equality of each key with its ``prefix``-named copy."""
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond
