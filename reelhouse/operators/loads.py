"""Several loads folded into a keyed table at once, with what each of them changed.

Applying loads one after the other rewrites the table for each. Here every key that the loads touch gets one
image per load: its values once that load is in. The images come from a running maximum over the key's loads of
(load time, tie-break, value), the same fold that :mod:`reelhouse.operators.upsert` takes over all rows, so the last image
equals what single upserts leave. A key has as many images as loads at most, however its rows are spread.

A change may carry ``enters``, the load in which it takes effect, when that is later than the load it came in: a
fact that waited for its dimension, for example. Its values still rank by their own load time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.ids import assign_ids
from reelhouse.operators.upsert import SEQ_PREFIX, TIE_PREFIX, KeyedTarget, key_columns_match
from reelhouse.sources.tsv import AUDIT_COLUMNS

INSERT, UPDATE, SAME = "insert", "update", "same"


def _versions(target: KeyedTarget, df: DataFrame, seq: dict[str, Column], tie: dict[str, Column], load: Column,
              row_id: Column) -> DataFrame:
    """Keys, the load, the id, and every value with the version it ranks by."""
    types = {f.name: f.dataType for f in target.struct.fields}
    have = set(df.columns)
    columns = []
    for c in target.value_columns:
        value = (F.col(c) if c in have else F.lit(None)).cast(types[c])
        version = F.struct(seq[c].alias("seq"), tie[c].alias("tie"), value.alias("value"))
        columns.append(F.when(value.isNotNull(), version).alias(f"_v_{c}"))
    return df.select(*[F.col(k).cast(types[k]).alias(k) for k in target.keys], load.cast("timestamp").alias("_load"),
                     row_id.cast("bigint").alias("_id"), F.struct(*AUDIT_COLUMNS).alias("_audit"), *columns)


def load_images(target: KeyedTarget, state: DataFrame, changes: DataFrame, every: bool = False) -> DataFrame:
    """The images of every key in ``changes``, one per load that changed it, and its last one in any case.

    With ``every``, loads that held a key but changed nothing have an image of it too.

    * the columns of the stored state; the id of a new key is NULL
    * ``image_load``: the load, and ``image_change``: ``insert``, ``update`` or ``same``
    * ``image_before``: for updates, the values before the load
    * ``image_last``: whether the image is the key's newest; ``image_since``: the load that brought a new key
    """
    values = target.value_columns
    plain = F.lit(None).cast("string")
    tie = F.col(target.tie_break).cast("string") if target.tie_break else plain
    enters = F.coalesce("enters", target.sequence_by) if "enters" in changes.columns else F.col(target.sequence_by)
    batch = _versions(target, changes, dict.fromkeys(values, F.col(target.sequence_by)), dict.fromkeys(values, tie), enters,
                      F.lit(None))
    touched = state.join(batch.select(*[F.col(k).alias(f"_k_{k}") for k in target.keys]).distinct(),
                         key_columns_match(target.keys, "_k_"), "left_semi")
    known = _versions(target, touched, {c: F.col(SEQ_PREFIX + c) for c in values},
                      {c: F.col(TIE_PREFIX + c) if target.tie_break else plain for c in values}, F.lit(None),
                      F.col(target.id_col) if target.id_col else F.lit(None)).withColumn("_stored", F.lit(True))
    # Dealt out by key once, for the grouping and for both windows.
    rows = known.unionByName(batch.withColumn("_stored", F.lit(False))).repartition(*target.keys)
    held = ["_id", "_audit", *[f"_v_{c}" for c in values]]
    per_load = rows.groupBy(*target.keys, "_load").agg(F.max("_stored").alias("_stored"), *[F.max(c).alias(c) for c in held])
    loads = Window.partitionBy(*target.keys).orderBy(F.col("_load").asc_nulls_first())
    so_far = loads.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_load.select(*target.keys, "_load", "_stored", *[F.max(c).over(so_far).alias(c) for c in held])
    now = F.struct(*[F.col(f"_v_{c}.value").alias(c) for c in values], F.lit(True).alias("present"))
    compared = running.withColumns({
        "image_before": F.lag(now).over(loads), "image_last": F.lead(F.lit(1)).over(loads).isNull(),
        "image_since": F.first("_load").over(so_far)})
    change = (F.when(F.col("image_before").isNull(), INSERT)
              .when(F.col("image_before").eqNullSafe(now), SAME).otherwise(UPDATE))
    images = compared.where("not _stored").withColumn("image_change", change)
    if not every:
        images = images.where((F.col("image_change") != SAME) | F.col("image_last"))
    out = {**{c: F.col(f"_v_{c}.value") for c in values}, **{SEQ_PREFIX + c: F.col(f"_v_{c}.seq") for c in values},
           **{a: F.col(f"_audit.{a}") for a in AUDIT_COLUMNS}}
    if target.tie_break:
        out |= {TIE_PREFIX + c: F.col(f"_v_{c}.tie") for c in values}
    if target.id_col:
        out[target.id_col] = F.col("_id")
    before = F.when(F.col("image_change") == UPDATE, F.col("image_before").dropFields("present"))
    return images.withColumns(out).select(
        *target.state_columns(), F.col("_load").alias("image_load"), "image_change",
        before.alias("image_before"), "image_last", "image_since")


def with_newest(target: KeyedTarget, state: DataFrame, images: DataFrame) -> DataFrame:
    """The stored rows, with the newest image in place of every row that has one."""
    newest, columns = images.where("image_last"), target.state_columns()
    keys = newest.select(*[F.col(k).alias(f"_k_{k}") for k in target.keys])
    untouched = state.select(*columns).join(keys, key_columns_match(target.keys, "_k_"), "left_anti")
    return untouched.unionByName(newest.select(*columns))


def _new_ids(target: KeyedTarget, images: DataFrame, max_id: int) -> DataFrame:
    """The newest images of new keys. Each load gives its new keys the next ids after ``max_id``, in key order."""
    fresh = images.where("image_last").where(F.col(target.id_col).isNull()).drop(target.id_col)
    return assign_ids(fresh, ["image_since", *target.keys], target.id_col, start=max_id)


def with_new_ids(target: KeyedTarget, images: DataFrame, max_id: int = 0) -> DataFrame:
    """``images`` in which every image of a new key has the id that its first load gave it."""
    if not target.id_col:
        return images
    new = F.col(target.id_col).isNull()
    ids = _new_ids(target, images.select(*target.keys, target.id_col, "image_last", "image_since"), max_id).select(
        *[F.col(k).alias(f"_k_{k}") for k in target.keys], F.col(target.id_col).alias("_new_id"))
    numbered = images.where(new).join(ids, key_columns_match(target.keys, "_k_")).withColumn(target.id_col, F.col("_new_id"))
    return images.where(~new).unionByName(numbered.select(*images.columns))


def state_after(target: KeyedTarget, state: DataFrame, images: DataFrame, max_id: int = 0) -> DataFrame:
    """The table once all loads are in. Each load gives its new keys the next ids after ``max_id``, in key order."""
    keys = images.where("image_last").select(*[F.col(k).alias(f"_k_{k}") for k in target.keys])
    columns = target.state_columns()
    untouched = state.select(*columns).join(keys, key_columns_match(target.keys, "_k_"), "left_anti")
    newest = images.where("image_last")
    if not target.id_col:
        return untouched.unionByName(newest.select(*columns))
    fresh = newest.where(F.col(target.id_col).isNull()).drop(target.id_col)
    numbered = assign_ids(fresh, ["image_since", *target.keys], target.id_col, start=max_id)
    parts = [untouched, newest.where(F.col(target.id_col).isNotNull()), numbered]
    return reduce(DataFrame.unionByName, [p.select(*columns) for p in parts])


def changes_per_load(images: DataFrame) -> DataFrame:
    """``image_load``, ``inserted`` and ``updated`` keys."""
    return images.groupBy("image_load").agg(F.count_if(F.col("image_change") == INSERT).alias("inserted"),
                                            F.count_if(F.col("image_change") == UPDATE).alias("updated"))
