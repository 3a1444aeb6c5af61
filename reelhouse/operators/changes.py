"""Change feed between two snapshots of a keyed table.

Rows are matched by key with NULL equal to NULL. A key found only in the
newer snapshot is an insert; a key in both whose compared columns differ
(NULL-safe) yields a pre-image and a post-image. Keys are never deleted by
the upserts of this package, so a key only in the older snapshot is
reported as a delete for completeness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(change_type, *columns) rows: ``insert``, ``update_preimage``, ``update_postimage``, ``delete``.

    ``columns`` are the compared columns and must include the keys; audit
    columns are usually left out, since every reload moves them. One
    shuffled full outer join on the keys does the matching.
    """
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in columns], F.lit(True).alias("_in_before"))
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in columns], F.lit(True).alias("_in_after"))
    on = None
    for k in keys:
        cond = F.col(f"b_{k}").eqNullSafe(F.col(f"a_{k}"))
        on = cond if on is None else on & cond
    joined = b.join(a, on, "full_outer")
    differs = None
    for c in columns:
        d = ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        differs = d if differs is None else differs | d

    def image(kind: str, side: str):
        return F.struct(F.lit(kind).alias("change_type"), *[F.col(f"{side}_{c}").alias(c) for c in columns])

    in_b = F.col("_in_before").isNotNull()
    in_a = F.col("_in_after").isNotNull()
    images = (F.when(in_a & ~in_b, F.array(image("insert", "a")))
              .when(in_b & ~in_a, F.array(image("delete", "b")))
              .when(differs, F.array(image("update_preimage", "b"), image("update_postimage", "a")))
              .otherwise(F.array()))
    return joined.select(F.explode(images).alias("c")).select("c.*")


def apply_change_feed(before: DataFrame, feed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Replay a change feed onto ``before``: the inverse check of :func:`change_feed`."""
    changed = feed.filter(F.col("change_type") != "update_preimage")
    removed = feed.filter(F.col("change_type").isin("update_preimage", "delete")).select(*keys)
    kept = before.select(*columns).join(removed, [before[k].eqNullSafe(removed[k]) for k in keys], "left_anti")
    return kept.unionByName(changed.filter(F.col("change_type") != "delete").select(*columns))
