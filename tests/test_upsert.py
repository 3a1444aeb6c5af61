"""The keyed fold: NULL-ignoring updates, late and replayed batches, stable ids, change feed."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.operators import ids
from reelhouse.operators.changes import apply_change_feed, change_feed
from reelhouse.operators.upsert import KeyedTarget, public_view, upsert

TARGET = KeyedTarget(name="t", schema="key string, a string, b int", keys=("key",), id_col="id")
DDL = "key string, a string, b int, load_dt timestamp, source_file_path string, source_file_version timestamp"


def batch(spark, rows):
    return spark.createDataFrame(
        [(k, a, b, dt.datetime(2026, 5, 1) + dt.timedelta(days=seq), "f", dt.datetime(2026, 5, 1))
         for k, seq, a, b in rows], DDL)


def apply(spark, state, rows):
    result = upsert(TARGET, state, batch(spark, rows))
    table = spark.createDataFrame(result.table.collect(), result.table.schema)
    result.release()
    return table


def view(state):
    return sorted((r.id, r.key, r.a, r.b) for r in public_view(TARGET, state).collect())


def test_sequence_of_batches(spark):
    s1 = apply(spark, None, [("m", 10, "x", 1), ("n", 10, "y", None)])
    assert view(s1) == [(1, "m", "x", 1), (2, "n", "y", None)]
    b2 = [("m", 30, None, 2), ("c", 30, "z", 3)]
    s2 = apply(spark, s1, b2)
    assert view(s2) == [(1, "m", "x", 2), (2, "n", "y", None), (3, "c", "z", 3)]
    s3 = apply(spark, s2, [("m", 20, "w", 9)])
    assert view(s3) == [(1, "m", "w", 2), (2, "n", "y", None), (3, "c", "z", 3)]
    s4 = apply(spark, s3, b2)
    assert view(s4) == view(s3)
    cols = ["id", "key", "a", "b"]
    feed = change_feed(public_view(TARGET, s3), public_view(TARGET, s4), ["key"], cols)
    assert feed.count() == 0
    feed = change_feed(public_view(TARGET, s1), public_view(TARGET, s2), ["key"], cols)
    kinds = sorted((r.change_type, r.key) for r in feed.collect())
    assert kinds == [("insert", "c"), ("update_postimage", "m"), ("update_preimage", "m")]
    rebuilt = apply_change_feed(public_view(TARGET, s1).select(*cols), feed, ["key"], cols)
    assert sorted(tuple(r) for r in rebuilt.collect()) == view(s2)


def test_null_keys_are_one_key(spark):
    s = apply(spark, None, [(None, 1, "x", None), (None, 2, None, 5), ("k", 1, "y", 1)])
    assert view(s) == [(1, None, "x", 5), (2, "k", "y", 1)]


changes = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 5),
              st.one_of(st.none(), st.sampled_from(["p", "q", "r"])), st.one_of(st.none(), st.integers(0, 3))),
    min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=changes, cut=st.integers(0, 12), data=st.data())
def test_any_batching_order_or_replay_gives_same_values(spark, rows, cut, data):
    whole = apply(spark, None, rows)
    shuffled = data.draw(st.permutations(rows))
    cut = min(cut, len(shuffled))
    state = None
    for part in (shuffled[:cut], shuffled[cut:], shuffled[:cut]):
        if part:
            state = apply(spark, state, part)
    def values(s):
        return sorted((r.key, r.a, r.b) for r in public_view(TARGET, s).collect())

    assert values(state) == values(whole)
    ids = [r.id for r in public_view(TARGET, state).collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_first_load_leaves_no_numbered_copy(spark, scratch):
    batch(spark, [("b", 1, "x", 1), ("a", 1, "y", None), ("b", 2, None, 5)]).write.parquet(f"{scratch}/changes")
    result = upsert(TARGET, None, spark.read.parquet(f"{scratch}/changes"))
    assert view(result.table) == [(1, "a", "y", None), (2, "b", "x", 5)]
    folder = result.folder.removeprefix("file:")
    assert os.path.isdir(folder)
    result.release()
    assert not os.path.exists(folder)


def test_later_load_leaves_nothing_behind(spark, scratch):
    first = apply(spark, None, [("a", 1, "x", 1), ("b", 1, "y", 2)])
    result = upsert(TARGET, first, batch(spark, [("b", 2, "z", None), ("c", 2, "w", 3)]))
    assert view(result.table) == [(1, "a", "x", 1), (2, "b", "z", 2), (3, "c", "w", 3)]
    folder = result.folder.removeprefix("file:")
    assert os.path.isdir(folder)
    result.release()
    assert not os.path.exists(folder)


def test_whole_dump_folds_like_any_batch(spark):
    first = apply(spark, None, [("a", 1, "x", 1), (None, 1, "n", 7), ("gone", 1, "y", 2)])
    dump = batch(spark, [("a", 2, None, 5), (None, 2, "m", None), ("new", 2, "w", 3), ("new", 2, "v", None)])
    whole = upsert(TARGET, first, dump, all_touched=True)
    assert view(whole.table.where("key is not null")) == [(2, "a", "x", 5), (3, "gone", "y", 2), (4, "new", "w", 3)]
    assert view(whole.table.where("key is null")) == [(1, None, "m", 7)]
    whole.release()


def test_large_inputs_are_sorted_in_more_parts(spark, scratch, monkeypatch):
    spark.range(20000).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    assert ids.range_count(rows) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(ids, "_PART_BYTES", 1000)
    assert ids.range_count(rows) > 40
