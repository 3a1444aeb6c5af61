"""The daily refresh on small feeds with hand-written results; the names and numbers are made up for the tests."""

import datetime as dt
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from reelhouse.functions.columns import inferred_types
from reelhouse.operators.upsert import KeyedTarget, changes_as_state
from reelhouse.operators.loads import changes_per_load, load_images, state_after
from reelhouse.plans import daily, gold
from reelhouse.sources.snapshots import SnapshotStore

AUDIT = ", load_dt timestamp, source_file_path string, source_file_version timestamp"
TABLES = {
    "title_basics": ("tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, startYear int, "
                     "endYear int, runtimeMinutes string, genres string",
                     [("t1", "movie", "One", "One", "0", 1990, None, "90", "Drama"),
                      ("t2", "movie", "Two", "Two", "2", 1991, None, None, "War")]),
    "title_ratings": ("tconst string, averageRating double, numVotes int", [("t1", 5.0, 10), ("t3", 7.0, 3)]),
    "title_episode": ("tconst string, parentTconst string, seasonNumber int, episodeNumber int", [("t3", "t1", 1, 2)]),
    "title_principals": ("tconst string, ordering int, nconst string, category string, job string, characters string",
                         [("t1", 1, "n1", "actor", None, '["Ann"]'), ("t1", 2, "n2", "writer", None, None),
                          ("t3", 1, "n1", "self", None, None), ("t1", 3, None, "self", None, None)]),
    "title_crew": ("tconst string, directors string, writers string", [("t1", "n1", None)]),
    "title_akas": ("titleId string, ordering int, title string, region string, language string, types string, "
                   "attributes string, isOriginalTitle int", [("t1", 1, "Eins", "DE", None, None, None, 0),
                                                              ("t3", 1, "Drei", "DE", None, None, None, 0)]),
    "name_basics": ("nconst string, primaryName string, birthYear string, deathYear string, primaryProfession string, "
                    "knownForTitles string", [("n1", "Ada", "1950", None, None, None)]),
    "country_codes": ("code string, country string", [("DE", "Germania")]),
    "language_codes": ("iso_language_names string, set_1 string, set_2_t string, set_2_b string, set_3 string, scope string, "
                       "type string, endonyms string, other_names string, notes string",
                       [("German", "de", None, None, None, "I", "L", "Deutsch", None, None)]),
}
NEW_TITLE = ("t3", "tvEpisode", "Three", "Three", "0", None, None, None, "Drama,News")
FEEDS = {
    "title_updates": ("title_basics", [(2, NEW_TITLE), (1, ("t1", None, "One!", None, "0", None, None, None, "Drama,Crime")),
                                       (3, ("t2", "movie", "Too", None, "2000", None, None, None, "Sport"))]),
    "title_ratings_updates": ("title_ratings", [(2, ("t1", 6.0, 12)), (1, ("t3", 7.5, None)), (3, ("t1", None, 12))]),
    "title_principals_updates": ("title_principals", [(1, ("t1", 4, "n3", "actor", None, '["Bo"]')),
                                                      (3, ("t1", 1, "n1", "actor", None, '["Ann"]'))]),
    "title_akas_updates": ("title_akas", [(1, ("t3", 1, "Drei!", "de", None, None, None, 0)),
                                          (3, ("t1", 1, "Uno", "DE", None, None, None, 0))]),
    "name_basics_updates": ("name_basics", [(3, ("n3", "Cy", None, None, None, None)), (1, ("n2", "Bo", "19??", None, None, None))]),
    "code_lists_updates": ("country_codes", [(2, ("de", "Germany")), (2, (None, "Nowhere"))]),
}


def day(n):
    return dt.datetime(2026, 5, n)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("catalogue"))
    for name, (ddl, rows) in TABLES.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{path}/{name}.parquet")
    for name, (table, rows) in FEEDS.items():
        ddl = TABLES[table][0] + AUDIT
        feed = spark.createDataFrame([(*row, day(n), "f", day(n)) for n, row in rows + rows[:1]], ddl)
        if name == "code_lists_updates":
            for column in TABLES["language_codes"][0].split(", "):
                feed = feed.withColumn(column.split()[0], F.lit(None).cast("string"))
            feed = feed.withColumn("code_list", F.lit("country"))
        feed.write.parquet(f"{path}/{name}.parquet")
    return path


def contents(wh):
    return {t: sorted(map(str, wh.table(t).drop("load_dt", "source_file_path", "source_file_version").collect()))
            for t in gold.TARGETS}


def test_images_of_late_missing_and_replayed_values(spark):
    target = KeyedTarget(name="t", schema="k string, v string, w int", keys=("k",), id_col="id")

    def changes(*rows):
        return spark.createDataFrame([(k, v, w, day(n), "f", day(n)) for k, v, w, n in rows], "k string, v string, w int" + AUDIT)

    state = changes_as_state(target, changes(("a", "old", 1, 5), (None, "x", None, 5))).withColumn("id", F.xxhash64("k"))
    images = load_images(target, state, changes(
        ("a", "late", None, 2), ("a", None, None, 6), ("a", "new", None, 7), ("b", "p", 1, 7), ("b", "q", None, 7),
        (None, "x", None, 8), ("c", None, None, 6), ("a", "new", None, 7)))
    counts = {r.image_load.day: (r.inserted, r.updated) for r in changes_per_load(images).collect()}
    assert {n: c for n, c in counts.items() if any(c)} == {6: (1, 0), 7: (1, 1)}
    after = {r.k: (r.v, r.w, r.id) for r in state_after(target, state, images, 10).collect()}
    ids = {r.k: r.id for r in state.collect()}
    assert after == {"a": ("new", 1, ids["a"]), None: ("x", None, ids[None]), "c": (None, None, 11), "b": ("q", 1, 12)}


def test_tables_written_together_show_together(spark, scratch):
    store, reader = SnapshotStore(spark, scratch), SnapshotStore(spark, scratch)
    store.write("a", spark.range(1))
    with pytest.raises(RuntimeError):
        with store.together():
            store.write("a", spark.range(2))
            assert (store.read("a").count(), reader.read("a").count()) == (2, 1)
            raise RuntimeError
    assert store.read("a").count() == 1
    with store.together():
        store.write("a", spark.range(3))
        store.write("b", spark.range(3))
        assert reader.read("b") is None
    assert reader.read("a").count() == reader.read("b").count() == 3
    # Another object of the same run deletes them all when it drops the table.
    assert reader.drop("a") and len(list(Path(scratch, "a").glob("v=*"))) == 1  # what marks it as dropped


def test_types_fit_every_value(spark):
    rows = [("1", "-7", "1", "1.5", "1", "1e5", None, "007", "1"), ("2", "9999999999", "x", "3", "99999999999999999999", None, None, "0", "1 ")]
    df = spark.createDataFrame(rows, ", ".join(f"`c {k}` string" for k in range(9)))
    assert list(inferred_types(df, df.columns).values()) == [
        "int", "bigint", "string", "double", "string", "string", "string", "int", "string"]
