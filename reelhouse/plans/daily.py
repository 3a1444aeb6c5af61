"""The daily refresh: changed rows of all dumps and code lists, applied to the whole warehouse at once.

Feeds hold changed dump rows with the load they came in. One run cleans every feed under the same rules as the
first load, folds the dimensions and then the facts, and reports what each load inserted and updated. A run
takes one load or many; the tables and the report are the same however the loads are cut into runs, in whatever order
their rows arrive, and replays change nothing.

Rows can arrive before what they belong to: a rating before its title, a credit before its person. They wait in
stored tables and enter with the first load by which everything they need is there.

All tables of a run show to readers together, so a failed run leaves the previous complete warehouse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import strict_int
from reelhouse.operators.loads import INSERT
from reelhouse.operators.upsert import KeyedTarget
from reelhouse.plans import gold, silver
from reelhouse.plans.gold import STAR_SCHEMA_SQL
from reelhouse.plans.later_loads import landed_rows
from reelhouse.plans.warehouse import DEFAULT_FIRST_LOAD, GOLD, RULE_LOG, SILVER, Warehouse, built_once, run_graph
from reelhouse.session import scratch_path
from reelhouse.sources.landing import Landing, read_table
from reelhouse.sources.tsv import AUDIT_COLUMNS

FEEDS = ("title_updates", "title_ratings_updates", "title_principals_updates", "title_akas_updates", "name_basics_updates",
         "code_lists_updates")

#: Rows that wait for a title or a person, by the table that they will enter.
WAITING = {"dim_title": "waiting_ratings", "fact_regional_release": "waiting_releases", "fact_work": "waiting_credits"}

REPORT_SCHEMA = "load_dt timestamp, table_name string, rows bigint, inserted bigint, updated bigint"


def load_times(feeds: dict[str, DataFrame]) -> list[dt.datetime]:
    """Every load of the feeds in order: one scalar each."""
    times = reduce(DataFrame.unionByName, [feed.select("load_dt") for feed in feeds.values()])
    return [r["load_dt"] for r in times.distinct().orderBy("load_dt").collect()]


def rating_rows(landed: DataFrame) -> DataFrame:
    return landed.where("tconst is not null").select(
        "tconst", F.col("averagerating").cast("string").try_cast("double").alias("rating"),
        strict_int("numvotes").alias("num_votes"), *AUDIT_COLUMNS)


def genre_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.where("genres is not null").select("tconst", F.explode("genres").alias("genre"), *AUDIT_COLUMNS)


def release_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("tconst", F.coalesce("region_code", F.lit("unk")).alias("region_id"),
                          F.coalesce("language_code", F.lit("unk")).alias("language_id"), "title", *AUDIT_COLUMNS)


def credit_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("tconst", "nconst", "category", "job", F.col("characters").alias("character"), *AUDIT_COLUMNS)


def feed_rows(wh: Warehouse, feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The feeds' rows in the shape of the silver tables, before their rules; ratings have no such table."""
    landed = {name: wh.permitted(landed_rows(feed)) for name, feed in feeds.items()}
    built = {}
    if "title_updates" in landed:
        episodes, ratings = wh.table("bronze_title_episode"), wh.table("bronze_title_ratings")
        # Ratings have a feed of their own.
        built["silver_titles_ratings"] = silver.titles_ratings(landed["title_updates"], ratings.where("false"), episodes)
    if "title_principals_updates" in landed:
        built["silver_principals"] = silver.credited_roles(landed["title_principals_updates"])
    if "title_akas_updates" in landed:
        built["silver_regional_release"] = silver.regional_release(landed["title_akas_updates"])
    if "name_basics_updates" in landed:
        built["silver_names"] = silver.names(landed["name_basics_updates"])
    if "code_lists_updates" in landed:
        lists = landed["code_lists_updates"]
        built["silver_country_codes"] = silver.country_codes(lists.where("code_list = 'country'"))
        built["silver_language_codes"] = silver.language_codes(lists.where("code_list = 'language'"))
    return built


def clean_feeds(wh: Warehouse, feeds: dict[str, DataFrame], loads: list[dt.datetime]) -> dict[str, DataFrame]:
    """The feeds' rows that pass the rules, by silver table, each written as ``<table>_feed``; the rules are logged."""
    built = feed_rows(wh, feeds)
    judged = run_graph({name: ((), lambda name=name, rows=rows: wh.write_clean(name, rows, loads, to=f"{name}_feed")[1])
                        for name, rows in built.items()})
    wh.log_rules([count for counts in judged.values() for count in counts])
    return {name: wh.table(f"{name}_feed") for name in built}


def _with_dimension(wh: Warehouse, rows: DataFrame, name: str, key: str) -> DataFrame:
    """``rows`` with the dimension's id, NULL if it is not there, and ``enters`` no earlier than the dimension's row."""
    target = gold.TARGETS[name]
    ids = wh.table(name).select(F.col(key).alias("_key"), target.id_col)
    joined = rows.join(ids, F.col(key) == F.col("_key"), "left").drop("_key")
    if not wh.exists(f"{name}_changes"):
        return joined
    new = wh.table(f"{name}_changes").where(F.col("image_change") == INSERT).select(
        F.col(key).alias("_key"), F.col("image_load").alias("_since"))
    return joined.join(new, F.col(key) == F.col("_key"), "left").withColumn(
        "enters", F.greatest("enters", "_since")).drop("_key", "_since")


def _enter(wh: Warehouse, target: KeyedTarget, rows: DataFrame, needs: dict[str, str]) -> DataFrame:
    """Rows whose dimensions have arrived, with their ids; the others are stored to wait for the next run."""
    waiting = WAITING.get(target.name)
    if waiting and wh.exists(waiting):
        rows = rows.unionByName(wh.table(waiting))
    columns = rows.columns
    rows = rows.withColumn("enters", F.col("load_dt"))
    for name, key in needs.items():
        rows = _with_dimension(wh, rows, name, key)
    ids = [gold.TARGETS[name].id_col for name in needs]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ids])
    if waiting:
        wh.store.write(f"{target.name}_staged", rows)
        rows = wh.table(f"{target.name}_staged")
        wh.store.write(waiting, rows.where(~complete).select(*columns))
    return rows.where(complete)


def first_load(wh: Warehouse, landing: Landing, load_dt: dt.datetime) -> DataFrame:
    """A whole refresh, after which ratings, releases and credits without a title or person wait; returns its report."""
    with wh.store.together():
        written = {r["table_name"]: r["rows"] for r in wh.refresh(landing, load_dt).collect()}
        titles, people = (wh.table(t).select(k) for t, k in (("dim_title", "tconst"), ("dim_person", "nconst")))
        wh.store.write(WAITING["dim_title"], rating_rows(wh.table("bronze_title_ratings")).join(titles, "tconst", "left_anti"))
        wh.store.write(WAITING["fact_regional_release"],
                       release_rows(wh.table("silver_regional_release")).join(titles, "tconst", "left_anti"))
        found = titles.withColumn("_title", F.lit(True)), people.withColumn("_person", F.lit(True))
        credits = credit_rows(wh.table("silver_principals"))
        incomplete = credits.join(found[0], "tconst", "left").join(found[1], "nconst", "left").where(
            "_title is null or _person is null")
        wh.store.write(WAITING["fact_work"], incomplete.select(*credits.columns))
    return wh.spark.createDataFrame([(load_dt, t, written[t], written[t], 0) for t in GOLD], REPORT_SCHEMA)


def _title_changes(wh: Warehouse, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Changes of titles and of their ratings; ratings without a title wait."""
    waiting = wh.table(WAITING["dim_title"])
    known = wh.table("dim_title").select(F.col("tconst").alias("_key"), F.lit(None).cast("timestamp").alias("_since"))
    new = titles.groupBy(F.col("tconst").alias("_key")).agg(F.min("load_dt").alias("_since")).join(
        known.select("_key"), "_key", "left_anti")
    rated = ratings.unionByName(waiting).join(known.unionByName(new).withColumn("_there", F.lit(True)),
                                              F.col("tconst") == F.col("_key"), "left")
    wh.store.write("dim_title_staged", rated)
    rated = wh.table("dim_title_staged")
    wh.store.write(WAITING["dim_title"], rated.where("_there is null").select(*waiting.columns))
    entering = rated.where("_there").select("tconst", "rating", "num_votes", *AUDIT_COLUMNS,
                                            F.greatest("load_dt", "_since").alias("enters"))
    return gold.title_staging(titles).withColumn("enters", F.col("load_dt")).unionByName(entering, allowMissingColumns=True)


def apply_feeds(wh: Warehouse, feeds: dict[str, DataFrame]) -> DataFrame:
    """Apply every load of ``feeds`` (named as in :data:`FEEDS`) after :func:`first_load`.

    Returns one row per load and gold table: its rows after the load, and the keys that the load inserted and updated.
    """
    loads = load_times(feeds)
    before = {t: wh.store.meta(t)["rows"] for t in GOLD}
    with wh.store.together():
        clean = clean_feeds(wh, feeds, loads)
        titles, ratings = clean["silver_titles_ratings"], rating_rows(landed_rows(feeds["title_ratings_updates"]))
        genres = genre_rows(titles)
        releases, credits = release_rows(clean["silver_regional_release"]), credit_rows(clean["silver_principals"])

        def dimension(target: KeyedTarget, changes: Callable[[], DataFrame]) -> Callable[[], dict]:
            return lambda: wh.fold_loads(target, changes())

        def fact(target: KeyedTarget, rows: DataFrame, needs: dict[str, str]) -> tuple[tuple[str, ...], Callable[[], dict]]:
            return tuple(needs), lambda: wh.fold_loads(target, _enter(wh, target, rows, needs))

        # Each fact waits for the dimensions whose ids it stores.
        changed = run_graph({
            "dim_title": ((), dimension(gold.DIM_TITLE, lambda: _title_changes(wh, titles, ratings))),
            "dim_person": ((), dimension(gold.DIM_PERSON, lambda: clean["silver_names"])),
            "dim_region": ((), dimension(gold.DIM_REGION, lambda: clean["silver_country_codes"])),
            "dim_language": ((), dimension(gold.DIM_LANGUAGE, lambda: clean["silver_language_codes"])),
            "fact_genre": fact(gold.FACT_GENRE, genres, {"dim_title": "tconst"}),
            "fact_regional_release": fact(gold.FACT_REGIONAL_RELEASE, releases, {"dim_title": "tconst"}),
            "fact_work": fact(gold.FACT_WORK, credits, {"dim_title": "tconst", "dim_person": "nconst"}),
        })
    report = []
    for table in GOLD:
        rows = before[table]
        for load in loads:
            inserted, updated = changed[table].get(load, (0, 0))
            rows += inserted
            report.append((load, table, rows, inserted, updated))
    return wh.spark.createDataFrame(report, REPORT_SCHEMA)


def all_loads(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    """A new warehouse after a first load of ``folder`` and every later load of its feeds, with the report of all loads."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse_daily"))
    report = first_load(wh, Landing(spark, folder), DEFAULT_FIRST_LOAD)
    return wh, report.unionByName(apply_feeds(wh, {name: read_table(spark, folder, name) for name in FEEDS}))


def refreshed_warehouse(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    """What :func:`all_loads` gives, built once per process; its callers only read it."""
    def build() -> tuple[Warehouse, str]:
        wh, report = all_loads(spark, folder)
        return wh, wh.store.write("load_report", report.coalesce(1))

    wh, path = built_once(spark, "daily_refresh", folder, build)
    return wh, spark.read.parquet(path)


def warehouse_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, new keys and updated keys of every gold table after each load."""
    return refreshed_warehouse(spark, folder)[1]


def refresh_rule_log(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each load every rule passed and dropped, recorded while the rows were cleaned."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse_rules"))
    wh.add_missing(Landing(spark, folder), DEFAULT_FIRST_LOAD, SILVER)
    feeds = {name: read_table(spark, folder, name) for name in FEEDS if name != "title_ratings_updates"}
    clean_feeds(wh, feeds, load_times(feeds))
    return wh.table(RULE_LOG)


# Reference SQL (DuckDB dialect) over the stored tables.

_FIRST = "TIMESTAMPTZ '2026-04-30 00:00:00+00'"


def _whole_number(column: str) -> str:
    return f"CASE WHEN regexp_matches(CAST({column} AS VARCHAR), '^-?[0-9]+$') THEN TRY_CAST({column} AS INTEGER) END"


# Every row that a gold table ever gets, with the load it came in and the one it enters with.
ARRIVALS_SQL = STAR_SCHEMA_SQL + f"""
, new_titles AS (
    SELECT u.*, e.parentTconst, e.seasonNumber, e.episodeNumber FROM title_updates u LEFT JOIN title_episode e USING (tconst)
    WHERE tconst IS NOT NULL AND {_whole_number("isAdult")} IN (0, 1)
), title_arrivals AS (
    SELECT tconst, min(load_dt) AS arrived FROM (
        SELECT tconst, {_FIRST} AS load_dt FROM dim_title UNION ALL SELECT tconst, load_dt FROM new_titles) GROUP BY tconst
), person_arrivals AS (
    SELECT nconst, min(load_dt) AS arrived FROM (
        SELECT nconst, {_FIRST} AS load_dt FROM dim_person
        UNION ALL SELECT nconst, load_dt FROM name_basics_updates WHERE nconst IS NOT NULL) GROUP BY nconst
), all_ratings AS (
    SELECT tconst, averageRating AS rating, numVotes AS num_votes, {_FIRST} AS load_dt FROM title_ratings
    UNION ALL SELECT tconst, averageRating, numVotes, load_dt FROM title_ratings_updates
), dim_region_rows AS (
    SELECT {_FIRST} AS load_dt, {_FIRST} AS enters, region_code, country FROM dim_region
    UNION ALL SELECT load_dt, load_dt, lower(code), coalesce(country, 'Unknown') FROM code_lists_updates
    WHERE code_list = 'country' AND code IS NOT NULL
), dim_language_rows AS (
    SELECT {_FIRST} AS load_dt, {_FIRST} AS enters, * FROM dim_language
    UNION ALL SELECT load_dt, load_dt, lower(set_1), iso_language_names, endonyms, scope, type FROM code_lists_updates
    WHERE code_list = 'language' AND set_1 IS NOT NULL
), dim_person_rows AS (
    SELECT {_FIRST} AS load_dt, {_FIRST} AS enters, nconst, primaryname, birthyear, deathyear FROM dim_person
    UNION ALL SELECT load_dt, load_dt, nconst, primaryName, {_whole_number("birthYear")}, {_whole_number("deathYear")}
    FROM name_basics_updates WHERE nconst IS NOT NULL
), dim_title_rows AS (
    SELECT {_FIRST} AS load_dt, {_FIRST} AS enters, tconst, title_type, primary_title, original_title, is_adult, start_year,
           end_year, runtime_minutes, is_episode, parent_tconst, season_number, episode_number,
           NULL::DOUBLE AS rating, NULL::INTEGER AS num_votes FROM dim_title
    UNION ALL SELECT load_dt, load_dt, tconst, titleType, primaryTitle, originalTitle, isAdult = '1', startYear, endYear,
           {_whole_number("runtimeMinutes")}, parentTconst IS NOT NULL, parentTconst, seasonNumber, episodeNumber, NULL, NULL
    FROM new_titles
    UNION ALL SELECT load_dt, greatest(load_dt, arrived), tconst, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
           NULL, rating, num_votes FROM all_ratings JOIN title_arrivals USING (tconst)
), fact_genre_rows AS (
    SELECT {_FIRST} AS load_dt, {_FIRST} AS enters, tconst, genre FROM fact_genre
    UNION ALL SELECT load_dt, load_dt, tconst, unnest(string_split(genres, ',')) FROM new_titles WHERE genres IS NOT NULL
), all_releases AS (
    SELECT {_FIRST} AS load_dt, titleId AS tconst, region, language, title FROM title_akas
    UNION ALL SELECT load_dt, titleId, region, language, title FROM title_akas_updates
), fact_regional_release_rows AS (
    SELECT load_dt, greatest(load_dt, arrived) AS enters, tconst, coalesce(lower(region), 'unk') AS region_id,
           coalesce(lower(language), 'unk') AS language_id, title
    FROM all_releases JOIN title_arrivals USING (tconst) WHERE region IS NOT NULL OR language IS NOT NULL
), feed_characters AS (
    SELECT *, CASE WHEN json_valid(characters) AND json_type(characters) = 'ARRAY'
                   THEN from_json(characters, '["VARCHAR"]') END AS chars FROM title_principals_updates
), all_credits AS (
    SELECT {_FIRST} AS load_dt, tconst, nconst, category, job, characters AS character FROM silver_principals
    UNION ALL SELECT load_dt, tconst, nconst, category, job,
           unnest(CASE WHEN len(chars) > 0 THEN chars ELSE [NULL::VARCHAR] END) FROM feed_characters
), fact_work_rows AS (
    SELECT load_dt, greatest(load_dt, t.arrived, p.arrived) AS enters, c.tconst, c.nconst, category, job, character
    FROM all_credits c JOIN title_arrivals t ON t.tconst = c.tconst JOIN person_arrivals p ON p.nconst = c.nconst
), loads AS (
    SELECT {_FIRST} AS load_dt""" + "".join(f" UNION SELECT load_dt FROM {feed}" for feed in FEEDS) + "\n)"


def _changes_sql(target: KeyedTarget) -> str:
    """Inserted and updated keys of one gold table per load."""
    keys = ", ".join(f'"{k}"' for k in target.keys)
    values = [c for c in target.value_columns if c not in ("title_id", "person_id")]
    newest = "".join(f""", max({{'s': load_dt, 'v': "{c}"}}) FILTER (WHERE "{c}" IS NOT NULL) AS "{c}\"""" for c in values)
    held = "".join(f""", (max("{c}") OVER so_far).v AS "{c}\"""" for c in values)
    image = "{'there': true" + "".join(f""", '{c}': "{c}\"""" for c in values) + "}"
    return f"""
SELECT l.load_dt, '{target.name}' AS table_name, CAST(sum(count(*) FILTER (WHERE before IS NULL AND enters IS NOT NULL))
       OVER (ORDER BY l.load_dt) AS BIGINT) AS rows, count(*) FILTER (WHERE before IS NULL AND enters IS NOT NULL) AS inserted,
       count(*) FILTER (WHERE before IS NOT NULL AND before IS DISTINCT FROM image) AS updated
FROM loads l LEFT JOIN (
    SELECT enters, {image} AS image, lag({image}) OVER (PARTITION BY {keys} ORDER BY enters) AS before FROM (
        SELECT {keys}, enters{held} FROM (SELECT {keys}, enters{newest} FROM {target.name}_rows GROUP BY {keys}, enters)
        WINDOW so_far AS (PARTITION BY {keys} ORDER BY enters))
) c ON c.enters = l.load_dt GROUP BY l.load_dt"""


WAREHOUSE_DAILY_REFRESH_SQL = ARRIVALS_SQL + "\nUNION ALL".join(_changes_sql(t) for t in gold.DIMENSIONS + gold.FACTS)
