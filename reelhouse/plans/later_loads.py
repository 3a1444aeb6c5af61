"""Later loads of people, credits, localised titles and code lists, applied to their stored tables.

Each feed holds changed and new dump rows with the load they came in. Known ids stay, and the new keys of each load get the
next ids in key order. Every load leaves its result in a folder of its own. The table gets one new version when all loads are in,
and a failed run leaves the previous version readable. Arrival order and replays change nothing, and no row is ever deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import normalize_columns
from reelhouse.operators.loads import load_images, with_new_ids, with_newest
from reelhouse.operators.upsert import KeyedTarget
from reelhouse.plans import gold, silver
from reelhouse.plans.gold import STAR_SCHEMA_SQL
from reelhouse.plans.warehouse import DEFAULT_FIRST_LOAD, Warehouse
from reelhouse.session import scratch_path
from reelhouse.sources.landing import Landing, read_table
from reelhouse.sources.tsv import AUDIT_COLUMNS

def apply_loads(warehouse: Warehouse, target: KeyedTarget, changes: DataFrame) -> list[dt.datetime]:
    """Upsert ``changes`` into ``target`` load by load, in load order; returns the load times.

    All loads are folded in one pass, so the number of Spark jobs does not grow with theirs. Each load's result, the rows that
    it touched as they stand once it is in, goes to a folder of its own (``image_load=<load time>``). The table is written
    once, as its next version, from each row's newest image.
    """
    spark = warehouse.spark
    root = scratch_path(spark, f"loads_{target.name}")
    warehouse.permitted(changes).where("load_dt is not null").write.parquet(f"{root}/staged")
    staged = spark.read.parquet(f"{root}/staged")
    # The distinct load times: one scalar per load.
    loads = [r["load_dt"] for r in staged.select("load_dt").distinct().orderBy("load_dt").collect()]
    if not loads:
        return loads
    if not warehouse.exists(target.name):
        warehouse.upsert_table(target, staged.where(F.col("load_dt") == F.lit(loads[0])))
    state, top = warehouse.state(target.name), warehouse.store.meta(target.name).get("max_id", 0)
    load_images(target, state, staged, every=True).write.parquet(f"{root}/images")
    images = with_new_ids(target, spark.read.parquet(f"{root}/images"), top)
    # Ranges of loads and keys, so that a load's folder gets few files and a large load several tasks.
    images.repartitionByRange("image_load", *target.keys).write.partitionBy("image_load").parquet(f"{root}/loads")
    results = spark.read.schema(images.schema).parquet(f"{root}/loads")
    warehouse.write_keyed(target, with_newest(target, state, results), top)
    return loads


def landed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows shaped like a landed dump: text fields, normalised names, the feed's own audit columns."""
    fields = [F.col(f"`{c}`").cast("string").alias(c) for c in feed.columns if c not in AUDIT_COLUMNS]
    return normalize_columns(feed.select(*fields, *AUDIT_COLUMNS))


def _first_load(spark: SparkSession, folder: str, *names: str) -> Warehouse:
    """A warehouse of its own, so that later loads do not show in reports on the first one."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse_updates"))
    wh.add_missing(Landing(spark, folder), DEFAULT_FIRST_LOAD, names)
    return wh


def people_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The person dimension after every later people dump."""
    wh = _first_load(spark, folder, "dim_person")
    people = silver.names(landed_rows(read_table(spark, folder, "name_basics_updates")))
    apply_loads(wh, gold.DIM_PERSON, silver.clean("silver_names", people))
    return wh.table("dim_person").select("person_id", *gold.DIM_PERSON.columns)


def releases_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The regional release fact after every later dump of localised titles."""
    wh = _first_load(spark, folder, "fact_regional_release")
    releases = silver.regional_release(landed_rows(read_table(spark, folder, "title_akas_updates")))
    apply_loads(wh, gold.FACT_REGIONAL_RELEASE, gold.regional_release_staging(
        silver.clean("silver_regional_release", releases), wh.table("dim_title")))
    return wh.table("fact_regional_release").select("regional_release_surr_key", *gold.FACT_REGIONAL_RELEASE.columns)


def credits_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The credit fact after every later credit dump, with the newest feed row behind each credit.

    The audit columns are NULL for credits that only the first load holds.
    """
    wh = _first_load(spark, folder, "fact_work")
    roles = silver.credited_roles(landed_rows(read_table(spark, folder, "title_principals_updates")))
    apply_loads(wh, gold.FACT_WORK, gold.work_staging(
        silver.clean("silver_principals", roles), wh.table("dim_title"), wh.table("dim_person")))
    updated = F.col("load_dt") > F.lit(DEFAULT_FIRST_LOAD)
    return wh.table("fact_work").select("work_surr_key", *gold.FACT_WORK.columns,
                                        *[F.when(updated, F.col(c)).alias(c) for c in AUDIT_COLUMNS])


def codes_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Region and language codes with their names after every later code list.

    These dimensions have no numbered ids, so the order of loads leaves no trace but in each value's load
    time, and one upsert gives what one per load would.
    """
    wh = _first_load(spark, folder, "dim_region", "dim_language")
    lists = landed_rows(read_table(spark, folder, "code_lists_updates"))
    countries = silver.country_codes(lists.where("code_list = 'country'"))
    languages = silver.language_codes(lists.where("code_list = 'language'"))
    wh.upsert_table(gold.DIM_REGION, silver.clean("silver_country_codes", countries))
    wh.upsert_table(gold.DIM_LANGUAGE, silver.clean("silver_language_codes", languages))
    nothing = F.lit(None).cast("string")
    regions = wh.table("dim_region").select(
        F.lit("region").alias("dimension"), F.col("region_code").alias("code"), F.col("country").alias("name"),
        nothing.alias("endonyms"), nothing.alias("scope"), nothing.alias("type"))
    return regions.unionByName(wh.table("dim_language").select(
        F.lit("language").alias("dimension"), F.col("language_code").alias("code"),
        F.col("iso_language_names").alias("name"), "endonyms", "scope", "type"))


# Reference SQL (DuckDB dialect) over the stored tables.

_FIRST = "TIMESTAMPTZ '2026-04-30 00:00:00+00'"


def _newest(column: str) -> str:
    return f"first({column} ORDER BY load_dt DESC, {column} DESC) FILTER (WHERE {column} IS NOT NULL) AS {column}"


def _whole_number(column: str) -> str:
    return f"CASE WHEN regexp_matches({column}, '^-?[0-9]+$') THEN TRY_CAST({column} AS INTEGER) END"


PEOPLE_AFTER_UPDATES_SQL = STAR_SCHEMA_SQL + f"""
, people AS (
    SELECT nconst, primaryname, birthyear, deathyear, {_FIRST} AS load_dt FROM dim_person
    UNION ALL
    SELECT nconst, primaryName, {_whole_number("birthYear")}, {_whole_number("deathYear")}, load_dt
    FROM name_basics_updates WHERE nconst IS NOT NULL
)
SELECT row_number() OVER (ORDER BY min(load_dt), nconst) AS person_id, nconst,
       {_newest("primaryname")}, {_newest("birthyear")}, {_newest("deathyear")}
FROM people GROUP BY nconst
"""

RELEASES_AFTER_UPDATES_SQL = STAR_SCHEMA_SQL + f"""
, releases AS (
    SELECT tconst, region_id, language_id, title, {_FIRST} AS load_dt FROM fact_regional_release
    UNION ALL
    SELECT titleId, coalesce(lower(region), 'unk'), coalesce(lower(language), 'unk'), title, load_dt
    FROM title_akas_updates WHERE region IS NOT NULL OR language IS NOT NULL
)
SELECT row_number() OVER (ORDER BY min(load_dt), tconst, region_id, language_id) AS regional_release_surr_key,
       min(t.title_id) AS title_id, tconst, region_id, language_id, {_newest("title")}
FROM releases JOIN dim_title t USING (tconst) GROUP BY tconst, region_id, language_id
"""

CODES_AFTER_UPDATES_SQL = STAR_SCHEMA_SQL + f"""
, codes AS (
    SELECT 'region' AS dimension, region_code AS code, country AS name, NULL AS endonyms, NULL AS scope, NULL AS type,
           {_FIRST} AS load_dt FROM dim_region
    UNION ALL
    SELECT 'language', *, {_FIRST} FROM dim_language
    UNION ALL
    SELECT 'region', lower(code), coalesce(country, 'Unknown'), NULL, NULL, NULL, load_dt
    FROM code_lists_updates WHERE code_list = 'country' AND code IS NOT NULL
    UNION ALL
    SELECT 'language', lower(set_1), iso_language_names, endonyms, scope, type, load_dt
    FROM code_lists_updates WHERE code_list = 'language' AND set_1 IS NOT NULL
)
SELECT dimension, code, {_newest("name")}, {_newest("endonyms")}, {_newest("scope")}, {_newest("type")}
FROM codes GROUP BY dimension, code
"""

CREDITS_AFTER_UPDATES_SQL = STAR_SCHEMA_SQL + """
, feed_characters AS (
    SELECT *, CASE WHEN json_valid(characters) AND json_type(characters) = 'ARRAY'
                   THEN from_json(characters, '["VARCHAR"]') END AS chars
    FROM title_principals_updates WHERE tconst IS NOT NULL AND nconst IS NOT NULL
), credits AS (
    SELECT tconst, nconst, category, job, "character", NULL AS feed_row, TIMESTAMPTZ '2026-04-30 00:00:00+00' AS load
    FROM fact_work
    UNION ALL
    SELECT tconst, nconst, category, job, unnest(CASE WHEN len(chars) > 0 THEN chars ELSE [NULL::VARCHAR] END),
           {'load_dt': load_dt, 'path': source_file_path, 'version': source_file_version}, load_dt
    FROM feed_characters
)
SELECT row_number() OVER (ORDER BY min(load), c.tconst NULLS FIRST, c.nconst NULLS FIRST, category NULLS FIRST,
                                   job NULLS FIRST, "character" NULLS FIRST) AS work_surr_key,
       min(t.title_id) AS title_id, c.tconst, min(p.person_id) AS person_id, c.nconst, category, job, "character",
       max(feed_row).load_dt AS load_dt, max(feed_row).path AS source_file_path,
       max(feed_row).version AS source_file_version
FROM credits c JOIN dim_title t ON t.tconst = c.tconst JOIN dim_person p ON p.nconst = c.nconst
GROUP BY c.tconst, c.nconst, category, job, "character"
"""
