"""Gold layer: four dimensions and three facts, each a keyed target fed by a staging frame.

Staging frames are plain DataFrames built from silver tables (and, for
facts, from the already merged dimensions, whose ids they carry). They are
folded into their targets by :mod:`reelhouse.operators.upsert`, sequenced by
``load_dt`` and ignoring NULL updates.

Joins here are ordinary shuffled equi-joins: titles and people grow with
the data, so no side is forced into a broadcast. Adaptive execution still
broadcasts a side that turns out small at run time, and splits the
partition of a very frequent person key when credits meet ``dim_person``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.ids import key_order, range_count
from reelhouse.operators.upsert import KeyedTarget, with_unknown_member
from reelhouse.sources.tsv import AUDIT_COLUMNS

DIM_REGION = KeyedTarget(
    name="dim_region",
    schema="region_code string, country string",
    keys=("region_code",),
)
DIM_LANGUAGE = KeyedTarget(
    name="dim_language",
    schema="language_code string, iso_language_names string, endonyms string, scope string, type string",
    keys=("language_code",),
)
DIM_PERSON = KeyedTarget(
    name="dim_person",
    schema="nconst string, primaryname string, birthyear bigint, deathyear bigint",
    keys=("nconst",),
    id_col="person_id",
)
DIM_TITLE = KeyedTarget(
    name="dim_title",
    schema=("tconst string, title_type string, primary_title string, original_title string, "
            "is_adult boolean, start_year int, end_year int, runtime_minutes int, is_episode boolean, "
            "parent_tconst string, season_number int, episode_number int, rating double, num_votes int"),
    keys=("tconst",),
    id_col="title_id",
)
FACT_GENRE = KeyedTarget(
    name="fact_genre",
    schema="title_id bigint, tconst string, genre string",
    keys=("tconst", "genre"),
    id_col="genre_surr_key",
    from_keys=("title_id",),
)
FACT_REGIONAL_RELEASE = KeyedTarget(
    name="fact_regional_release",
    schema="title_id bigint, tconst string, region_id string, language_id string, title string",
    keys=("tconst", "region_id", "language_id"),
    id_col="regional_release_surr_key",
    from_keys=("title_id",),
)
FACT_WORK = KeyedTarget(
    name="fact_work",
    schema=("title_id bigint, tconst string, person_id bigint, nconst string, category string, "
            "job string, character string"),
    keys=("tconst", "nconst", "category", "job", "character"),
    id_col="work_surr_key",
    tie_break="source_file_path",
    from_keys=("title_id", "person_id"),
)

DIMENSIONS = (DIM_REGION, DIM_LANGUAGE, DIM_PERSON, DIM_TITLE)
FACTS = (FACT_GENRE, FACT_REGIONAL_RELEASE, FACT_WORK)
TARGETS = {t.name: t for t in DIMENSIONS + FACTS}

# Sentinel rows that let facts point at "unknown".
UNKNOWN_MEMBERS = {
    "dim_region": {"region_code": "unk", "country": "N/A"},
    "dim_language": {"language_code": "unk", "iso_language_names": "N/A", "endonyms": "N/A",
                     "scope": "N/A", "type": "N/A"},
    "dim_person": {"nconst": "N/A", "primaryname": "N/A", "birthyear": 0, "deathyear": 0},
}

# Which dimension's ids each fact stores; resetting the dimension resets these facts.
FACTS_USING = {
    "dim_title": ("fact_genre", "fact_regional_release", "fact_work"),
    "dim_person": ("fact_work",),
    "dim_region": (),
    "dim_language": (),
}


def region_staging(silver_country_codes: DataFrame, load_dt: dt.datetime) -> DataFrame:
    return with_unknown_member(silver_country_codes.select("region_code", "country", *AUDIT_COLUMNS),
                               UNKNOWN_MEMBERS["dim_region"], load_dt)


def language_staging(silver_language_codes: DataFrame, load_dt: dt.datetime) -> DataFrame:
    cols = ["language_code", "iso_language_names", "endonyms", "scope", "type"]
    return with_unknown_member(silver_language_codes.select(*cols, *AUDIT_COLUMNS),
                               UNKNOWN_MEMBERS["dim_language"], load_dt)


def person_staging(silver_names: DataFrame, load_dt: dt.datetime) -> DataFrame:
    people = silver_names.select(
        "nconst", "primaryname",
        F.col("birthyear").cast("bigint").alias("birthyear"),
        F.col("deathyear").cast("bigint").alias("deathyear"),
        *AUDIT_COLUMNS,
    )
    return with_unknown_member(people, UNKNOWN_MEMBERS["dim_person"], load_dt)


def title_staging(silver_titles: DataFrame) -> DataFrame:
    """Cleaned titles without genres; the validated 0/1 flag becomes a boolean."""
    return silver_titles.select(
        "tconst", "title_type", "primary_title", "original_title",
        F.col("is_adult").cast("boolean").alias("is_adult"),
        "start_year", "end_year", "runtime_minutes", "is_episode", "parent_tconst",
        "season_number", "episode_number", "rating", "num_votes",
        *AUDIT_COLUMNS,
    )


def _of_known_titles(target: KeyedTarget, facts: DataFrame, titles: DataFrame, in_ranges: bool) -> DataFrame:
    """``facts`` with the columns of their title; facts without one are dropped.

    With ``in_ranges``, the result lies in ranges of titles, as a first load needs it. The titles travel there with the facts,
    as rows of their own, so facts move once for both the lookup and the order. Titles are unique by ``tconst``.
    """
    if not in_ranges:
        return facts.join(titles, "tconst")
    rows = facts.withColumn("_fact", F.lit(True)).unionByName(titles, allowMissingColumns=True)
    ranged = rows.repartitionByRange(range_count(rows), *key_order(target.keys[:1]))
    # In the order of the keys, in which the facts are folded and numbered next.
    own = Window.partitionBy("tconst").orderBy(*key_order(target.keys[1:])).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    found = ranged.withColumns({c: F.max(c).over(own) for c in titles.columns if c != "tconst"})
    return found.where("_fact and tconst is not null and title_id is not null").drop("_fact")


def genre_staging(silver_titles: DataFrame, dim_title: DataFrame, in_ranges: bool = False) -> DataFrame:
    """One row per title and genre of a known title; audit comes from the dimension."""
    genres = silver_titles.select("tconst", F.explode("genres").alias("genre"))
    return _of_known_titles(FACT_GENRE, genres, dim_title.select("tconst", "title_id", *AUDIT_COLUMNS), in_ranges).select(
        "title_id", "tconst", "genre", *AUDIT_COLUMNS)


def regional_release_staging(silver_releases: DataFrame, dim_title: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Localised titles of known titles; a missing code points at the ``unk`` member."""
    releases = silver_releases.select(
        "tconst", F.coalesce("region_code", F.lit("unk")).alias("region_id"),
        F.coalesce("language_code", F.lit("unk")).alias("language_id"), "title", *AUDIT_COLUMNS)
    return _of_known_titles(FACT_REGIONAL_RELEASE, releases, dim_title.select("tconst", "title_id"), in_ranges).select(
        "title_id", "tconst", "region_id", "language_id", "title", *AUDIT_COLUMNS)


def work_staging(silver_credits: DataFrame, dim_title: DataFrame, dim_person: DataFrame, in_ranges: bool = False,
                 whole: bool = False) -> DataFrame:
    """Credits of known titles and known people (others are dropped, not mapped to unknown).

    People come first. The credits move on by title, so that the join on people can be split where a very busy person makes
    one of its parts large. At the end they are dealt out by the fact's keys, unless they come from a ``whole`` dump, whose
    upsert does that together with the stored rows.
    """
    credits = silver_credits.join(dim_person.select("nconst", "person_id"), "nconst").select(
        "tconst", "person_id", "nconst", "category", "job", F.col("characters").alias("character"), *AUDIT_COLUMNS)
    known = _of_known_titles(FACT_WORK, credits, dim_title.select("tconst", "title_id"), in_ranges).select(
        "title_id", "tconst", "person_id", "nconst", "category", "job", "character", *AUDIT_COLUMNS)
    return known if in_ranges or whole else known.repartition(*FACT_WORK.keys)


# Reference SQL (DuckDB dialect): the cleaned tables and the star schema of a
# first load, as common table expressions over the stored input tables. A
# report's reference query is this prefix followed by its SELECT.
STAR_SCHEMA_SQL = """
WITH
silver_titles_ratings AS (
    SELECT b.tconst, b.titleType AS title_type, b.primaryTitle AS primary_title,
           b.originalTitle AS original_title,
           CASE WHEN regexp_matches(CAST(b.isAdult AS VARCHAR), '^-?[0-9]+$')
                THEN TRY_CAST(b.isAdult AS INTEGER) END AS is_adult,
           b.startYear AS start_year, b.endYear AS end_year,
           CASE WHEN regexp_matches(CAST(b.runtimeMinutes AS VARCHAR), '^-?[0-9]+$')
                THEN TRY_CAST(b.runtimeMinutes AS INTEGER) END AS runtime_minutes,
           e.parentTconst IS NOT NULL AS is_episode, e.parentTconst AS parent_tconst,
           e.seasonNumber AS season_number, e.episodeNumber AS episode_number,
           r.averageRating AS rating, r.numVotes AS num_votes,
           list_sort(string_split(b.genres, ',')) AS genres
    FROM title_basics b
    LEFT JOIN title_ratings r ON r.tconst = b.tconst
    LEFT JOIN title_episode e ON e.tconst = b.tconst
    WHERE b.tconst IS NOT NULL
      AND (CASE WHEN regexp_matches(CAST(b.isAdult AS VARCHAR), '^-?[0-9]+$')
                THEN TRY_CAST(b.isAdult AS INTEGER) END) IN (0, 1)
),
principal_characters AS (
    SELECT tconst, nconst, category, job,
           CASE WHEN json_valid(characters) AND json_type(characters) = 'ARRAY'
                THEN from_json(characters, '["VARCHAR"]') END AS chars
    FROM title_principals
),
silver_principals AS (
    SELECT tconst, nconst, category, job,
           unnest(CASE WHEN len(chars) > 0 THEN chars ELSE [NULL::VARCHAR] END) AS characters
    FROM principal_characters
    WHERE tconst IS NOT NULL AND nconst IS NOT NULL
    UNION ALL
    SELECT * FROM (
        SELECT tconst, unnest(string_split(directors, ',')) AS nconst, 'director' AS category,
               NULL::VARCHAR AS job, NULL::VARCHAR AS characters
        FROM title_crew WHERE directors IS NOT NULL
        UNION ALL
        SELECT tconst, unnest(string_split(writers, ',')) AS nconst, 'writer' AS category,
               NULL::VARCHAR AS job, NULL::VARCHAR AS characters
        FROM title_crew WHERE writers IS NOT NULL
    ) WHERE tconst IS NOT NULL AND nconst IS NOT NULL
),
silver_regional_release AS (
    SELECT title, titleId AS tconst, lower(region) AS region_code, lower(language) AS language_code
    FROM title_akas
    WHERE titleId IS NOT NULL AND (region IS NOT NULL OR language IS NOT NULL)
),
silver_names AS (
    SELECT nconst, primaryName AS primaryname,
           CASE WHEN regexp_matches(birthYear, '^-?[0-9]+$') THEN TRY_CAST(birthYear AS INTEGER) END AS birthyear,
           CASE WHEN regexp_matches(deathYear, '^-?[0-9]+$') THEN TRY_CAST(deathYear AS INTEGER) END AS deathyear
    FROM name_basics WHERE nconst IS NOT NULL
),
silver_country_codes AS (
    SELECT coalesce(country, 'Unknown') AS country, lower(code) AS region_code
    FROM country_codes WHERE code IS NOT NULL
),
silver_language_codes AS (
    SELECT lower(set_1) AS language_code, iso_language_names, endonyms, scope, type
    FROM language_codes WHERE set_1 IS NOT NULL
),
dim_region AS (
    SELECT region_code, max(country) AS country FROM (
        SELECT region_code, country FROM silver_country_codes
        UNION ALL SELECT 'unk', 'N/A'
    ) GROUP BY region_code
),
dim_language AS (
    SELECT language_code, max(iso_language_names) AS iso_language_names, max(endonyms) AS endonyms,
           max(scope) AS scope, max(type) AS type
    FROM (
        SELECT * FROM silver_language_codes
        UNION ALL SELECT 'unk', 'N/A', 'N/A', 'N/A', 'N/A'
    ) GROUP BY language_code
),
dim_person AS (
    SELECT row_number() OVER (ORDER BY nconst NULLS FIRST) AS person_id, *
    FROM (
        SELECT nconst, max(primaryname) AS primaryname, CAST(max(birthyear) AS BIGINT) AS birthyear,
               CAST(max(deathyear) AS BIGINT) AS deathyear
        FROM (SELECT * FROM silver_names UNION ALL SELECT 'N/A', 'N/A', 0, 0) GROUP BY nconst
    )
),
dim_title AS (
    SELECT row_number() OVER (ORDER BY tconst NULLS FIRST) AS title_id, *
    FROM (
        SELECT tconst, max(title_type) AS title_type, max(primary_title) AS primary_title,
               max(original_title) AS original_title, bool_or(is_adult = 1) AS is_adult,
               max(start_year) AS start_year, max(end_year) AS end_year,
               max(runtime_minutes) AS runtime_minutes, bool_or(is_episode) AS is_episode,
               max(parent_tconst) AS parent_tconst, max(season_number) AS season_number,
               max(episode_number) AS episode_number, max(rating) AS rating, max(num_votes) AS num_votes
        FROM silver_titles_ratings GROUP BY tconst
    )
),
fact_genre AS (
    SELECT row_number() OVER (ORDER BY g.tconst NULLS FIRST, g.genre NULLS FIRST) AS genre_surr_key,
           t.title_id, g.tconst, g.genre
    FROM (SELECT DISTINCT tconst, genre FROM (
              SELECT tconst, unnest(genres) AS genre FROM silver_titles_ratings WHERE genres IS NOT NULL)) g
    JOIN dim_title t ON t.tconst = g.tconst
),
fact_regional_release AS (
    SELECT row_number() OVER (ORDER BY tconst NULLS FIRST, region_id NULLS FIRST, language_id NULLS FIRST)
               AS regional_release_surr_key, *
    FROM (
        SELECT max(t.title_id) AS title_id, r.tconst, coalesce(r.region_code, 'unk') AS region_id,
               coalesce(r.language_code, 'unk') AS language_id, max(r.title) AS title
        FROM silver_regional_release r JOIN dim_title t ON t.tconst = r.tconst
        GROUP BY r.tconst, coalesce(r.region_code, 'unk'), coalesce(r.language_code, 'unk')
    )
),
fact_work AS (
    SELECT row_number() OVER (ORDER BY tconst NULLS FIRST, nconst NULLS FIRST, category NULLS FIRST,
                                       job NULLS FIRST, "character" NULLS FIRST) AS work_surr_key, *
    FROM (
        SELECT max(t.title_id) AS title_id, w.tconst, max(p.person_id) AS person_id, w.nconst, w.category,
               w.job, w.characters AS "character"
        FROM silver_principals w
        JOIN dim_title t ON t.tconst = w.tconst
        JOIN dim_person p ON p.nconst = w.nconst
        GROUP BY w.tconst, w.nconst, w.category, w.job, w.characters
    )
)
"""
