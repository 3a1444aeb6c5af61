"""Exploration reports over the raw catalogue tables: value domains and join coverage.

Each report is a small DataFrame function over the stored tables (column
names resolve case-insensitively), plus a ``(spark, folder)`` entry point
that reads the tables from a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.warehouse import silver_table
from reelhouse.sources.landing import read_table


def value_counts(df: DataFrame, column: str, alias: str | None = None, descending: bool = False) -> DataFrame:
    """Rows per value of ``column``; NULL is a group of its own."""
    out = df.groupBy(F.col(column).alias(alias or column)).agg(F.count(F.lit(1)).alias("cnt"))
    return out.orderBy(F.desc("cnt")) if descending else out


def episode_title_types_of(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Episode links counted by the linked title's type; links without a title form the NULL group."""
    t = titles.select(F.col("tconst").alias("t_tconst"), F.col("titletype").alias("title_type"))
    joined = episodes.select("tconst").join(t, F.col("tconst") == F.col("t_tconst"), "left")
    return value_counts(joined, "title_type")


def episode_title_types(spark: SparkSession, folder: str) -> DataFrame:
    return episode_title_types_of(read_table(spark, folder, "title_episode"),
                                  read_table(spark, folder, "title_basics"))


def title_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct title types of the titles dump."""
    return read_table(spark, folder, "title_basics").select(F.col("titletype").alias("title_type")).distinct()


def ended_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that carry an end year, counted by type."""
    titles = read_table(spark, folder, "title_basics").filter(F.col("endyear").isNotNull())
    return value_counts(titles, "titletype", "title_type")


def ended_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Full rows of episodes with an end year (episodes should not have one)."""
    titles = read_table(spark, folder, "title_basics")
    return titles.filter((F.col("titletype") == "tvEpisode") & F.col("endyear").isNotNull())


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(read_table(spark, folder, "title_principals"), "category")


def job_counts(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(read_table(spark, folder, "title_principals"), "job", descending=True)


def aka_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(read_table(spark, folder, "title_akas"), "types", descending=True)


def aka_attribute_counts(spark: SparkSession, folder: str) -> DataFrame:
    return value_counts(read_table(spark, folder, "title_akas"), "attributes", descending=True)


def name_token_counts_of(people: DataFrame) -> DataFrame:
    """Each name with its number of parts split at single spaces (empty parts count)."""
    return (people.select(F.col("primaryname").alias("primaryname"),
                          F.array_size(F.split(F.col("primaryname"), " ", -1)).cast("int").alias("split_len"))
            .orderBy(F.col("split_len").desc_nulls_last()))


def name_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return name_token_counts_of(read_table(spark, folder, "name_basics"))


def profession_counts_of(people: DataFrame) -> DataFrame:
    """People per listed profession (the comma list silver drops), counted once per person."""
    items = people.select("nconst", F.explode(F.split(F.col("primaryprofession"), ",", -1)).alias("profession"))
    return items.groupBy("profession").agg(F.count_distinct("nconst").alias("people"))


def profession_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profession_counts_of(read_table(spark, folder, "name_basics"))


def known_for_coverage_of(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Known-for links of people, by whether the linked title is in the titles dump.

    Links are the items of each person's known-for list; one left join
    against the distinct title keys classifies them.
    """
    links = people.select("nconst", F.explode(F.split(F.col("knownfortitles"), ",", -1)).alias("link"))
    keys = titles.select(F.col("tconst").alias("link")).filter(F.col("link").isNotNull()).distinct() \
        .withColumn("found", F.lit(True))
    status = F.when(F.col("found").isNotNull(), "in_titles").otherwise("missing").alias("status")
    return (links.join(keys, "link", "left")
            .groupBy(status).agg(F.count(F.lit(1)).alias("links"), F.count_distinct("nconst").alias("people")))


def known_for_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return known_for_coverage_of(read_table(spark, folder, "name_basics"), read_table(spark, folder, "title_basics"))


def genre_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sorted genre arrays of cleaned titles; a NULL array is one row."""
    return silver_table(spark, folder, "silver_titles_ratings").select("genres").distinct()



# Reference SQL (DuckDB dialect) over the stored tables, used to test the reports above.

EPISODE_TITLE_TYPES_SQL = """
SELECT b.titleType AS title_type, count(*) AS cnt
FROM title_episode e LEFT JOIN title_basics b ON e.tconst = b.tconst
GROUP BY b.titleType
"""

TITLE_TYPES_SQL = "SELECT DISTINCT titleType AS title_type FROM title_basics"

ENDED_BY_TYPE_SQL = """
SELECT titleType AS title_type, count(*) AS cnt FROM title_basics
WHERE endYear IS NOT NULL GROUP BY titleType
"""

ENDED_EPISODES_SQL = "SELECT * FROM title_basics WHERE titleType = 'tvEpisode' AND endYear IS NOT NULL"

CATEGORY_COUNTS_SQL = "SELECT category, count(*) AS cnt FROM title_principals GROUP BY category"

JOB_COUNTS_SQL = "SELECT job, count(*) AS cnt FROM title_principals GROUP BY job ORDER BY cnt DESC"

AKA_TYPE_COUNTS_SQL = "SELECT types, count(*) AS cnt FROM title_akas GROUP BY types ORDER BY cnt DESC"

AKA_ATTRIBUTE_COUNTS_SQL = "SELECT attributes, count(*) AS cnt FROM title_akas GROUP BY attributes ORDER BY cnt DESC"

NAME_TOKEN_COUNTS_SQL = """
SELECT primaryName AS primaryname, CAST(len(string_split(primaryName, ' ')) AS INTEGER) AS split_len
FROM name_basics ORDER BY split_len DESC NULLS LAST
"""

PROFESSION_COUNTS_SQL = """
SELECT profession, count(DISTINCT nconst) AS people
FROM (SELECT nconst, unnest(string_split(primaryProfession, ',')) AS profession
      FROM name_basics WHERE primaryProfession IS NOT NULL)
GROUP BY profession
"""

KNOWN_FOR_COVERAGE_SQL = """
WITH links AS (
    SELECT nconst, unnest(string_split(knownForTitles, ',')) AS link
    FROM name_basics WHERE knownForTitles IS NOT NULL
), titles AS (
    SELECT DISTINCT tconst FROM title_basics WHERE tconst IS NOT NULL
)
SELECT CASE WHEN t.tconst IS NOT NULL THEN 'in_titles' ELSE 'missing' END AS status,
       count(*) AS links, count(DISTINCT l.nconst) AS people
FROM links l LEFT JOIN titles t ON t.tconst = l.link
GROUP BY 1
"""
