"""The catalogue as other systems take it: one nested record per title, and a cube of figures for dashboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.gold import STAR_SCHEMA_SQL
from reelhouse.plans.warehouse import warehouse_for
from reelhouse.session import scratch_path

_TITLE = ["tconst", "title_type", "primary_title", "original_title", "start_year", "runtime_minutes", "rating", "num_votes"]


def _listed(rows: DataFrame, key: str, name: str, element: Column) -> DataFrame:
    """The elements of each title in order, as array ``name``; a title's own rows are few."""
    return rows.groupBy(F.col(key).alias("_of")).agg(F.sort_array(F.collect_list(element)).alias(name))


def title_records(titles: DataFrame, genres: DataFrame, credits: DataFrame, people: DataFrame, releases: DataFrame,
                  regions: DataFrame) -> DataFrame:
    """One record per title with its genres, credits, releases and episodes; arrays are sorted and never NULL.

    Credits carry the person's name, releases the region's, and episodes the title of the series.
    """
    named = credits.join(people.select(F.col("nconst").alias("_person"), F.col("primaryname").alias("name")),
                         F.col("nconst") == F.col("_person"), "left")
    placed = releases.join(regions.select("region_code", "country"), F.col("region_id") == F.col("region_code"), "left")
    arrays = {
        "genres": _listed(genres, "tconst", "genres", F.col("genre")),
        "credits": _listed(named, "tconst", "credits", F.struct("nconst", "name", "category", "job", "character")),
        "releases": _listed(placed, "tconst", "releases", F.struct("region_id", "country", "language_id", "title")),
        "episodes": _listed(titles.where("parent_tconst is not null"), "parent_tconst", "episodes", F.struct(
            "season_number", "episode_number", "tconst", F.col("primary_title").alias("title"))),
    }
    series = titles.select(F.col("tconst").alias("_of"), F.col("primary_title").alias("series_title"))
    records = titles.select(*_TITLE, "parent_tconst").join(series, F.col("parent_tconst") == F.col("_of"), "left").drop("_of")
    for rows in arrays.values():
        records = records.join(rows, F.col("tconst") == F.col("_of"), "left").drop("_of")
    return records.select(*_TITLE, "series_title", *[F.coalesce(name, F.array()).alias(name) for name in arrays])


def title_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every title as a nested record, written as gzip files with one JSON object per line and read back."""
    names = ("dim_title", "fact_genre", "fact_work", "dim_person", "fact_regional_release", "dim_region")
    wh = warehouse_for(spark, folder, names=names)
    records = title_records(*[wh.table(t) for t in names])
    path = scratch_path(spark, "title_documents")
    records.write.json(path, compression="gzip")
    return spark.read.schema(records.schema).json(path)


_ATTRIBUTES = {"by_genre": "genre", "by_region": "region_id", "by_type": "title_type", "by_decade": "decade"}


def figures_by_attributes(titles: DataFrame, genres: DataFrame, releases: DataFrame) -> DataFrame:
    """Titles, ratings and votes for every choice of genre, region, title type and decade, down to the grand total.

    Titles with the same sets of genres and regions, type and decade are summed up first, so a combination of values is
    made once for all of them. A title counts once in each row, however many genres or releases it has.
    """
    sets = [rows.groupBy(F.col("tconst").alias(f"_{name}")).agg(F.sort_array(F.collect_set(name)).alias(f"{name}s"))
            for rows, name in ((genres, "genre"), (releases, "region_id"))]
    described = titles.join(sets[0], F.col("tconst") == F.col("_genre"), "left").join(
        sets[1], F.col("tconst") == F.col("_region_id"), "left")
    alike = described.groupBy(
        "genres", "region_ids", "title_type", (F.floor(F.col("start_year") / 10) * 10).cast("int").alias("decade")).agg(
        F.count(F.lit(1)).alias("titles"), F.count("rating").alias("rated"),
        F.sum(F.col("rating").cast("decimal(20,10)")).alias("ratings"), F.sum("num_votes").alias("votes"))

    def chosen(flag: str, values: Column, kind: str) -> Column:
        """The attribute left out, and each of its values."""
        out = F.array(F.struct(F.lit(False).alias("chosen"), F.lit(None).cast(kind).alias("value")))
        return F.explode(F.concat(out, F.transform(values, lambda v: F.struct(F.lit(True).alias("chosen"), v.alias("value"))))
                         ).alias(flag)

    none = F.array(F.lit(None).cast("string"))
    choices = {"by_genre": (F.coalesce("genres", none), "string"), "by_region": (F.coalesce("region_ids", none), "string"),
               "by_type": (F.array("title_type"), "string"), "by_decade": (F.array("decade"), "int")}
    spread = reduce(lambda df, flag: df.select("*", chosen(flag, *choices[flag])), choices, alike)
    summed = spread.groupBy(*choices).agg(*[F.sum(c).alias(f"_{c}") for c in ("titles", "rated", "ratings", "votes")])
    return summed.select(
        *[F.col(f"{flag}.chosen").alias(flag) for flag in choices], *[F.col(f"{flag}.value").alias(c) for flag, c in _ATTRIBUTES.items()],
        F.col("_titles").alias("titles"), F.col("_rated").alias("rated_titles"),
        F.when(F.col("_rated") > 0, F.col("_ratings").cast("double") / F.col("_rated")).alias("mean_rating"),
        F.coalesce("_votes", F.lit(0)).cast("bigint").alias("votes"))


def catalogue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The cube over the warehouse, written as a table."""
    names = ("dim_title", "fact_genre", "fact_regional_release")
    wh = warehouse_for(spark, folder, names=names)
    path = scratch_path(spark, "catalogue_cube")
    figures_by_attributes(*[wh.table(t) for t in names]).write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) over the stored tables.

CATALOGUE_CUBE_SQL = STAR_SCHEMA_SQL + """
, described AS (
    SELECT t.tconst, g.genre, r.region_id, title_type, CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade, rating, num_votes
    FROM dim_title t LEFT JOIN (SELECT DISTINCT tconst, genre FROM fact_genre) g ON g.tconst = t.tconst
    LEFT JOIN (SELECT DISTINCT tconst, region_id FROM fact_regional_release) r ON r.tconst = t.tconst
), flags AS (SELECT unnest([false, true]) AS f), once AS (
    SELECT DISTINCT a.f AS by_genre, b.f AS by_region, c.f AS by_type, d.f AS by_decade, CASE WHEN a.f THEN genre END AS genre,
           CASE WHEN b.f THEN region_id END AS region_id, CASE WHEN c.f THEN title_type END AS title_type,
           CASE WHEN d.f THEN decade END AS decade, tconst, rating, num_votes
    FROM described, flags a, flags b, flags c, flags d
)
SELECT by_genre, by_region, by_type, by_decade, genre, region_id, title_type, decade, count(*) AS titles,
       count(rating) AS rated_titles, avg(rating) AS mean_rating, CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS votes
FROM once GROUP BY ALL
"""

TITLE_DOCUMENTS_SQL = STAR_SCHEMA_SQL + """
, g AS (SELECT tconst, list(genre ORDER BY genre) AS genres FROM fact_genre GROUP BY tconst
), c AS (
    SELECT w.tconst, list({'nconst': w.nconst, 'name': primaryname, 'category': category, 'job': job, 'character': "character"}
        ORDER BY w.nconst NULLS FIRST, primaryname NULLS FIRST, category NULLS FIRST, job NULLS FIRST, "character" NULLS FIRST)
        AS credits FROM fact_work w JOIN dim_person p ON p.nconst = w.nconst GROUP BY w.tconst
), r AS (
    SELECT tconst, list({'region_id': region_id, 'country': country, 'language_id': language_id, 'title': title}
        ORDER BY region_id, country NULLS FIRST, language_id, title NULLS FIRST) AS releases
    FROM fact_regional_release LEFT JOIN dim_region ON region_code = region_id GROUP BY tconst
), e AS (
    SELECT parent_tconst, list({'season_number': season_number, 'episode_number': episode_number, 'tconst': tconst,
        'title': primary_title} ORDER BY season_number NULLS FIRST, episode_number NULLS FIRST, tconst) AS episodes
    FROM dim_title WHERE parent_tconst IS NOT NULL GROUP BY parent_tconst
)
SELECT t.tconst, t.title_type, t.primary_title, t.original_title, t.start_year, t.runtime_minutes, t.rating, t.num_votes,
       s.primary_title AS series_title, coalesce(genres, []) AS genres, coalesce(credits, []) AS credits,
       coalesce(releases, []) AS releases, coalesce(episodes, []) AS episodes
FROM dim_title t LEFT JOIN dim_title s ON s.tconst = t.parent_tconst LEFT JOIN g ON g.tconst = t.tconst
LEFT JOIN c ON c.tconst = t.tconst LEFT JOIN r ON r.tconst = t.tconst LEFT JOIN e ON e.parent_tconst = t.tconst
"""
