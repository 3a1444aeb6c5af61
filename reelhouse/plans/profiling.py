"""Profiles of the nine catalogue tables and of a folder of landed dump files.

Table reports read the stored tables with their types; file reports read
every delimited file in a folder with every column as text (``NA`` stays a
value) and label results by file. Each report runs all tables in one Spark
job built as a union of per-table plans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import profile
from reelhouse.sources import fs
from reelhouse.sources.landing import INPUTS, read_table
from reelhouse.sources.tsv import read_tsv


def _over_tables(spark: SparkSession, folder: str, fn: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    out = None
    for name in INPUTS:
        part = fn(read_table(spark, folder, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _over_tables(spark, folder, profile.column_summary)


def approx_column_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _over_tables(spark, folder, profile.approx_column_summary)


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _over_tables(spark, folder, profile.numeric_summary)


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return _over_tables(spark, folder, profile.approx_quantiles)


def text_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _over_tables(spark, folder, profile.text_summary)


def frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    return _over_tables(spark, folder, profile.frequent_values)


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return _over_tables(spark, folder, profile.histogram)


def correlations(spark: SparkSession, folder: str) -> DataFrame:
    return _over_tables(spark, folder, profile.correlations)


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _over_tables(spark, folder, profile.duplicate_rows)


def null_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return _over_tables(spark, folder, profile.null_patterns)


def profile_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.alerts(column_summary(spark, folder), _over_tables(spark, folder, profile.skewness),
                          correlations(spark, folder))


def rating_votes_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Rated titles on a ten-by-ten grid of rating and vote bins."""
    return profile.heatmap(read_table(spark, folder, "title_ratings"), "averagerating", "numvotes",
                           x_name="rating_bin", y_name="votes_bin")


# ---- landed files -------------------------------------------------------------------

def _file_profile(df: DataFrame, file_name: str) -> DataFrame:
    """rows, nulls, distinct texts and lengths per header column of one file."""
    cols = df.columns
    values = profile.long_values(df, cols)
    per = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"),
        F.min(F.char_length("value")).cast("int").alias("min_length"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )
    if not cols:
        return per.select(F.lit(file_name).alias("file_name"), "*")
    # Columns of a file with no data rows still get a row.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(per, "column_name", "left")
            .select(F.lit(file_name).alias("file_name"), "column_name",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
                    "min_length", "max_length"))


def profile_files(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every delimited file in ``folder``, whole.

    The folder listing happens once on the driver; each file becomes one
    scan in a single unioned plan. A gzip file is read by one task, which
    shares out the rows before they are profiled.
    """
    out, shared = None, int(spark.conf.get("spark.sql.shuffle.partitions"))
    for entry in fs.list_dir(spark, folder):
        if entry.is_dir:
            continue
        part = _file_profile(read_tsv(spark, entry.path, partitions=shared if entry.name.endswith(".gz") else None), entry.name)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "file_name string, column_name string, rows bigint, nulls bigint, "
                                         "distinct_values bigint, min_length int, max_length int")
    return out


# Reference SQL (DuckDB dialect) for the table profiles, generated from the
# stored layout of the nine inputs: table -> (column, type) in table order.
INPUT_LAYOUT = {
    "title_basics": [("tconst", "string"), ("titleType", "string"), ("primaryTitle", "string"),
                     ("originalTitle", "string"), ("isAdult", "string"), ("startYear", "int"),
                     ("endYear", "int"), ("runtimeMinutes", "string"), ("genres", "string")],
    "title_ratings": [("tconst", "string"), ("averageRating", "double"), ("numVotes", "int")],
    "title_episode": [("tconst", "string"), ("parentTconst", "string"), ("seasonNumber", "int"),
                      ("episodeNumber", "int")],
    "title_principals": [("tconst", "string"), ("ordering", "int"), ("nconst", "string"), ("category", "string"),
                         ("job", "string"), ("characters", "string")],
    "title_crew": [("tconst", "string"), ("directors", "string"), ("writers", "string")],
    "title_akas": [("titleId", "string"), ("ordering", "int"), ("title", "string"), ("region", "string"),
                   ("language", "string"), ("types", "string"), ("attributes", "string"),
                   ("isOriginalTitle", "int")],
    "name_basics": [("nconst", "string"), ("primaryName", "string"), ("birthYear", "string"),
                    ("deathYear", "string"), ("primaryProfession", "string"), ("knownForTitles", "string")],
    "country_codes": [("code", "string"), ("country", "string")],
    "language_codes": [("iso_language_names", "string"), ("set_1", "string"), ("set_2_t", "string"),
                       ("set_2_b", "string"), ("set_3", "string"), ("scope", "string"), ("type", "string"),
                       ("endonyms", "string"), ("other_names", "string"), ("notes", "string")],
}


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


COLUMN_SUMMARY_SQL = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS data_type, count(*) AS rows, "
    f"count(*) - count(\"{c}\") AS nulls, count(DISTINCT \"{c}\") AS distinct_values FROM {t}"
    for t, cols in INPUT_LAYOUT.items() for c, k in cols
])

DUPLICATE_ROWS_SQL = _union([
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in INPUT_LAYOUT
])

NULL_PATTERNS_SQL = _union([
    f"SELECT '{t}' AS table_name, concat_ws(',', "
    + ", ".join(f"CASE WHEN \"{c}\" IS NULL THEN '{c}' END" for c, _ in cols)
    + f") AS null_columns, count(*) AS cnt FROM {t} GROUP BY 2"
    for t, cols in INPUT_LAYOUT.items()
])

TEXT_SUMMARY_SQL = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(\"{c}\") AS non_null, "
    f"CAST(min(length(\"{c}\")) AS INTEGER) AS min_length, CAST(max(length(\"{c}\")) AS INTEGER) AS max_length, "
    f"avg(length(\"{c}\")) AS mean_length, count(*) FILTER (WHERE length(\"{c}\") = 0) AS empty, "
    f"count(*) FILTER (WHERE length(\"{c}\") > 0 AND regexp_full_match(\"{c}\", '[\\s\\p{{Z}}]+')) AS blank FROM {t}"
    for t, cols in INPUT_LAYOUT.items() for c, k in cols if k == "string"
])

FREQUENT_VALUES_SQL = "SELECT table_name, column_name, rank, value, cnt FROM (" + _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(row_number() OVER (ORDER BY count(*) DESC, \"{c}\") AS INTEGER) AS rank, "
    f"\"{c}\" AS value, count(*) AS cnt FROM {t} WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\""
    for t, cols in INPUT_LAYOUT.items() for c, k in cols if k == "string"
]) + ") WHERE rank <= 10"

HISTOGRAM_SQL = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(b.bin AS INTEGER) AS bin, "
    f"r.lo + (b.bin - 1) * (r.hi - r.lo) / 10 AS lower, r.lo + b.bin * (r.hi - r.lo) / 10 AS upper, "
    f"(SELECT count(*) FROM {t} x WHERE x.\"{c}\" IS NOT NULL AND "
    f"(CASE WHEN r.hi = r.lo THEN 1 ELSE least(greatest(CAST(floor((x.\"{c}\" - r.lo) / ((r.hi - r.lo) / 10)) "
    f"AS INTEGER) + 1, 1), 10) END) = b.bin) AS cnt "
    f"FROM (SELECT CAST(min(\"{c}\") AS DOUBLE) AS lo, CAST(max(\"{c}\") AS DOUBLE) AS hi FROM {t}) r, "
    f"range(1, 11) b(bin) WHERE r.lo IS NOT NULL"
    for t, cols in INPUT_LAYOUT.items() for c, k in cols if k in ("int", "double")
])

RATING_VOTES_HEATMAP_SQL = """
WITH r AS (
    SELECT CAST(averageRating AS DOUBLE) AS x, CAST(numVotes AS DOUBLE) AS y FROM title_ratings
    WHERE averageRating IS NOT NULL AND numVotes IS NOT NULL
), edges AS (
    SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM r
), cells AS (
    SELECT CASE WHEN xhi = xlo THEN 1
                ELSE least(greatest(CAST(floor((x - xlo) / ((xhi - xlo) / 10)) AS INTEGER) + 1, 1), 10) END AS rb,
           CASE WHEN yhi = ylo THEN 1
                ELSE least(greatest(CAST(floor((y - ylo) / ((yhi - ylo) / 10)) AS INTEGER) + 1, 1), 10) END AS vb
    FROM r, edges
), grid AS (
    SELECT CAST(i AS INTEGER) AS rating_bin, CAST(unnest(range(1, 11)) AS INTEGER) AS votes_bin FROM range(1, 11) t(i)
)
SELECT g.rating_bin, g.votes_bin, count(c.rb) AS cnt
FROM grid g LEFT JOIN cells c ON c.rb = g.rating_bin AND c.vb = g.votes_bin
GROUP BY g.rating_bin, g.votes_bin
"""


def _numeric_summary_sql(table: str, column: str) -> str:
    v = f"(SELECT CAST(\"{column}\" AS DOUBLE) AS x FROM {table} WHERE \"{column}\" IS NOT NULL)"
    mean = f"(SELECT avg(x) FROM {v})"
    m2 = f"(SELECT avg(power(x - {mean}, 2)) FROM {v})"
    m3 = f"(SELECT avg(power(x - {mean}, 3)) FROM {v})"
    m4 = f"(SELECT avg(power(x - {mean}, 4)) FROM {v})"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS n, min(x) AS min, "
            f"max(x) AS max, avg(x) AS mean, stddev_samp(x) AS stddev, quantile_cont(x, 0.25) AS q1, "
            f"quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, "
            f"CASE WHEN {m2} <> 0 THEN {m3} / power({m2}, 1.5) END AS skewness, "
            f"CASE WHEN {m2} <> 0 THEN {m4} / power({m2}, 2) - 3 END AS kurtosis, "
            f"count(*) FILTER (WHERE x = 0) AS zeros, count(*) FILTER (WHERE x < 0) AS negatives FROM {v}")


NUMERIC_SUMMARY_SQL = _union([
    _numeric_summary_sql(t, c) for t, cols in INPUT_LAYOUT.items() for c, k in cols if k in ("int", "double")
])

CORRELATIONS_SQL = _union([
    f"SELECT '{t}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, "
    f"CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 "
    f"THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS corr "
    f"FROM (SELECT CAST(\"{a}\" AS DOUBLE) AS x, CAST(\"{b}\" AS DOUBLE) AS y FROM {t} "
    f"WHERE \"{a}\" IS NOT NULL AND \"{b}\" IS NOT NULL)"
    for t, cols in INPUT_LAYOUT.items()
    for i, (a, ka) in enumerate(cols) if ka in ("int", "double")
    for b, kb in cols[i + 1:] if kb in ("int", "double")
])

PROFILE_ALERTS_SQL = f"""
WITH cs AS ({COLUMN_SUMMARY_SQL}),
ns AS ({NUMERIC_SUMMARY_SQL}),
cr AS ({CORRELATIONS_SQL})
SELECT table_name, column_name, 'empty' AS alert FROM cs WHERE rows > 0 AND nulls = rows
UNION
SELECT table_name, column_name, 'constant' FROM cs WHERE distinct_values = 1
UNION
SELECT table_name, column_name, 'unique' FROM cs WHERE rows > 0 AND nulls = 0 AND distinct_values = rows
UNION
SELECT table_name, column_name, 'missing' FROM cs WHERE nulls * 2 > rows
UNION
SELECT table_name, column_name, 'skewed' FROM ns WHERE abs(skewness) > 20
UNION
SELECT table_name, column_a, 'correlated' FROM cr WHERE abs(corr) > 0.9
UNION
SELECT table_name, column_b, 'correlated' FROM cr WHERE abs(corr) > 0.9
"""
