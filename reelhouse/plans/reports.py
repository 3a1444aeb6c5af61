"""Analytical reports over the star schema (and a few over the raw tables).

Each report has a DataFrame function over the tables it needs and a
``(spark, folder)`` entry point that first makes sure a warehouse exists for
the inputs in ``folder`` (see :func:`reelhouse.plans.warehouse.warehouse_for`).

Skew notes: a few people hold a large share of all credits. Distinct counts
per person are planned by Spark in two steps, first by (person, counted
value) and only then by person after a map-side partial count, so a
frequent person never sends its raw rows to one task. Top-k reports use
``orderBy().limit()``, which keeps a per-partition top k and merges those
small lists, instead of a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.plans.gold import STAR_SCHEMA_SQL
from reelhouse.plans.warehouse import warehouse_for
from reelhouse.session import scratch_path
from reelhouse.sources.landing import read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """These tables of the warehouse for the inputs in ``folder``; tables that they do not build on are not loaded."""
    wh = warehouse_for(spark, folder, names=names)
    return [wh.table(name) for name in names]


def _ranked(top: DataFrame, order, rank_col: str = "rank") -> DataFrame:
    """Number an already-limited (small) result 1..k in ``order``."""
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---- genres -------------------------------------------------------------------

def genre_title_stats_of(fact_genre: DataFrame, dim_title: DataFrame) -> DataFrame:
    """Titles per genre, how many are rated, and their mean rating."""
    t = dim_title.select("title_id", "rating")
    return (fact_genre.select("title_id", "genre").join(t, "title_id")
            .groupBy("genre")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.count("rating").alias("rated_titles"),
                 F.avg("rating").alias("mean_rating")))


def genre_title_stats(spark: SparkSession, folder: str) -> DataFrame:
    return genre_title_stats_of(*_tables(spark, folder, "fact_genre", "dim_title"))


def genre_pairs_of(fact_genre: DataFrame) -> DataFrame:
    """Titles carrying each unordered pair of different genres.

    Titles are first grouped by their set of genres, so pairs are expanded
    once per distinct genre set (weighted by its number of titles), not once
    per title.
    """
    sets = (fact_genre.groupBy("tconst").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
            .groupBy("genres").agg(F.count(F.lit(1)).alias("n")))
    a = sets.select("genres", "n", F.posexplode("genres").alias("ia", "genre_a"))
    pairs = a.select("n", "genre_a", F.explode(F.slice("genres", F.col("ia") + 2, F.lit(1 << 30)))
                     .alias("genre_b"))
    return pairs.groupBy("genre_a", "genre_b").agg(F.sum("n").cast("bigint").alias("titles"))


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return genre_pairs_of(*_tables(spark, folder, "fact_genre"))


# ---- people ----------------------------------------------------------------------

def credits_per_person_of(fact_work: DataFrame, dim_person: DataFrame) -> DataFrame:
    per = (fact_work.groupBy("person_id")
           .agg(F.count(F.lit(1)).alias("credits"),
                F.count_distinct("title_id").alias("titles"),
                F.count_distinct("category").alias("categories")))
    return (per.join(dim_person.select("person_id", "nconst", "primaryname"), "person_id")
            .select("nconst", "primaryname", "credits", "titles", "categories"))


def credits_per_person(spark: SparkSession, folder: str) -> DataFrame:
    return credits_per_person_of(*_tables(spark, folder, "fact_work", "dim_person"))


def top_people_by_titles_of(fact_work: DataFrame, dim_person: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` people with the most distinct titles.

    Names break ties, so everybody with a title count that reaches the top ``k`` meets the people, and nobody else.
    """
    per = fact_work.groupBy("person_id").agg(F.count_distinct("title_id").alias("titles"))
    reached = per.orderBy(F.desc("titles")).limit(k).select("titles").distinct()
    named = per.join(F.broadcast(reached), "titles", "left_semi").join(
        dim_person.select("person_id", "nconst", "primaryname"), "person_id")
    order = [F.desc("titles"), F.asc("nconst")]
    return _ranked(named.orderBy(*order).limit(k), order).select("rank", "nconst", "primaryname", "titles")


def top_people_by_titles(spark: SparkSession, folder: str) -> DataFrame:
    return top_people_by_titles_of(*_tables(spark, folder, "fact_work", "dim_person"))


def person_career_span_of(fact_work: DataFrame, dim_title: DataFrame) -> DataFrame:
    """First and last active year and distinct titles per credited person."""
    t = dim_title.select("title_id", "start_year", "end_year")
    # One row per (person, title) before joining: repeated credits of a
    # person on one title collapse map-side.
    pt = fact_work.select("person_id", "nconst", "title_id").distinct()
    return (pt.join(t, "title_id", "left")
            .groupBy("person_id", "nconst")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.min("start_year").cast("int").alias("first_year"),
                 F.max(F.coalesce("end_year", "start_year")).cast("int").alias("last_year"))
            .select("nconst", "titles", "first_year", "last_year"))


def person_career_span(spark: SparkSession, folder: str) -> DataFrame:
    return person_career_span_of(*_tables(spark, folder, "fact_work", "dim_title"))


def credit_orphans_of(silver_credits: DataFrame, dim_title: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Cleaned credits by whether the credit fact can resolve their title and person."""
    t = dim_title.select(F.col("tconst").alias("t_key")).withColumn("has_title", F.lit(True))
    p = dim_person.select(F.col("nconst").alias("p_key")).withColumn("has_person", F.lit(True))
    flagged = (silver_credits.select("tconst", "nconst", "category")
               .join(t, F.col("tconst") == F.col("t_key"), "left")
               .join(p, F.col("nconst") == F.col("p_key"), "left"))
    status = (F.when(F.col("has_title").isNotNull() & F.col("has_person").isNotNull(), "kept")
              .when(F.col("has_person").isNotNull(), "missing_title")
              .when(F.col("has_title").isNotNull(), "missing_person")
              .otherwise("missing_both"))
    return flagged.groupBy(status.alias("status"), "category").agg(F.count(F.lit(1)).alias("rows"))


def credit_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return credit_orphans_of(*_tables(spark, folder, "silver_principals", "dim_title", "dim_person"))


# ---- titles ------------------------------------------------------------------------

def rating_by_start_decade_of(dim_title: DataFrame) -> DataFrame:
    both = F.col("rating").isNotNull() & F.col("num_votes").isNotNull()
    return (dim_title
            .groupBy((F.floor(F.col("start_year") / 10) * 10).cast("int").alias("decade"), "title_type")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.count("rating").alias("rated_titles"),
                 F.avg("rating").alias("mean_rating"),
                 F.sum(F.when(both, F.col("rating") * F.col("num_votes"))).alias("_wsum"),
                 F.sum(F.when(both, F.col("num_votes").cast("bigint"))).alias("_votes"))
            .select("decade", "title_type", "titles", "rated_titles", "mean_rating",
                    F.try_divide(F.col("_wsum"), F.col("_votes").cast("double")).alias("weighted_rating")))


def rating_by_start_decade(spark: SparkSession, folder: str) -> DataFrame:
    return rating_by_start_decade_of(*_tables(spark, folder, "dim_title"))


def runtime_quantiles_by_type_of(dim_title: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) of runtime per title type.

    ``percentile`` keeps a count per distinct value, and runtimes take few
    distinct values, so the per-group state stays small.
    """
    q = F.percentile(F.col("runtime_minutes").cast("double"), F.array(F.lit(0.5), F.lit(0.9)))
    return (dim_title.groupBy("title_type")
            .agg(F.count("runtime_minutes").alias("n"), q.alias("_q"))
            .select("title_type", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")))


def runtime_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return runtime_quantiles_by_type_of(*_tables(spark, folder, "dim_title"))


def approx_runtime_quantiles_by_type_of(dim_title: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile from a mergeable sketch (rank error about n / accuracy)."""
    q = F.percentile_approx(F.col("runtime_minutes"), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (dim_title.groupBy("title_type")
            .agg(F.count("runtime_minutes").alias("n"), q.alias("_q"))
            .select("title_type", "n", F.col("_q")[0].cast("double").alias("median"),
                    F.col("_q")[1].cast("double").alias("p90")))


def approx_runtime_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return approx_runtime_quantiles_by_type_of(*_tables(spark, folder, "dim_title"))


def approx_distinct_people_by_type_of(fact_work: DataFrame, dim_title: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Credits per title type (exact) and distinct people (HyperLogLog++ sketch)."""
    t = dim_title.select("title_id", "title_type")
    return (fact_work.select("title_id", "person_id").join(t, "title_id")
            .groupBy("title_type")
            .agg(F.count(F.lit(1)).alias("credits"),
                 F.approx_count_distinct("person_id", rsd).alias("approx_people")))


def approx_distinct_people_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_people_by_type_of(*_tables(spark, folder, "fact_work", "dim_title"))


def series_episode_counts_of(episodes: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Episodes, seasons, highest episode number and mean episode rating per series.

    Episodes meet ratings on the episode key (one rating row per title) and
    are aggregated per series before the series title is looked up, so the
    title join sees one row per series.
    """
    r = ratings.select(F.col("tconst").alias("r_tconst"), F.col("averagerating").alias("rating"))
    rated = episodes.join(r, F.col("tconst") == F.col("r_tconst"), "left")
    per = rated.groupBy(F.col("parenttconst").alias("parent_tconst")).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("seasonnumber").alias("seasons"),
        F.max("episodenumber").cast("int").alias("max_episode"),
        F.count("r_tconst").alias("rated_episodes"),
        F.avg("rating").alias("mean_episode_rating"),
    )
    t = titles.select(F.col("tconst").alias("t_tconst"), F.col("primarytitle").alias("series_title"))
    return (per.join(t, F.col("parent_tconst") == F.col("t_tconst"), "left")
            .select("parent_tconst", "series_title", "episodes", "seasons", "max_episode",
                    "rated_episodes", "mean_episode_rating"))


def series_episode_counts(spark: SparkSession, folder: str) -> DataFrame:
    return series_episode_counts_of(read_table(spark, folder, "title_episode"),
                                    read_table(spark, folder, "title_basics"),
                                    read_table(spark, folder, "title_ratings"))


# ---- releases ----------------------------------------------------------------------

def releases_per_country_of(fact_release: DataFrame, dim_region: DataFrame) -> DataFrame:
    per = (fact_release.groupBy("region_id")
           .agg(F.count(F.lit(1)).alias("releases"), F.count_distinct("tconst").alias("titles")))
    d = dim_region.select(F.col("region_code"), F.col("country"))
    return (per.join(d, F.col("region_id") == F.col("region_code"), "left")
            .select("region_id", "country", "releases", "titles"))


def releases_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return releases_per_country_of(*_tables(spark, folder, "fact_regional_release", "dim_region"))


def releases_per_language_of(fact_release: DataFrame, dim_language: DataFrame) -> DataFrame:
    per = (fact_release.groupBy("language_id")
           .agg(F.count(F.lit(1)).alias("releases"), F.count_distinct("tconst").alias("titles")))
    d = dim_language.select("language_code", F.col("iso_language_names").alias("language_name"))
    return (per.join(d, F.col("language_id") == F.col("language_code"), "left")
            .select("language_id", "language_name", "releases", "titles"))


def releases_per_language(spark: SparkSession, folder: str) -> DataFrame:
    return releases_per_language_of(*_tables(spark, folder, "fact_regional_release", "dim_language"))


def unknown_region_codes_of(fact_release: DataFrame, dim_region: DataFrame) -> DataFrame:
    per = fact_release.groupBy("region_id").agg(F.count(F.lit(1)).alias("releases"))
    d = dim_region.select(F.col("region_code"))
    return per.join(d, F.col("region_id") == F.col("region_code"), "left_anti")


def unknown_region_codes(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_region_codes_of(*_tables(spark, folder, "fact_regional_release", "dim_region"))


def most_localised_titles_of(fact_release: DataFrame, dim_title: DataFrame, k: int = 50) -> DataFrame:
    per = (fact_release.groupBy("tconst")
           .agg(F.count(F.lit(1)).alias("releases"),
                F.count_distinct(F.when(F.col("region_id") != "unk", F.col("region_id"))).alias("regions")))
    order = [F.desc("releases"), F.asc("tconst")]
    top = per.orderBy(*order).limit(k)
    t = dim_title.select(F.col("tconst").alias("t_tconst"), "primary_title")
    # Every release has its title, so the k rows can be sent to the titles.
    named = t.join(F.broadcast(top), F.col("tconst") == F.col("t_tconst"))
    return _ranked(named, order).select("rank", "tconst", "primary_title", "releases", "regions")


def most_localised_titles(spark: SparkSession, folder: str) -> DataFrame:
    return most_localised_titles_of(*_tables(spark, folder, "fact_regional_release", "dim_title"))


# ---- crew lists against credits -----------------------------------------------------

def crew_principal_overlap_of(crew: DataFrame, credits: DataFrame) -> DataFrame:
    """Per category (director, writer): title-person pairs in both sources or in one only."""
    lists = crew.select(
        "tconst",
        F.explode(F.array(
            F.struct(F.lit("director").alias("category"), F.col("directors").alias("list")),
            F.struct(F.lit("writer").alias("category"), F.col("writers").alias("list")),
        )).alias("role"),
    ).filter(F.col("tconst").isNotNull() & F.col("role.list").isNotNull())
    crew_pairs = (lists.select(F.col("role.category").alias("category"), "tconst",
                               F.explode(F.split(F.col("role.list"), ",", -1)).alias("nconst"))
                  .distinct().withColumn("in_crew", F.lit(True)))
    principal_pairs = (credits
                       .filter(F.col("category").isin("director", "writer")
                               & F.col("tconst").isNotNull() & F.col("nconst").isNotNull())
                       .select("category", "tconst", "nconst").distinct()
                       .withColumn("in_principals", F.lit(True)))
    both = crew_pairs.join(principal_pairs, ["category", "tconst", "nconst"], "full_outer")
    counts = both.groupBy("category").agg(
        F.count_if(F.col("in_crew").isNotNull() & F.col("in_principals").isNotNull()).alias("both"),
        F.count_if(F.col("in_principals").isNull()).alias("crew_only"),
        F.count_if(F.col("in_crew").isNull()).alias("principals_only"),
    )
    categories = crew.sparkSession.createDataFrame([("director",), ("writer",)], "category string")
    return (categories.join(counts, "category", "left")
            .select("category", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("both", "crew_only", "principals_only")]))


def crew_principal_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return crew_principal_overlap_of(read_table(spark, folder, "title_crew"),
                                     read_table(spark, folder, "title_principals"))


# ---- collaborations ------------------------------------------------------------------

def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back; its size is then known, and Spark sends a small table to a large one to join them."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _pair_counts(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Shared titles of each pair of these ``people``."""
    members = credits.join(people, "nconst", "left_semi").distinct()
    a = members.select("title_id", F.col("nconst").alias("nconst_a"))
    b = members.select("title_id", F.col("nconst").alias("nconst_b"))
    return (a.join(b, "title_id").filter(F.col("nconst_a") < F.col("nconst_b"))
            .groupBy("nconst_a", "nconst_b").agg(F.count(F.lit(1)).alias("shared_titles")))


def frequent_collaborators_of(fact_work: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pairs of people sharing the most titles, exactly, without pairing everyone.

    A pair sharing ``s`` titles needs both people to have at least ``s``
    credits. So pairs are only formed among people whose credits reach
    a threshold ``T``; if at least ``k`` of the pairs found share ``T`` or
    more titles, they contain the exact top ``k`` (every pair that reaches
    ``T`` was counted). The search starts with the ``k`` busiest people. While
    it fails, ``T`` is lowered to the ``k``-th best count seen so far (or
    divided by four) and it repeats; at ``T = 1`` everybody takes part.
    Credits are only moved for people who reach ``T``, and each round brings
    at most ``k`` counts to the driver.
    """
    credits = (fact_work.filter(F.col("nconst").isNotNull() & F.col("title_id").isNotNull())
               .select("nconst", "title_id"))
    people = _stored(credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("credits")), "credit-counts")
    busiest = people.orderBy(F.desc("credits")).limit(k).agg(F.min("credits")).first()[0]
    threshold = busiest or 1
    order = [F.desc("shared_titles"), F.asc("nconst_a"), F.asc("nconst_b")]
    while True:
        busy = _stored(people.filter(F.col("credits") >= threshold).select("nconst"), "busy-people")
        top = _pair_counts(credits, busy).orderBy(*order).limit(k).checkpoint()
        best = [r["shared_titles"] for r in top.select("shared_titles").collect()]
        if threshold <= 1 or (len(best) == k and min(best) >= threshold):
            return _ranked(top, order).select("rank", "nconst_a", "nconst_b", "shared_titles")
        threshold = min(best) if len(best) == k else max(1, threshold // 4)


def frequent_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_collaborators_of(*_tables(spark, folder, "fact_work"))


# Reference SQL (DuckDB dialect) over the stored tables, used to test the reports above.

SERIES_EPISODE_COUNTS_SQL = """
SELECT e.parentTconst AS parent_tconst, b.primaryTitle AS series_title, count(*) AS episodes,
       count(DISTINCT e.seasonNumber) AS seasons, max(e.episodeNumber) AS max_episode,
       count(r.tconst) AS rated_episodes, avg(r.averageRating) AS mean_episode_rating
FROM title_episode e
LEFT JOIN title_ratings r ON r.tconst = e.tconst
LEFT JOIN title_basics b ON b.tconst = e.parentTconst
GROUP BY e.parentTconst, b.primaryTitle
"""

CREW_PRINCIPAL_OVERLAP_SQL = """
WITH crew_pairs AS (
    SELECT DISTINCT 'director' AS category, tconst, unnest(string_split(directors, ',')) AS nconst
    FROM title_crew WHERE tconst IS NOT NULL AND directors IS NOT NULL
    UNION
    SELECT DISTINCT 'writer' AS category, tconst, unnest(string_split(writers, ',')) AS nconst
    FROM title_crew WHERE tconst IS NOT NULL AND writers IS NOT NULL
), principal_pairs AS (
    SELECT DISTINCT category, tconst, nconst FROM title_principals
    WHERE category IN ('director', 'writer') AND tconst IS NOT NULL AND nconst IS NOT NULL
), matched AS (
    SELECT coalesce(c.category, p.category) AS category,
           c.nconst IS NOT NULL AS in_crew, p.nconst IS NOT NULL AS in_principals
    FROM crew_pairs c FULL OUTER JOIN principal_pairs p
      ON c.category = p.category AND c.tconst = p.tconst AND c.nconst = p.nconst
)
SELECT k.category,
       count(*) FILTER (WHERE in_crew AND in_principals) AS "both",
       count(*) FILTER (WHERE in_crew AND NOT in_principals) AS crew_only,
       count(*) FILTER (WHERE in_principals AND NOT in_crew) AS principals_only
FROM (VALUES ('director'), ('writer')) k(category) LEFT JOIN matched m ON m.category = k.category
GROUP BY k.category
"""

GENRE_TITLE_STATS_SQL = STAR_SCHEMA_SQL + """
SELECT g.genre, count(*) AS titles, count(t.rating) AS rated_titles, avg(t.rating) AS mean_rating
FROM fact_genre g JOIN dim_title t ON t.title_id = g.title_id
GROUP BY g.genre
"""

GENRE_PAIRS_SQL = STAR_SCHEMA_SQL + """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.tconst) AS titles
FROM fact_genre a JOIN fact_genre b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""

CREDITS_PER_PERSON_SQL = STAR_SCHEMA_SQL + """
SELECT p.nconst, p.primaryname, count(*) AS credits, count(DISTINCT w.title_id) AS titles,
       count(DISTINCT w.category) AS categories
FROM fact_work w JOIN dim_person p ON p.person_id = w.person_id
GROUP BY p.person_id, p.nconst, p.primaryname
"""

TOP_PEOPLE_BY_TITLES_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(row_number() OVER (ORDER BY titles DESC, nconst) AS INTEGER) AS rank, nconst, primaryname, titles
FROM (SELECT p.nconst, p.primaryname, count(DISTINCT w.title_id) AS titles
      FROM fact_work w JOIN dim_person p ON p.person_id = w.person_id
      GROUP BY p.nconst, p.primaryname)
ORDER BY titles DESC, nconst
LIMIT 100
"""

PERSON_CAREER_SPAN_SQL = STAR_SCHEMA_SQL + """
SELECT w.nconst, count(DISTINCT w.title_id) AS titles, CAST(min(t.start_year) AS INTEGER) AS first_year,
       CAST(max(coalesce(t.end_year, t.start_year)) AS INTEGER) AS last_year
FROM fact_work w JOIN dim_title t ON t.title_id = w.title_id
GROUP BY w.person_id, w.nconst
"""

CREDIT_ORPHANS_SQL = STAR_SCHEMA_SQL + """
SELECT CASE WHEN t.tconst IS NOT NULL AND p.nconst IS NOT NULL THEN 'kept'
            WHEN p.nconst IS NOT NULL THEN 'missing_title'
            WHEN t.tconst IS NOT NULL THEN 'missing_person'
            ELSE 'missing_both' END AS status,
       s.category, count(*) AS rows
FROM silver_principals s
LEFT JOIN dim_title t ON t.tconst = s.tconst
LEFT JOIN dim_person p ON p.nconst = s.nconst
GROUP BY 1, 2
"""

RATING_BY_START_DECADE_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(floor(start_year / 10) * 10 AS INTEGER) AS decade, title_type, count(*) AS titles,
       count(rating) AS rated_titles, avg(rating) AS mean_rating,
       sum(rating * num_votes) FILTER (WHERE rating IS NOT NULL AND num_votes IS NOT NULL)
         / sum(num_votes) FILTER (WHERE rating IS NOT NULL AND num_votes IS NOT NULL) AS weighted_rating
FROM dim_title
GROUP BY 1, 2
"""

RUNTIME_QUANTILES_BY_TYPE_SQL = STAR_SCHEMA_SQL + """
SELECT title_type, count(runtime_minutes) AS n,
       quantile_cont(runtime_minutes, 0.5) AS median, quantile_cont(runtime_minutes, 0.9) AS p90
FROM dim_title
GROUP BY title_type
"""

RELEASES_PER_COUNTRY_SQL = STAR_SCHEMA_SQL + """
SELECT f.region_id, d.country, count(*) AS releases, count(DISTINCT f.tconst) AS titles
FROM fact_regional_release f LEFT JOIN dim_region d ON d.region_code = f.region_id
GROUP BY f.region_id, d.country
"""

RELEASES_PER_LANGUAGE_SQL = STAR_SCHEMA_SQL + """
SELECT f.language_id, d.iso_language_names AS language_name, count(*) AS releases,
       count(DISTINCT f.tconst) AS titles
FROM fact_regional_release f LEFT JOIN dim_language d ON d.language_code = f.language_id
GROUP BY f.language_id, d.iso_language_names
"""

UNKNOWN_REGION_CODES_SQL = STAR_SCHEMA_SQL + """
SELECT region_id, count(*) AS releases
FROM fact_regional_release
WHERE region_id NOT IN (SELECT region_code FROM dim_region)
GROUP BY region_id
"""

MOST_LOCALISED_TITLES_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(row_number() OVER (ORDER BY releases DESC, tconst) AS INTEGER) AS rank,
       tconst, primary_title, releases, regions
FROM (SELECT f.tconst, max(t.primary_title) AS primary_title, count(*) AS releases,
             count(DISTINCT f.region_id) FILTER (WHERE f.region_id <> 'unk') AS regions
      FROM fact_regional_release f JOIN dim_title t ON t.tconst = f.tconst
      GROUP BY f.tconst)
ORDER BY releases DESC, tconst
LIMIT 50
"""

FREQUENT_COLLABORATORS_SQL = STAR_SCHEMA_SQL + """
SELECT CAST(row_number() OVER (ORDER BY shared_titles DESC, nconst_a, nconst_b) AS INTEGER) AS rank,
       nconst_a, nconst_b, shared_titles
FROM (SELECT a.nconst AS nconst_a, b.nconst AS nconst_b, count(*) AS shared_titles
      FROM (SELECT DISTINCT nconst, title_id FROM fact_work) a
      JOIN (SELECT DISTINCT nconst, title_id FROM fact_work) b
        ON a.title_id = b.title_id AND a.nconst < b.nconst
      GROUP BY a.nconst, b.nconst)
ORDER BY shared_titles DESC, nconst_a, nconst_b
LIMIT 100
"""
