"""Silver layer: six cleaned tables under nine named row rules.

Every function takes bronze DataFrames (normalised names, text fields,
audit columns) and returns the cleaned table *before* its rules are
applied; :data:`RULES` holds each table's rules and :func:`clean` applies
them. Keeping the two apart lets :func:`rule_report` count how each rule
judges the unfiltered rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import strict_int
from reelhouse.operators.quality import Rule, drop_invalid, rule_counts
from reelhouse.sources.tsv import AUDIT_COLUMNS

RULES: dict[str, tuple[Rule, ...]] = {
    "silver_titles_ratings": (
        Rule("titles_tconst_nn", "tconst is not null"),
        Rule("title_parsed_correctly", "is_adult in (0, 1)"),
    ),
    "silver_principals": (
        Rule("principals_tconst_nn", "tconst is not null"),
        Rule("principals_nconst_nn", "nconst is not null"),
    ),
    "silver_regional_release": (
        Rule("regional_release_tconst_nn", "tconst is not null"),
        Rule("has_region_or_lang", "region_code is not null or language_code is not null"),
    ),
    "silver_names": (Rule("name_nconst_nn", "nconst is not null"),),
    "silver_country_codes": (Rule("region_code_nn", "region_code is not null"),),
    "silver_language_codes": (Rule("language_code_nn", "language_code is not null"),),
}

COLUMNS = {
    "silver_titles_ratings": ["tconst", "title_type", "primary_title", "original_title", "is_adult",
                              "start_year", "end_year", "runtime_minutes", "is_episode", "parent_tconst",
                              "season_number", "episode_number", "rating", "num_votes", "genres"],
    "silver_principals": ["tconst", "nconst", "category", "job", "characters"],
    "silver_regional_release": ["title", "tconst", "region_code", "language_code"],
    "silver_names": ["nconst", "primaryname", "birthyear", "deathyear"],
    "silver_country_codes": ["country", "region_code"],
    "silver_language_codes": ["language_code", "iso_language_names", "endonyms", "scope", "type"],
}

_AUDIT = list(AUDIT_COLUMNS)


def titles_ratings(basics: DataFrame, ratings: DataFrame, episodes: DataFrame) -> DataFrame:
    """Titles with their optional rating and episode link (two left joins on tconst).

    Both joins use the same key, so the titles side is shuffled once and the
    second join reuses that partitioning. Numbers held as text are read
    strictly; genres become a sorted array. Audit comes from the titles.
    """
    b = basics.alias("b")
    r = ratings.select(F.col("tconst").alias("r_tconst"), "averagerating", "numvotes")
    e = episodes.select(F.col("tconst").alias("e_tconst"), "parenttconst", "seasonnumber", "episodenumber")
    joined = (b.join(r, F.col("b.tconst") == F.col("r_tconst"), "left")
               .join(e, F.col("b.tconst") == F.col("e_tconst"), "left"))
    return joined.select(
        F.col("b.tconst").alias("tconst"),
        F.col("b.titletype").alias("title_type"),
        F.col("b.primarytitle").alias("primary_title"),
        F.col("b.originaltitle").alias("original_title"),
        strict_int("b.isadult").alias("is_adult"),
        strict_int("b.startyear").alias("start_year"),
        strict_int("b.endyear").alias("end_year"),
        strict_int("b.runtimeminutes").alias("runtime_minutes"),
        F.col("parenttconst").isNotNull().alias("is_episode"),
        F.col("parenttconst").alias("parent_tconst"),
        strict_int("seasonnumber").alias("season_number"),
        strict_int("episodenumber").alias("episode_number"),
        F.col("averagerating").cast("string").try_cast("double").alias("rating"),
        strict_int("numvotes").alias("num_votes"),
        F.sort_array(F.split(F.col("b.genres"), ",", -1)).alias("genres"),
        *[F.col(f"b.{c}").alias(c) for c in AUDIT_COLUMNS],
    )


# A JSON array of double-quoted strings and nothing else.
_JSON_TEXT = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TEXTS = rf'(?s)\A\s*\[\s*(?:{_JSON_TEXT}\s*(?:,\s*{_JSON_TEXT}\s*)*+)?\]\s*\z'


def role_names(text: Column) -> Column:
    """The strings of a JSON array of strings; NULL for any other text.

    The JSON reader alone would also take numbers, single quotes and text after the array.
    """
    return F.when(text.rlike(_JSON_TEXTS), F.from_json(text, "array<string>"))


def credited_roles(credits: DataFrame) -> DataFrame:
    """One row per credited character.

    A credit whose character list is NULL, malformed or empty keeps one row
    with NULL ``characters``.
    """
    return credits.select(
        "tconst", "nconst", "category", "job",
        F.explode_outer(role_names(F.col("characters"))).alias("characters"),
        *_AUDIT,
    )


def principals(credits: DataFrame, crew: DataFrame) -> DataFrame:
    """Credited characters, plus director and writer rows from the crew lists.

    The crew table is scanned once: each row explodes into (category, list)
    pairs and then into list items; empty items stay as empty strings and
    items are not de-duplicated.
    """
    roles = crew.select(
        "tconst",
        F.explode(F.array(
            F.struct(F.lit("director").alias("category"), F.col("directors").alias("list")),
            F.struct(F.lit("writer").alias("category"), F.col("writers").alias("list")),
        )).alias("role"),
        *_AUDIT,
    ).filter(F.col("role.list").isNotNull())
    listed = roles.select(
        "tconst",
        F.explode(F.split(F.col("role.list"), ",", -1)).alias("nconst"),
        F.col("role.category").alias("category"),
        F.lit(None).cast("string").alias("job"),
        F.lit(None).cast("string").alias("characters"),
        *_AUDIT,
    )
    return credited_roles(credits).unionByName(listed)


def regional_release(akas: DataFrame) -> DataFrame:
    """Localised titles keyed by tconst, with lower-cased region and language codes."""
    return akas.select(
        "title",
        F.col("titleid").alias("tconst"),
        F.lower("region").alias("region_code"),
        F.lower("language").alias("language_code"),
        *_AUDIT,
    )


def names(people: DataFrame) -> DataFrame:
    """People with birth and death years read strictly as integers."""
    return people.select(
        "nconst", "primaryname",
        strict_int("birthyear").alias("birthyear"),
        strict_int("deathyear").alias("deathyear"),
        *_AUDIT,
    )


def country_codes(codes: DataFrame) -> DataFrame:
    """Region codes lower-cased (not trimmed); a missing country becomes ``Unknown``."""
    return codes.select(
        F.coalesce(F.col("country"), F.lit("Unknown")).alias("country"),
        F.lower("code").alias("region_code"),
        *_AUDIT,
    )


def language_codes(codes: DataFrame) -> DataFrame:
    """Two-letter code (lower-cased) as the key, with names, endonyms, scope and type."""
    return codes.select(
        F.lower("set_1").alias("language_code"),
        "iso_language_names", "endonyms", "scope", "type",
        *_AUDIT,
    )


def clean(table: str, df: DataFrame) -> DataFrame:
    """Apply ``table``'s rules, dropping rows that fail any of them."""
    return drop_invalid(df, RULES[table])


def build(table: str, bronze: dict[str, DataFrame]) -> DataFrame:
    """The unfiltered silver ``table`` from bronze frames keyed by input name."""
    if table == "silver_titles_ratings":
        return titles_ratings(bronze["title_basics"], bronze["title_ratings"], bronze["title_episode"])
    if table == "silver_principals":
        return principals(bronze["title_principals"], bronze["title_crew"])
    if table == "silver_regional_release":
        return regional_release(bronze["title_akas"])
    if table == "silver_names":
        return names(bronze["name_basics"])
    if table == "silver_country_codes":
        return country_codes(bronze["country_codes"])
    if table == "silver_language_codes":
        return language_codes(bronze["language_codes"])
    raise KeyError(table)


INPUTS_OF = {
    "silver_titles_ratings": ("title_basics", "title_ratings", "title_episode"),
    "silver_principals": ("title_principals", "title_crew"),
    "silver_regional_release": ("title_akas",),
    "silver_names": ("name_basics",),
    "silver_country_codes": ("country_codes",),
    "silver_language_codes": ("language_codes",),
}


def rule_report(bronze: dict[str, DataFrame]) -> DataFrame:
    """(rule, table_name, passed, failed) for all nine rules, each judged alone."""
    out = None
    for table, rules in RULES.items():
        counts = rule_counts(build(table, bronze), rules, table)
        out = counts if out is None else out.unionByName(counts)
    return out
