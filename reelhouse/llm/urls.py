"""URL filter: host and path rules first, a learned model for every other URL.

The model is a logistic regression on hashed character n-grams of host and path. It is
trained from a small table of labelled URLs; ``labelled_urls`` gives one to start from.
Scoring runs inside the JVM over all URLs.

A null URL, or one without ``://``, has an empty host and path and is judged like any other.
Without any labelled URL every URL outside the rules is allowed; with labels of one kind
only, it gets that kind. Repeated rows are judged alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.scratch import stored

#: Labelled URLs that the model is trained on at most: those with the smallest hashes.
MAX_LABELLED = 20_000
NGRAM_SIZES = (3, 4)
FEATURES = 1 << 18

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``target`` is a host and the start of a path, such as ``example.com/en/``."""

    target: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, slash, rest = self.target.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)


#: The rules of the page filter, by host and path.
PAGE_RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)


#: Names that hosts of unwanted sites often carry, and names of ordinary ones.
UNWANTED_NAMES = (
    "adult", "ads", "bets", "casino", "cheap-pills", "click-track", "crypto-win", "dating-hot", "free-bets", "jackpot",
    "link-farm", "loans-fast", "lottery", "pills", "poker", "popup-ads", "porn", "seo-links", "sex-cam", "slots",
    "spam", "spyware", "tracker", "warez", "xxx",
)
ORDINARY_NAMES = (
    "academy", "archive", "art", "biology", "books", "city", "code", "cooking", "courses", "culture", "docs", "economy",
    "forum", "garden", "geography", "health", "history", "journal", "kitchen", "language", "library", "literature",
    "mathematics", "medicine", "museum", "music", "nature", "news", "paper", "people", "philosophy", "physics", "poems",
    "recipes", "research", "river", "school", "science", "society", "stories", "teacher", "theatre", "travel",
    "university", "village", "weather", "wiki", "world", "writing", "zoo",
)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of ``url`` and ``verdict`` made from typical names of hosts."""
    rows = [(f"https://{front}{name}.example.{top}/{path}", verdict)
            for names, verdict in ((UNWANTED_NAMES, "block"), (ORDINARY_NAMES, "allow"))
            for name in names
            for front, top, path in (("www.", "com", "en/12"), ("", "org", "de/7.html"), ("blog.", "net", "fr/345/"))]
    return spark.createDataFrame(rows, "url string, verdict string")


def with_parts(df: DataFrame, url: Column) -> DataFrame:
    """Add ``host`` (ASCII letters in lower case) and ``path`` of ``url``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return df.withColumns({"host": host, "path": path})


def matched_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.target), r.target)):
        found = F.when(rule.fits(host, path), F.struct(F.lit(rule.target).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _ngrams(text: Column, size: int) -> Column:
    return F.when(F.length(text) >= size, F.transform(
        F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, F.lit(size)))
    ).otherwise(F.array().cast("array<string>"))


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of both parts; a mark before each part keeps them apart."""
    return F.concat(*[_ngrams(F.concat(F.lit(mark), part), size)
                      for mark, part in (("^", host), ("~", path)) for size in NGRAM_SIZES])


def train(labelled: DataFrame, max_rows: int = MAX_LABELLED) -> LogisticRegressionModel | str:
    """A model from rows of ``url`` and ``verdict``, or the verdict where there is one kind alone.

    Of a table with more rows, the ``max_rows`` URLs with the smallest hashes are taken,
    which is the same sample whatever the partitioning.
    """
    known = labelled.select("url", "verdict").where(F.col("verdict").isin("allow", "block"))
    sample = with_parts(known.orderBy(F.xxhash64("url"), "url", "verdict").limit(max_rows), F.col("url"))
    sample = stored(sample.select("verdict", ngrams(F.col("host"), F.col("path")).alias("ngrams")), "labelled-urls")
    kinds = [r["verdict"] for r in sample.select("verdict").distinct().collect()]  # allow, block or both
    if len(kinds) < 2:
        return kinds[0] if kinds else "allow"
    rows = _hashing().transform(sample).select("features", (F.col("verdict") == "block").cast("double").alias("label"))
    return LogisticRegression(maxIter=50, regParam=0.001, standardization=False).fit(rows)


def _hashing() -> HashingTF:
    return HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True)


def judge_urls(df: DataFrame, labelled: DataFrame, url: str = "url", rules: tuple[Rule, ...] = PAGE_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the rows of ``df``, replacing columns of these names.

    ``labelled`` holds ``url`` and ``verdict`` (allow or block); other verdicts are left out.
    """
    others = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{url}`").alias("url"))
    matched = with_parts(rows, F.col("url")).withColumn("found", matched_rule(F.col("host"), F.col("path"), rules))
    model = train(labelled)
    if isinstance(model, str):
        judged = matched.withColumn("learned", F.lit(model))
    else:
        featured = _hashing().transform(matched.withColumn("ngrams", ngrams(F.col("host"), F.col("path"))))
        judged = model.transform(featured).withColumn(
            "learned", F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))
    return judged.select("row.*", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", "learned").alias("verdict"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, and the rule behind it if there is one."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, labelled_urls(spark)).select("page_id", "host", "path", "rule", "verdict")
