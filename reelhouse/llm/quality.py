"""Quality rules for documents, with verdicts on whole hosts.

Every document is measured once, natively, over its whole text. Rule failures
are then counted per host, each host's failure rate is shrunk towards the rate
of all hosts with a beta prior fitted to the hosts themselves, and hosts whose
shrunk rate is too high lose all their documents. Shrinking keeps a host with
two documents from being judged by two accidents.

A null text counts as empty and so fails the length rule. A null host is a host
of its own. Repeated rows are measured and counted as often as they occur, and an
empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.scratch import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Hosts are also judged by this rule, which alone never rejects a document.
MAX_SYMBOLS_PER_100_WORDS = 20
#: A host goes when more than this share of its documents is expected to fail a rule.
MAX_HOST_RATE = 0.5
#: The prior weighs as much as this many documents of a host, at least and at most.
MIN_PRIOR_DOCS = 2.0
MAX_PRIOR_DOCS = 1e6

# Each window's hash and position share one integer below 2^62, so that sorting
# integers brings equal windows together; the remainder gives the position back.
# The longer the text, the shorter the hash, so what it finds is compared again by whole hashes.
_WINDOWS = """
    case when _n < 4 then cast(array() as array<bigint>)
    else sort_array(transform(sequence(0, cast(_n as int) - 3), i ->
        pmod(xxhash64(_words[i], _words[i + 1], _words[i + 2]), 4611686018427387904 div _n) * _n + i)) end"""
_MAYBE_REPEATED = """
    sort_array(transform(filter(_windows, (w, k) ->
        (k > 0 and w div _n = _windows[greatest(k - 1, 0)] div _n)
        or (k < size(_windows) - 1 and w div _n = _windows[least(k + 1, size(_windows) - 1)] div _n)),
        w -> named_struct('hash', xxhash64(_words[cast(w % _n as int)], _words[cast(w % _n as int) + 1],
                                           _words[cast(w % _n as int) + 2]), 'at', w % _n)))"""
_REPEATED_AT = """
    sort_array(transform(filter(_maybe, (w, k) ->
        (k > 0 and w.hash = _maybe[greatest(k - 1, 0)].hash)
        or (k < size(_maybe) - 1 and w.hash = _maybe[least(k + 1, size(_maybe) - 1)].hash)), w -> w.at))"""
_WORDS_COVERED = """
    aggregate(_at, named_struct('n', 0L, 'upto', 0L), (a, p) ->
        named_struct('n', a.n + p + 3 - greatest(a.upto, p), 'upto', p + 3), a -> a.n)"""


def measure(df: DataFrame, keep: dict[str, Column], text: Column) -> DataFrame:
    """The columns of ``keep`` and five bigint measures of ``text``.

    * ``n_words``: runs of characters other than the six ASCII spaces
    * ``word_chars``: code points in words
    * ``n_symbols``: characters among ``SYMBOLS``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words inside three-word windows that occur at least twice
    """
    base = df.select(*[c.alias(name) for name, c in keep.items()], F.coalesce(text, F.lit("")).alias("_text"))
    split = base.withColumn("_words", F.filter(F.split("_text", f"[{SPACES}]+"), lambda w: w != ""))
    windows = split.withColumn("_n", F.size("_words").cast("bigint")).withColumn("_windows", F.expr(_WINDOWS))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    return windows.withColumn("_maybe", F.expr(_MAYBE_REPEATED)).withColumn("_at", F.expr(_REPEATED_AT)).select(
        *keep,
        F.col("_n").alias("n_words"),
        F.length(F.translate("_text", SPACES, "")).cast("bigint").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        # The one-element array names the lines, so that they are split once.
        F.transform(F.array(lines), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))[0]
        .alias("n_dup_lines"),
        F.expr(_WORDS_COVERED).alias("n_repeat_words"),
    )


def rule_failures() -> dict[str, Column]:
    """Named rules over the measures; true where a document fails."""
    return {
        "short": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"),
        "symbols": 100 * F.col("n_symbols") > MAX_SYMBOLS_PER_100_WORDS * F.col("n_words"),
    }


def host_verdicts(measures: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, shrunk failure rate per rule, and ``host_kept``.

    The prior of each rule has the mean of all documents; its weight follows from how much the hosts' rates differ beyond
    what chance explains (variance between and within hosts, each host by its size). Equal hosts share one rate;
    very unlike hosts keep their own. Hosts of one document say nothing about chance within hosts, and a host
    with a single document is never rejected: there is nothing but that document to judge.
    """
    rules = rule_failures()
    hosts = measures.groupBy("host").agg(
        F.count(F.lit(1)).alias("host_docs"),
        *[F.sum(failed.cast("bigint")).alias(f"{name}_failures") for name, failed in rules.items()])
    size = F.col("host_docs").cast("double")
    totals = hosts.agg(F.count(F.lit(1)).alias("_hosts"), F.sum(size).alias("_docs"), F.sum(size * size).alias("_squares"), *[
        column for name in rules for column in (
            F.sum(f"{name}_failures").alias(f"{name}_sum"),
            # The sum of squared failures by size gives both variances once the mean is known.
            F.sum(F.col(f"{name}_failures") * F.col(f"{name}_failures") / size).alias(f"{name}_squares"))])
    judged = hosts.crossJoin(F.broadcast(totals))  # a single row of totals
    hosts_, docs = F.col("_hosts"), F.col("_docs")
    shrunk = {}
    for name in rules:
        failures, squares = F.col(f"{name}_sum"), F.col(f"{name}_squares")
        mean = failures / docs
        between = F.try_divide(squares - mean * failures, hosts_ - 1)
        within = F.try_divide(failures - squares, docs - hosts_)
        typical = F.try_divide(docs - F.col("_squares") / docs, hosts_ - 1)
        alike = F.try_divide(between - within, between + (typical - 1) * within)  # correlation inside a host
        weight = F.coalesce(F.when(alike > 0, 1 / F.least(alike, F.lit(1.0)) - 1), F.lit(MAX_PRIOR_DOCS))
        weight = F.greatest(F.least(weight, F.lit(MAX_PRIOR_DOCS)), F.lit(MIN_PRIOR_DOCS))
        shrunk[name] = (F.col(f"{name}_failures") + mean * weight) / (size + weight)
    return judged.select(
        "host", "host_docs", *[c.alias(f"{name}_rate") for name, c in shrunk.items()],
        ((F.col("host_docs") == 1) | reduce(lambda a, b: a & b, [c <= max_rate for c in shrunk.values()])).alias("host_kept"))


def judge(df: DataFrame, keep: dict[str, Column], text: Column, host: Column,
          max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures and verdict per row of ``df``: the columns of ``keep``, ``host``, ``base_failed``, ``kept``.

    A document is kept unless it fails the length or repetition rule itself or
    its host is rejected. Texts are read once; the measures are stored, since
    the hosts' rates and the documents' verdicts both need them.
    """
    measures = stored(measure(df, {**keep, "host": host}, text), "quality-measures")
    verdicts = host_verdicts(measures, max_host_rate).select(F.col("host").alias("_host"), "host_kept")
    rules = rule_failures()
    return (
        measures.join(verdicts, F.col("host").eqNullSafe(F.col("_host")))
        .withColumn("base_failed", rules["short"] | rules["repetitive"])
        .withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
        .select(*keep, "host", *MEASURES, "base_failed", "kept")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns.

    A verdict depends on text and source alone, so both identify it; this also
    holds for rows with a null or repeated id.
    """
    def text_key(text: str) -> Column:
        return F.xxhash64(F.col(text), F.length(text))

    rejected = judge(docs, {"key": text_key("text")}, F.col("text"), F.col("source")).where(~F.col("kept")).select(
        F.col("key"), "host").distinct()
    # The whole row travels as one column, so that its names can't clash.
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(rejected, text_key("row.text").eqNullSafe(F.col("key")) & F.col("row.source").eqNullSafe(F.col("host")),
                     "left_anti").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document; its source is its host."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(docs, {"doc_id": F.col("doc_id")}, F.col("text"), F.col("source"))
