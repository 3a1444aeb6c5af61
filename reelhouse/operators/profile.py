"""Table profiling as Spark aggregates: per-column summaries, distributions, correlations, row patterns.

Every function takes one DataFrame and the table's name and returns a long
result (one row per column, pair, bin or pattern), so results of many
tables union into one report. Per-column statistics are computed in a
single aggregation pass over the table; distinct counts work on an
unpivoted (column, value) form, which Spark aggregates first by
(column, value) with map-side combining, so a dominant value costs one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, StringType

from reelhouse.functions.columns import ANY_SPACE
from reelhouse.session import scratch_path

_NUMERIC = (IntegerType, LongType, ShortType, DoubleType, FloatType)

# Text made only of white space.
BLANK_PATTERN = rf"^{ANY_SPACE}+\z"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def long_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Unpivot to (column_name, value as text); NULLs kept."""
    columns = columns if columns is not None else df.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.explode(pairs).alias("kv")).select("kv.column_name", "kv.value")


def missing_values(df: DataFrame, table_name: str, **more: Callable[[Column], Column]) -> DataFrame:
    """(table_name, column_name, data_type, rows, nulls) per column, from one aggregate over the table.

    Each of ``more`` names a further bigint column and gives the aggregate that fills it.
    """
    counted = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.count_if(_q(f.name).isNull()).alias("nulls"),
                 *[of(_q(f.name)).alias(name) for name, of in more.items()]).alias(f"c{i}")
        for i, f in enumerate(df.schema.fields)])
    each = counted.select("rows", F.explode(F.array(*[f"c{i}" for i in range(len(df.columns))])).alias("c"))
    return each.select(F.lit(table_name).alias("table_name"), "c.column_name", "c.data_type", "rows", "c.nulls",
                       *[f"c.{name}" for name in more])


def column_summary(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, rows, nulls, distinct_values) per column."""
    distinct = long_values(df).groupBy("column_name").agg(F.count_distinct("value").alias("distinct_values"))
    # One row per column of the table: a bounded side.
    return (missing_values(df, table_name).join(F.broadcast(distinct), "column_name", "left")
            .select("table_name", "column_name", "data_type", "rows", "nulls",
                    F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def approx_column_summary(df: DataFrame, table_name: str, log_buckets: int = 14) -> DataFrame:
    """(table_name, column_name, rows, nulls, approx_distinct) from a single scan.

    Distinct values are estimated by one sketch per column with 2 to the power of ``log_buckets`` buckets, which gives a
    relative standard deviation of about 0.8 per cent. Sketches are single binary values, so a table with many
    columns still needs few aggregation buffers.
    """
    def estimate(c: Column) -> Column:
        # Hashed first: the sketch itself would skip empty text.
        sketch = F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), log_buckets)
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return missing_values(df, table_name, approx_distinct=estimate).drop("data_type")


def exact_quantiles(df: DataFrame, columns: list[str], probabilities: list[float]) -> DataFrame:
    """(column_name, quantiles): exact quantiles of each column by rank, linear between neighbouring values.

    Equal values are counted first and the counts dealt out by ranges of values. The range that holds a rank
    follows from the total of each range, the value from running totals inside it, so no task holds all values
    of a column.
    """
    spark = df.sparkSession
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("value")) for c in columns])
    counted = df.select(F.explode(pairs).alias("v")).select("v.*").where("value is not null").groupBy(
        "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written, since the limits of the ranges are sampled and may differ when computed again.
    path = scratch_path(spark, "counted_values")
    counted.repartitionByRange(parts, "column_name", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    by_part = Window.partitionBy("column_name").orderBy("part")
    # One row per column and range.
    totals = ranges.groupBy("column_name", "part").agg(F.sum("n").alias("_in_part")).select(
        "column_name", "part", (F.sum("_in_part").over(by_part) - F.col("_in_part")).alias("ahead"),
        F.sum("_in_part").over(Window.partitionBy("column_name")).alias("all"))
    inside = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranges.join(F.broadcast(totals), ["column_name", "part"]).withColumn(
        "upto", F.col("ahead") + F.sum("n").over(inside))

    def at(position: Column) -> Column:
        return F.max(F.when((position < F.col("upto")) & (position >= F.col("upto") - F.col("n")), F.col("value")))

    ranks = [F.lit(p) * (F.col("all") - 1) for p in probabilities]
    found = placed.groupBy("column_name").agg(F.max("all").alias("all"), *[
        c for k, rank in enumerate(ranks) for c in (at(F.floor(rank)).alias(f"low{k}"), at(F.ceil(rank)).alias(f"high{k}"))])
    return found.select("column_name", F.array(*[
        F.when(F.col(f"low{k}") == F.col(f"high{k}"), F.col(f"low{k}")).otherwise(
            F.col(f"low{k}") + (F.col(f"high{k}") - F.col(f"low{k}")) * (rank - F.floor(rank)))
        for k, rank in enumerate(ranks)]).alias("quantiles"))


def numeric_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Range, mean, sample deviation, exact quartiles, population skewness and kurtosis, zeros, negatives."""
    cols = numeric_columns(df)
    if not cols:
        return _empty_numeric(df)
    aggs = []
    for i, c in enumerate(cols):
        x = _q(c).cast("double")
        shape_defined = F.var_pop(x) != 0
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).cast("bigint").alias("n"), F.min(x).alias("min"), F.max(x).alias("max"),
            F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
            F.when(shape_defined, F.skewness(x)).alias("skewness"), F.when(shape_defined, F.kurtosis(x)).alias("kurtosis"),
            F.count_if(x == 0).cast("bigint").alias("zeros"), F.count_if(x < 0).cast("bigint").alias("negatives")).alias(f"c{i}"))
    each = df.agg(*aggs).select(F.explode(F.array(*[f"c{i}" for i in range(len(cols))])).alias("c")).select("c.*")
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    # One row per column of the table on both sides.
    return each.join(F.broadcast(quartiles), "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "n", "min", "max", "mean", "stddev",
        *[F.col("quantiles")[k].alias(name) for k, name in enumerate(("q1", "median", "q3"))],
        "skewness", "kurtosis", "zeros", "negatives")


def skewness(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, skewness) of every numeric column; NULL for a constant one."""
    cols = numeric_columns(df)
    if not cols:
        return _empty_numeric(df).select("table_name", "column_name", "skewness")
    wide = df.agg(*[F.struct(F.lit(c).alias("column_name"), F.when(
        F.var_pop(_q(c).cast("double")) != 0, F.skewness(_q(c).cast("double"))).alias("skewness")).alias(f"c{i}")
        for i, c in enumerate(cols)])
    return wide.select(F.lit(table_name).alias("table_name"),
                       F.explode(F.array(*[f"c{i}" for i in range(len(cols))])).alias("c")).select("table_name", "c.*")


def _empty_numeric(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [], "table_name string, column_name string, n bigint, min double, max double, mean double, "
            "stddev double, q1 double, median double, q3 double, skewness double, kurtosis double, "
            "zeros bigint, negatives bigint")


def approx_quantiles(df: DataFrame, table_name: str, probabilities=(0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """(table_name, column_name, p, value) from one mergeable sketch per numeric column."""
    cols = numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, p double, value double")
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = df.agg(*[F.percentile_approx(_q(c).cast("double"), ps, accuracy).alias(f"q{i}")
                    for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                              F.col(f"q{i}")[j].alias("value"))
                     for i, c in enumerate(cols) for j, p in enumerate(probabilities)])
    return wide.select(F.lit(table_name).alias("table_name"), F.explode(rows).alias("s")).select(
        "table_name", "s.*")


def text_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Lengths (code points) and empty and blank counts of each text column."""
    cols = text_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        n = F.char_length(_q(c))
        aggs += [F.count(_q(c)).alias(f"nn{i}"), F.min(n).alias(f"lo{i}"), F.max(n).alias(f"hi{i}"),
                 F.avg(n).alias(f"avg{i}"), F.count_if(n == 0).alias(f"e{i}"),
                 F.count_if((n > 0) & _q(c).rlike(BLANK_PATTERN)).alias(f"b{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"nn{i}").cast("bigint").alias("non_null"),
        F.col(f"lo{i}").cast("int").alias("min_length"), F.col(f"hi{i}").cast("int").alias("max_length"),
        F.col(f"avg{i}").alias("mean_length"), F.col(f"e{i}").cast("bigint").alias("empty"),
        F.col(f"b{i}").cast("bigint").alias("blank"),
    ) for i, c in enumerate(cols)])
    return wide.select(F.lit(table_name).alias("table_name"), F.explode(rows).alias("s")).select(
        "table_name", "s.*")


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, buckets: int | None = None,
                    spread_by: str | None = None) -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order``, without one task per group.

    Rows are first ranked within (group, hash bucket of ``spread_by``); only
    the ``k`` best of each bucket survive, so the final per-group ranking sees
    at most ``k * buckets`` rows however large the group is. By default there
    are as many buckets as shuffle partitions (at least 64), so the first
    ranking spreads over the cluster as it grows.
    """
    if buckets is None:
        buckets = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = F.pmod(F.xxhash64(F.col(spread_by or group)), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    candidates = (df.withColumn("_bucket", spread)
                  .withColumn("_r", F.row_number().over(local))
                  .filter(F.col("_r") <= k).drop("_bucket", "_r"))
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).filter(F.col("rank") <= k)


def frequent_values(df: DataFrame, table_name: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each text column (ties by value).

    Counting is one aggregation by (column, value); ranking then keeps a
    per-bucket top ``k`` before the per-column top ``k``.
    """
    counts = (long_values(df, text_columns(df)).filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt")))
    top = top_k_per_group(counts, "column_name", [F.desc("cnt"), F.asc("value")], k, spread_by="value")
    return top.select(F.lit(table_name).alias("table_name"), "column_name", "rank", "value", "cnt")


def bin_of(x: Column, lo: Column, hi: Column, bins: int = 10) -> Column:
    """Equal-width bin 1..bins of ``x`` in [lo, hi]; the maximum lands in the last bin."""
    width = (hi - lo) / bins
    raw = F.floor((x - lo) / width).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def histogram(df: DataFrame, table_name: str, bins: int = 10) -> DataFrame:
    """(table_name, column_name, bin, lower, upper, cnt) for every numeric column, empty bins included."""
    cols = numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, bin int, lower double, upper double, cnt bigint")
    ranges = df.agg(*[x for i, c in enumerate(cols) for x in
                      (F.min(_q(c).cast("double")).alias(f"lo{i}"), F.max(_q(c).cast("double")).alias(f"hi{i}"))])
    ranges_long = ranges.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"))
        for i, c in enumerate(cols)])).alias("r")).select("r.*").filter(F.col("lo").isNotNull())
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("x")) for c in cols])).alias("v")
    ).select("v.*").filter(F.col("x").isNotNull())
    # One row per numeric column: a bounded table, broadcast to the value scan.
    binned = values.join(F.broadcast(ranges_long), "column_name").select(
        "column_name", bin_of(F.col("x"), F.col("lo"), F.col("hi"), bins).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("cnt"))
    skeleton = ranges_long.select("column_name", "lo", "hi",
                                  F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return (skeleton.join(counts, ["column_name", "bin"], "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")))


def heatmap(df: DataFrame, x: str, y: str, bins: int = 10, x_name: str = "x_bin",
            y_name: str = "y_bin") -> DataFrame:
    """Rows of ``df`` (both values present) counted on a bins-by-bins equal-width grid."""
    both = df.select(_q(x).cast("double").alias("x"), _q(y).cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    # The grid's edges are four scalars, read once.
    r = both.agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"),
                 F.min("y").alias("ylo"), F.max("y").alias("yhi")).first()
    spark = df.sparkSession
    if r["xlo"] is None:
        cells = spark.createDataFrame([], f"{x_name} int, {y_name} int, cnt bigint")
    else:
        cells = (both.select(bin_of(F.col("x"), F.lit(r["xlo"]), F.lit(r["xhi"]), bins).alias(x_name),
                             bin_of(F.col("y"), F.lit(r["ylo"]), F.lit(r["yhi"]), bins).alias(y_name))
                 .groupBy(x_name, y_name).agg(F.count(F.lit(1)).alias("cnt")))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias(x_name))
            .select(x_name, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias(y_name)))
    return (grid.join(cells, [x_name, y_name], "left")
            .select(x_name, y_name, F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")))


def correlations(df: DataFrame, table_name: str) -> DataFrame:
    """Pearson correlation of each pair of numeric columns over rows where both are present.

    NULL when fewer than two such rows or when a column is constant there.
    All pairs are computed in one aggregation pass.
    """
    cols = numeric_columns(df)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_a string, column_b string, n bigint, corr double")
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = _q(a).isNotNull() & _q(b).isNotNull()
        xa = F.when(both, _q(a).cast("double"))
        xb = F.when(both, _q(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"), F.covar_samp(xa, xb).alias(f"c{i}"),
                 F.stddev_samp(xa).alias(f"sa{i}"), F.stddev_samp(xb).alias(f"sb{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"n{i}").cast("bigint").alias("n"),
        F.when(F.col(f"n{i}") >= 2,
               F.try_divide(F.col(f"c{i}"), F.col(f"sa{i}") * F.col(f"sb{i}"))).alias("corr"),
    ) for i, (a, b) in enumerate(pairs)])
    return wide.select(F.lit(table_name).alias("table_name"), F.explode(rows).alias("s")).select(
        "table_name", "s.*")


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (NULL equals NULL) and their difference, in one grouping pass.

    Identical rows are combined map-side, so even a row repeated a billion
    times costs one partial count per task.
    """
    groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.col("distinct_rows").cast("bigint"),
                    (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint")
                    .alias("duplicate_rows")))


def null_patterns(df: DataFrame, table_name: str) -> DataFrame:
    """Rows per set of NULL columns, named in column order and joined by commas."""
    pattern = F.concat_ws(",", *[F.when(_q(c).isNull(), F.lit(c)) for c in df.columns])
    return (df.groupBy(pattern.alias("null_columns")).agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.lit(table_name).alias("table_name"), "null_columns", "cnt"))


def alerts(summary: DataFrame, skew: DataFrame, corr: DataFrame,
           skew_limit: float = 20.0, corr_limit: float = 0.9) -> DataFrame:
    """(table_name, column_name, alert) from the column summary, skewness and correlations."""
    s = summary
    by_column = s.select("table_name", "column_name", F.explode(F.array(
        F.when((s.rows > 0) & (s.nulls == s.rows), F.lit("empty")),
        F.when(s.distinct_values == 1, F.lit("constant")),
        F.when((s.rows > 0) & (s.nulls == 0) & (s.distinct_values == s.rows), F.lit("unique")),
        F.when(s.nulls * 2 > s.rows, F.lit("missing")),
    )).alias("alert"))
    skewed = skew.filter(F.abs(F.col("skewness")) > skew_limit).select(
        "table_name", "column_name", F.lit("skewed").alias("alert"))
    strong = corr.filter(F.abs(F.col("corr")) > corr_limit)
    correlated = (strong.select("table_name", F.col("column_a").alias("column_name"))
                  .unionByName(strong.select("table_name", F.col("column_b").alias("column_name")))
                  .withColumn("alert", F.lit("correlated")))
    return (by_column.filter(F.col("alert").isNotNull())
            .unionByName(skewed).unionByName(correlated).distinct())
