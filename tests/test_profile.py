"""Profile operators against straightforward pandas computations on small rows with NULLs."""

import math

import pandas as pd
import pytest

from reelhouse.operators import profile

ROWS = [("a", 1, 1.5), ("b", None, 2.5), ("a", 3, None), (None, 3, 4.0), ("", 5, -1.0), ("  ", 5, 0.0),
        ("a", 1, 1.5)]
DDL = "s string, i int, d double"


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, DDL)


def pdf():
    return pd.DataFrame(ROWS, columns=["s", "i", "d"])


def test_column_summary(df):
    got = {r.column_name: (r.data_type, r.rows, r.nulls, r.distinct_values)
           for r in profile.column_summary(df, "t").collect()}
    p = pdf()
    for c, t in (("s", "string"), ("i", "int"), ("d", "double")):
        assert got[c] == (t, len(p), int(p[c].isna().sum()), int(p[c].dropna().nunique()))


def test_numeric_summary(df):
    got = {r.column_name: r for r in profile.numeric_summary(df, "t").collect()}
    for c in ("i", "d"):
        x = pdf()[c].dropna().astype(float)
        m2 = ((x - x.mean()) ** 2).mean()
        r = got[c]
        assert r.n == len(x) and r.min == x.min() and r.max == x.max()
        assert math.isclose(r.mean, x.mean()) and math.isclose(r.stddev, x.std(ddof=1))
        assert math.isclose(r.median, x.quantile(0.5)) and math.isclose(r.q1, x.quantile(0.25))
        assert math.isclose(r.skewness, ((x - x.mean()) ** 3).mean() / m2 ** 1.5)
        assert math.isclose(r.kurtosis, ((x - x.mean()) ** 4).mean() / m2 ** 2 - 3)
        assert r.zeros == int((x == 0).sum()) and r.negatives == int((x < 0).sum())


def test_text_summary_and_frequent_values(df):
    r = profile.text_summary(df, "t").collect()[0]
    assert (r.non_null, r.min_length, r.max_length, r.empty, r.blank) == (6, 0, 2, 1, 1)
    top = [(x.rank, x.value, x.cnt) for x in profile.frequent_values(df, "t", k=2).orderBy("rank").collect()]
    assert top == [(1, "a", 3), (2, "", 1)]


def test_histogram_edges(df, spark):
    h = {(r.column_name, r.bin): r.cnt for r in profile.histogram(df, "t").collect()}
    assert sum(v for (c, _), v in h.items() if c == "i") == 6
    assert h[("i", 1)] == 2 and h[("i", 10)] == 2
    const = spark.createDataFrame([(7,), (7,), (None,)], "x int")
    hc = {r.bin: r.cnt for r in profile.histogram(const, "c").collect()}
    assert hc[1] == 2 and sum(hc.values()) == 2 and len(hc) == 10


def test_correlations_duplicates_and_patterns(df, spark):
    c = profile.correlations(df, "t").collect()[0]
    p = pdf().dropna(subset=["i", "d"])
    assert c.n == len(p) and math.isclose(c.corr, p["i"].corr(p["d"]))
    flat = spark.createDataFrame([(1, 2.0), (1, 3.0)], "a int, b double")
    assert profile.correlations(flat, "f").collect()[0].corr is None
    d = profile.duplicate_rows(df, "t").collect()[0]
    assert (d.rows, d.distinct_rows, d.duplicate_rows) == (7, 6, 1)
    pats = {r.null_columns: r.cnt for r in profile.null_patterns(df, "t").collect()}
    assert pats == {"": 4, "i": 1, "d": 1, "s": 1}


def test_skewness_and_estimates_agree_with_the_exact_summaries(df):
    exact = {r["column_name"]: r["skewness"] for r in profile.numeric_summary(df, "t").collect()}
    assert {r["column_name"]: r["skewness"] for r in profile.skewness(df, "t").collect()} == exact
    counted = {r["column_name"]: (r["rows"], r["nulls"], r["distinct_values"]) for r in profile.column_summary(df, "t").collect()}
    assert {r["column_name"]: (r["rows"], r["nulls"], r["approx_distinct"])
            for r in profile.approx_column_summary(df, "t").collect()} == counted


def test_quartiles_of_distinct_values_come_from_many_ranges(spark):
    values = [(float(v * 7919 % 10007) - 5000, v % 3) for v in range(1001)]
    df = spark.createDataFrame([*values, (None, None)], "x double, y int")
    found = {r.column_name: r.quantiles for r in profile.exact_quantiles(df, ["x", "y"], [0.0, 0.25, 0.333, 1.0]).collect()}
    for k, name in enumerate("xy"):
        own = sorted(v[k] for v in values)
        for p, got in zip([0.0, 0.25, 0.333, 1.0], found[name]):
            low = int(p * 1000)
            expected = own[low] + (own[min(low + 1, 1000)] - own[low]) * (p * 1000 - low)
            assert abs(got - expected) < 1e-6
