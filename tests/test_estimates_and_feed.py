"""Approximate reports against exact answers, the feed report against a brute force, code pages end to end."""

import datetime as dt
import math
import os

import pandas as pd

from reelhouse.plans import codes, profiling, reports
from reelhouse.sources.landing import read_table


def within(estimate, exact):
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_distinct_counts(spark, odd_dir):
    exact = {(r.table_name, r.column_name): r.distinct_values for r in profiling.column_summary(spark, odd_dir).collect()}
    for r in profiling.approx_column_summary(spark, odd_dir).collect():
        assert within(r.approx_distinct, exact[(r.table_name, r.column_name)]), r


def _rank_ok(values, p, v):
    xs = sorted(values)
    n = len(xs)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, x in enumerate(xs) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_quantiles_rank_error(spark, odd_dir):
    tables = {name: read_table(spark, odd_dir, name).toPandas() for name in ("title_basics", "title_akas")}
    for r in profiling.approx_numeric_quantiles(spark, odd_dir).collect():
        if r.table_name in tables:
            values = tables[r.table_name][r.column_name].dropna().astype(float).tolist()
            assert _rank_ok(values, r.p, r.value), r


# Made-up snapshots of a country-code page, the newer one with an extra code.
OLD = "<table><tr><td><ul><li>na Namibia</li><li>xx</li></ul></td></tr></table>"
NEW = "<table><tr><td><ul><li>na Namibia</li><li>xx</li><li>QQ Zed (the)</li></ul></td></tr></table>"


def test_region_dimension_from_newest_page(spark, scratch):
    pages = spark.createDataFrame(
        [(1, "u", dt.datetime(2026, 3, 1), OLD), (2, "u", dt.datetime(2026, 4, 1), NEW),
         (3, "u", dt.datetime(2026, 5, 1), "<p>no table</p>")],
        "page_id long, url string, fetched_at timestamp, html string")
    dim = codes.region_dimension_from_pages(spark, pages, dt.datetime(2026, 5, 2), os.path.join(scratch, "list"))
    got = sorted(tuple(r) for r in dim.select("region_code", "country").collect())
    assert got == [("na", "Namibia"), ("qq", "Zed (the)"), ("unk", "N/A"), ("xx", "Unknown")]
