"""Text that only looks like a number, a list of names or a table row."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.columns import strict_int
from reelhouse.functions.html import first_table_cells
from reelhouse.operators.profile import BLANK_PATTERN
from reelhouse.plans import codes
from reelhouse.plans.gold import FACT_WORK, work_staging
from reelhouse.plans.silver import role_names
from reelhouse.sources.snapshots import SnapshotStore
from reelhouse.sources.tsv import read_list


def _one(spark, value, expression):
    return spark.createDataFrame([(value,)], "x string").select(expression(F.col("x"))).first()[0]


@pytest.mark.parametrize(("text", "number"), [("1999", 1999), ("-4", -4), ("1999\n", None), (" 1", None), ("19??", None)])
def test_only_plain_whole_numbers_are_read(spark, text, number):
    assert _one(spark, text, strict_int) == number


@pytest.mark.parametrize(("text", "names"), [
    ('["A"]', ["A"]), ('["A", "B \\"x\\""]', ["A", 'B "x"']), ("[]", []), ("['A']", None), ("[1,2]", None),
    ('["A"] junk', None), ('["A",]', None), ("[A", None), (None, None)])
def test_only_arrays_of_strings_are_role_names(spark, text, names):
    assert _one(spark, text, role_names) == names


def test_every_kind_of_white_space_is_blank(spark):
    assert _one(spark, "\x85  \n", lambda c: c.rlike(BLANK_PATTERN))
    assert not _one(spark, " x\n", lambda c: c.rlike(BLANK_PATTERN))


def test_a_spanned_row_without_cells_keeps_the_grid():
    html = ("<table><tr><th>a</th><th>b</th></tr><tr><td rowspan=2>1</td><td>2</td></tr><tr></tr>"
            "<tr><td>3</td><td>4</td></tr></table>")
    assert first_table_cells(html) == [(1, "a", "1"), (1, "b", "2"), (2, "a", "1"), (3, "a", "3"), (3, "b", "4")]


def test_landed_lists_keep_tabs_and_line_breaks(spark, scratch):
    rows = spark.createDataFrame([(1, 1, "fr", 'Fra\tnce\n(the) "x"'), (1, 2, "de", None)], "page_id int, pos int, code string, country string")
    path = os.path.join(scratch, "codes")
    codes.land_country_codes(rows, path)
    back = read_list(spark, path, dt.datetime(2026, 1, 1)).select("code", "country").collect()
    assert sorted(map(tuple, back)) == [("de", None), ("fr", 'Fra\tnce\n(the) "x"')]


def test_each_page_is_landed_with_its_own_columns(spark, scratch):
    cells = spark.createDataFrame([(1, 1, "Name", "x"), (1, 1, "Set 1", "y"), (2, 1, "Title", "z")],
                                  "page_id bigint, row int, column_name string, value string")
    path = os.path.join(scratch, "lists")
    codes.land_language_codes(cells, path)
    assert read_list(spark, f"{path}/page_id=2", dt.datetime(2026, 1, 1)).columns[0] == "title"
    assert read_list(spark, f"{path}/page_id=1", dt.datetime(2026, 1, 1)).columns[:2] == ["name", "set_1"]


def test_dropping_a_table_deletes_its_versions(spark, scratch):
    store = SnapshotStore(spark, scratch)
    written = store.write("codes", spark.range(3))
    assert store.drop("codes") and store.read("codes") is None
    assert not os.path.exists(written)


def test_credits_are_dealt_out_by_all_keys(spark):
    audit = "load_dt timestamp, source_file_path string, source_file_version timestamp"
    credit = spark.createDataFrame([], "tconst string, nconst string, category string, job string, characters string, " + audit)
    titles = spark.createDataFrame([], "tconst string, title_id bigint")
    people = spark.createDataFrame([], "nconst string, person_id bigint")
    plan = work_staging(credit, titles, people)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("RepartitionByExpression [" + FACT_WORK.keys[0])
