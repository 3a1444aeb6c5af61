import pytest
from pyspark.sql import functions as F

from reelhouse.functions.columns import conform, normalize_columns, normalize_name, strict_int


@pytest.mark.parametrize("raw, clean", [
    ("titleType", "titletype"),
    ("Endonym(s)", "endonyms"),
    ("Set 2_T", "set_2_t"),
    ("Other names [note 1]", "other_names_[note_1]"),
    ("ISO language  name(s)", "iso_language_names"),
    ("a,b;c{d}e=f", "abcdef"),
])
def test_normalize_name(raw, clean):
    assert normalize_name(raw) == clean


def test_normalize_columns_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["Set 1", "set_1"])
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_strict_int_reads_only_plain_whole_numbers(spark):
    values = ["0", "1", "1999", "-5", " 1", "1 ", "19??", "c. 1890", "Drama", "", None, "99999999999", "2.0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_int("v")).collect()]
    assert got == [0, 1, 1999, -5, None, None, None, None, None, None, None, None, None]


def test_strict_int_accepts_numbers(spark):
    df = spark.createDataFrame([(7,), (None,)], "v int")
    assert [r[0] for r in df.select(strict_int(F.col("v"))).collect()] == [7, None]


def test_conform_orders_casts_and_fills(spark):
    df = spark.createDataFrame([("1", "x", "extra")], "b string, a string, z string")
    out = conform(df, "a string, b int, c double")
    assert out.columns == ["a", "b", "c"]
    assert out.collect()[0].asDict() == {"a": "x", "b": 1, "c": None}
