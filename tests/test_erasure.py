"""People are erased from all tables and stay away; the people and titles are made up for the tests."""

from pathlib import Path

from reelhouse.operators.erase import count_traces, without_people


def test_lists_keep_everybody_else(spark):
    requests = spark.createDataFrame([("n1",), ("n3",)], "nconst string")
    crew = spark.createDataFrame(
        [("a", "n2,n1,,n2", "n3"), ("b", "n1,n1", None), ("c", "n11", ""), ("d", None, None), ("a", "n2", "N1,n3,n4"),
         (None, "n2,n1,,n2", "n3")], "tconst string, directors string, writers string")
    assert count_traces(crew, requests) == 4
    left = without_people(crew, requests)
    assert left.columns == crew.columns and count_traces(left, requests) == 0
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(
        [("a", "n2,,n2", None), ("b", None, None), ("c", "n11", ""), ("d", None, None), ("a", "n2", "N1,n4"), (None, "n2,,n2", None)],
        key=repr)


def test_rows_without_a_key_stay(spark):
    people = spark.createDataFrame([("x", "n1"), ("y", None), ("z", "n2"), ("z", "n2")], "name string, nconst string")
    requests = spark.createDataFrame([("n1",), ("n9",)], "nconst string")
    assert sorted(r.name for r in without_people(people, requests).collect()) == ["y", "z", "z"]
    assert without_people(people, requests.where("false")).count() == 4
