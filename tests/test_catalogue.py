"""Nested title records and the catalogue cube against reference SQL, odd rows included."""

import duckdb
import pytest
from pyspark.sql import Row

from reelhouse.plans import catalogue, reports
from reelhouse.sources.landing import INPUTS, read_table


def _plain(value):
    """Records and dictionaries as tuples, so that both engines' rows compare."""
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (Row, tuple, list)):
        return tuple(_plain(v) for v in value)
    return round(value, 9) if isinstance(value, float) else value


@pytest.mark.parametrize("query, sql", [(catalogue.title_documents, catalogue.TITLE_DOCUMENTS_SQL),
                                        (catalogue.catalogue_cube, catalogue.CATALOGUE_CUBE_SQL)])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_reference_sql_agrees(spark, request, folder, query, sql):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    found, expected = query(spark, folder), con.sql(sql)
    assert found.columns == expected.columns
    assert sorted(map(repr, map(_plain, found.collect()))) == sorted(map(repr, map(_plain, expected.fetchall())))


def test_reports_need_only_the_inputs_of_their_tables(spark, sf_small, scratch):
    inputs = {"credits": ("title_basics", "title_ratings", "title_episode", "title_principals", "title_crew", "name_basics"),
              "releases": ("title_basics", "title_ratings", "title_episode", "title_akas")}
    for folder, names in inputs.items():
        for name in names:
            read_table(spark, sf_small, name).write.parquet(f"{scratch}/{folder}/{name}.parquet")
    assert reports.credits_per_person(spark, f"{scratch}/credits").count() > 0
    assert reports.frequent_collaborators(spark, f"{scratch}/credits").count() > 0
    assert catalogue.catalogue_cube(spark, f"{scratch}/releases").count() > 0
