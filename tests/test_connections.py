"""Distances between actors on small built credits."""

from reelhouse.plans.connections import collaboration_distance_of


def test_distances_of_a_chain_an_island_and_other_trades(spark):
    credits = spark.createDataFrame([
        ("t1", "hub", "actor"), ("t2", "hub", "actress"), ("t3", "hub", "actor"), ("t3", "hub", "actor"),
        ("t1", "near", "actor"), ("t4", "near", "actor"), ("t4", "far", "actress"), ("t5", "far", "actor"),
        ("t5", "farther", "actor"), ("t2", "farther", "director"), ("t6", "alone", "actor"), ("t1", "crew", "editor"),
        ("t1", None, "actor"),
    ], "tconst string, nconst string, category string")
    assert {tuple(r) for r in collaboration_distance_of(credits).collect()} == {
        ("hub", 0), ("near", 1), ("far", 2), ("farther", 3), ("alone", None)}


def test_ties_start_from_the_smallest_id_and_no_credits_give_no_rows(spark):
    credits = spark.createDataFrame([("t1", "b", "actor"), ("t2", "a", "actor")],
                                    "tconst string, nconst string, category string")
    assert {tuple(r) for r in collaboration_distance_of(credits).collect()} == {("a", 0), ("b", None)}
    assert collaboration_distance_of(credits.limit(0)).collect() == []
