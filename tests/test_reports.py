"""Reports checked against brute force on small built rows, skewed on purpose."""

import itertools
from collections import Counter

from reelhouse.plans.reports import _pair_counts, _stored, frequent_collaborators_of, genre_pairs_of, top_people_by_titles_of


def fact_rows():
    rows = []
    # One person credited on every title, a few steady pairs, many one-off people.
    for t in range(1, 61):
        rows.append((t, "nm_hot"))
        rows.append((t, f"nm_once_{t}"))
        if t % 2 == 0:
            rows += [(t, "nm_a"), (t, "nm_b")]
        if t % 3 == 0:
            rows += [(t, "nm_c"), (t, "nm_c")]
        if t % 7 == 0:
            rows.append((t, "nm_d"))
    rows.append((61, None))
    return rows


def brute_pairs(rows):
    by_title = {}
    for t, n in rows:
        if n is not None:
            by_title.setdefault(t, set()).add(n)
    c = Counter()
    for people in by_title.values():
        for a, b in itertools.combinations(sorted(people), 2):
            c[(a, b)] += 1
    return sorted(((a, b, s) for (a, b), s in c.items()), key=lambda x: (-x[2], x[0], x[1]))


def test_frequent_collaborators_matches_brute_force(spark):
    rows = fact_rows()
    fw = spark.createDataFrame(rows, "title_id long, nconst string")
    for k in (3, 10, 40):
        got = [(r.rank, r.nconst_a, r.nconst_b, r.shared_titles)
               for r in frequent_collaborators_of(fw, k=k).orderBy("rank").collect()]
        want = [(i + 1, a, b, s) for i, (a, b, s) in enumerate(brute_pairs(rows)[:k])]
        assert got == want


def test_frequent_collaborators_with_repeated_credits_and_missing_ids(spark):
    # One person has most credits, all on one title; others share more titles with fewer credits.
    rows = [(1, "nm_many")] * 50 + [(1, "nm_a"), (None, "nm_a"), (None, "nm_b"), (2, None), (2, None)]
    rows += [(t, n) for t in range(2, 6) for n in ("nm_a", "nm_b")] + [(5, "nm_a"), (5, "nm_c")]
    fw = spark.createDataFrame(rows, "title_id long, nconst string")
    known = [(t, n) for t, n in rows if t is not None]
    for k in (1, 2, 20):
        got = [tuple(r)[1:] for r in frequent_collaborators_of(fw, k=k).orderBy("rank").collect()]
        assert got == brute_pairs(known)[:k]
    assert frequent_collaborators_of(fw.limit(0)).collect() == []


def test_short_list_of_people_is_sent_to_the_credits(spark):
    credits = spark.range(1000).selectExpr("id as title_id", "concat('nm', id % 7) as nconst")
    people = _stored(credits.select("nconst").distinct(), "people")
    plan = _pair_counts(credits, people)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [nconst" in plan


def test_genre_pairs_matches_brute_force(spark):
    rows = [("t1", "Drama"), ("t1", "Action"), ("t2", "Drama"), ("t2", "Action"), ("t2", "War"),
            ("t3", "Drama"), ("t4", "Action"), ("t4", "War")]
    got = sorted(tuple(r) for r in genre_pairs_of(spark.createDataFrame(rows, "tconst string, genre string"))
                 .collect())
    by = {}
    for t, g in rows:
        by.setdefault(t, set()).add(g)
    c = Counter(p for gs in by.values() for p in itertools.combinations(sorted(gs), 2))
    assert got == sorted((a, b, n) for (a, b), n in c.items())


def test_top_people_ties_break_by_key(spark):
    fw = spark.createDataFrame([(1, 1), (2, 1), (1, 2), (2, 2), (3, 3)], "title_id long, person_id long")
    people = spark.createDataFrame([(1, "nm2", "B"), (2, "nm1", "A"), (3, "nm3", "C")],
                                   "person_id long, nconst string, primaryname string")
    got = [tuple(r) for r in top_people_by_titles_of(fw, people, k=2).orderBy("rank").collect()]
    assert got == [(1, "nm1", "A", 2), (2, "nm2", "B", 2)]
