"""Facts on their way into the warehouse: titles found while sorting, and versions that need no room of their own."""

import datetime as dt

from pyspark.sql import functions as F

from reelhouse.plans import gold

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
AUDIT = "load_dt timestamp, source_file_path string, source_file_version timestamp"


def _credits(spark):
    rows = [(f"tt{t}", f"nm{p}", "actor", None, "Self", DAY, "file", DAY) for t in range(40) for p in (3, 1, 1, 9)]
    return spark.createDataFrame(rows, "tconst string, nconst string, category string, job string, characters string, " + AUDIT)


def test_first_loads_find_titles_while_sorting(spark):
    # Title tt7 and person nm9 are unknown.
    titles = spark.createDataFrame([(f"tt{t}", t + 100) for t in range(45) if t != 7], "tconst string, title_id bigint")
    people = spark.createDataFrame([("nm1", 1), ("nm3", 3)], "nconst string, person_id bigint")
    ranged = gold.work_staging(_credits(spark), titles, people, in_ranges=True)
    joined = gold.work_staging(_credits(spark), titles, people)
    assert ranged.count() == 39 * 3
    assert ranged.exceptAll(joined).isEmpty() and joined.exceptAll(ranged).isEmpty()
    plan = ranged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # on people only
    order = [r[0] for r in ranged.select("tconst").withColumn("p", F.spark_partition_id()).collect()]
    assert order == sorted(order)
