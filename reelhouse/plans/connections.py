"""How closely actors are connected through the titles that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.warehouse import warehouse_for
from reelhouse.session import scratch_path

ACTING = ("actor", "actress")


def collaboration_distance_of(fact_work: DataFrame) -> DataFrame:
    """Fewest shared titles that lead from the busiest actor to each other one; NULL if none do.

    The search widens by one shared title per round, until a round finds nobody new. A round looks only at
    the people found last and at titles not seen before, so each credit is followed once in each direction
    and no pairs of people are formed. Every round is written to the shared checkpoint folder.
    """
    spark = fact_work.sparkSession
    root = scratch_path(spark, "collaboration")
    fact_work.where(F.col("category").isin(*ACTING) & F.col("nconst").isNotNull()).select(
        "tconst", "nconst").distinct().write.parquet(f"{root}/credits")
    acted = spark.read.parquet(f"{root}/credits")

    def found(kind: str, column: str) -> DataFrame:
        return spark.read.schema(f"{column} string, distance int").parquet(f"{root}/{kind}")

    busiest = acted.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles")).orderBy(F.desc("titles"), "nconst").limit(1)
    busiest.select("nconst").write.parquet(f"{root}/people/distance=0")
    acted.select("tconst").limit(0).write.parquet(f"{root}/titles/distance=0")
    distance = 0
    while not spark.read.parquet(f"{root}/people/distance={distance}").isEmpty():
        latest = spark.read.parquet(f"{root}/people/distance={distance}")
        distance += 1
        titles = acted.join(latest, "nconst", "left_semi").select("tconst").distinct()
        titles.join(found("titles", "tconst"), "tconst", "left_anti").write.parquet(f"{root}/titles/distance={distance}")
        new = spark.read.parquet(f"{root}/titles/distance={distance}")
        people = acted.join(new, "tconst", "left_semi").select("nconst").distinct()
        people.join(found("people", "nconst"), "nconst", "left_anti").write.parquet(f"{root}/people/distance={distance}")
    return acted.select("nconst").distinct().join(found("people", "nconst"), "nconst", "left")


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    return collaboration_distance_of(warehouse_for(spark, folder, names=("fact_work",)).table("fact_work"))
