"""Intermediate tables shared by the jobs of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The table outlives lost executors, is computed a single time however often
    it is read, and has a known size, so Spark can choose join sides by it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
