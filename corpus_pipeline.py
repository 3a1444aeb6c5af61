"""The corpus pipeline: from raw documents to packed training sequences.

Low-quality documents go first, then all but one of each class of near duplicates, then documents that
contain benchmark items; what is left is packed. Each stage is written and read back before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.decontaminate import drop_contaminated
from reelhouse.llm.near_duplicates import keep_one_per_class
from reelhouse.llm.packing import pack
from reelhouse.llm.quality import keep_good
from reelhouse.llm.scratch import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that do."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_per_class(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark table in ``folder``."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the token ids of each piece of a document."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
