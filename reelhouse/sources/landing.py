"""Where the nine raw inputs land, and how each becomes a bronze DataFrame.

Two layouts are supported:

* a folder of dump files as published (``title.basics.tsv.gz``, ...,
  ``country_codes.tsv``), read as tab-separated text, every field a string. A large dump may
  come as a folder of that name with several files, each with the header line;
* a folder of Parquet tables named after the inputs (``title_basics.parquet``,
  ...), typed as stored. Bronze then casts every field to text, so both
  layouts give the same bronze rows.

Either way bronze carries normalised column names and the audit columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import normalize_columns
from reelhouse.sources import fs
from reelhouse.sources.tsv import AUDIT_COLUMNS, comes_in_parts, read_dump, with_audit

# Input name -> published dump file name.
DUMP_FILES = {
    "title_basics": "title.basics.tsv.gz",
    "title_ratings": "title.ratings.tsv.gz",
    "title_episode": "title.episode.tsv.gz",
    "title_principals": "title.principals.tsv.gz",
    "title_crew": "title.crew.tsv.gz",
    "title_akas": "title.akas.tsv.gz",
    "name_basics": "name.basics.tsv.gz",
    "country_codes": "country_codes.tsv",
    "language_codes": "language_codes.tsv",
}

INPUTS = tuple(DUMP_FILES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def dump_path(folder: str, name: str) -> str:
    """Path of input ``name`` in a landing folder; plain files may drop the ``.gz``."""
    return f"{folder.rstrip('/')}/{DUMP_FILES[name]}"


class Landing:
    """A landing folder holding the nine inputs as dump files or Parquet tables."""

    def __init__(self, spark: SparkSession, folder: str, layout: str | None = None,
                 quoting: bool = False, partitions: int | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.layout = layout or self._detect()
        self.quoting = quoting
        self.partitions = partitions

    def _detect(self) -> str:
        names = {e.name for e in fs.list_dir(self.spark, self.folder)}
        if any(f"{n}.parquet" in names for n in INPUTS):
            return "parquet"
        return "dumps"

    def _dump_file(self, name: str) -> str:
        gz = dump_path(self.folder, name)
        if fs.exists(self.spark, gz):
            return gz
        plain = gz[:-3] if gz.endswith(".gz") else gz + ".gz"
        if fs.exists(self.spark, plain):
            return plain
        raise FileNotFoundError(gz)

    def bronze(self, name: str, load_dt: dt.datetime) -> DataFrame:
        """Bronze rows of input ``name``: text fields, normalised names, audit columns."""
        if self.layout == "parquet":
            raw = read_table(self.spark, self.folder, name)
            data = raw.columns
            stamped = with_audit(raw, load_dt)
            texts = stamped.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in data],
                                   *AUDIT_COLUMNS)
            return normalize_columns(texts)
        path = self._dump_file(name)
        partitions = self.partitions
        if partitions is None and path.endswith(".gz") and not comes_in_parts(self.spark, path):
            # One task has to read a gzip file; everything after that is shared out.
            partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return read_dump(self.spark, path, load_dt, quoting=self.quoting, partitions=partitions)
