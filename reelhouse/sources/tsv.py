"""Delimited dump files: read with lineage columns, write, count, decompress.

The dumps are tab-separated text with a header line and ``\\N`` for NULL,
usually gzip-compressed. A gzip file cannot be split, so Spark reads each
one in a single task; :func:`read_tsv` can spread the rows over the cluster
right after the scan so that later stages run in parallel.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import normalize_columns
from reelhouse.sources import fs

NULL_TEXT = "\\N"
_LIST_OPTIONS = {
    "header": "true", "sep": "\t", "nullValue": NULL_TEXT, "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
AUDIT_COLUMNS = ("load_dt", "source_file_path", "source_file_version")


def dump_reader(spark: SparkSession, quoting: bool = False, infer_schema: bool = False):
    """A CSV reader set up for the dump layout.

    With ``quoting`` off (the default) a double quote is an ordinary
    character, so a title that opens with ``"`` stays in its own field. With
    it on, Spark's default quote handling applies and such a field swallows
    the following tabs, shifting later fields left.
    """
    reader = (spark.read.format("csv")
              .option("header", "true")
              .option("sep", "\t")
              .option("nullValue", NULL_TEXT)
              .option("inferSchema", "true" if infer_schema else "false")
              .option("mode", "PERMISSIVE"))
    if not quoting:
        reader = reader.option("quote", "").option("escape", "")
    return reader


def comes_in_parts(spark: SparkSession, path: str) -> bool:
    """Whether a dump is a folder of several files, which as many tasks can read."""
    return len(fs.list_dir(spark, path)) > 1


def dealt_out(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` in ``parts`` partitions of near equal size, dealt out by their position.

    A plain ``repartition(parts)`` first sorts each input partition, which for a gzip file is the whole file in one task.
    """
    return rows.withColumn("_position", F.monotonically_increasing_id()).repartition(parts, "_position").drop("_position")


def read_tsv(spark: SparkSession, path: str, quoting: bool = False, infer_schema: bool = False,
             partitions: int | None = None) -> DataFrame:
    """Read one dump file (plain or ``.gz``) or a folder of them.

    Every column is text unless ``infer_schema`` is set (which costs an
    extra pass over the data). ``partitions`` spreads the rows of
    non-splittable gzip input over that many tasks after the scan.
    """
    df = dump_reader(spark, quoting=quoting, infer_schema=infer_schema).load(path)
    if partitions:
        df = dealt_out(df, partitions)
    return df


def with_audit(df: DataFrame, load_dt: dt.datetime) -> DataFrame:
    """Add ``load_dt`` (the run's load time), the source file's URI and its modification time.

    Path and version come from the file metadata column of each row, so a
    folder of several files keeps each row's own lineage.
    """
    return df.withColumns({
        "load_dt": F.lit(load_dt).cast("timestamp"),
        "source_file_path": F.col("_metadata.file_path"),
        "source_file_version": F.col("_metadata.file_modification_time"),
    })


def read_dump(spark: SparkSession, path: str, load_dt: dt.datetime, quoting: bool = False,
              partitions: int | None = None) -> DataFrame:
    """Bronze ingest of one dump: normalised column names plus audit columns."""
    raw = read_tsv(spark, path, quoting=quoting)
    stamped = with_audit(raw, load_dt)
    if partitions:
        stamped = dealt_out(stamped, partitions)
    return normalize_columns(stamped)


def write_list(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Write scraped text as a tab-separated list with a header; :func:`read_list` gives the same text back.

    Text with a tab, a quote or a line break is put in quotes.
    """
    (df.write.mode(mode).partitionBy(*partition_by).format("csv").options(**_LIST_OPTIONS)
     .option("emptyValue", '""').save(path))


def read_list(spark: SparkSession, path: str, load_dt: dt.datetime) -> DataFrame:
    """Bronze ingest of a list that :func:`write_list` wrote."""
    raw = spark.read.format("csv").options(**_LIST_OPTIONS).option("multiLine", "true").load(path)
    return normalize_columns(with_audit(raw, load_dt))


def write_tsv(df: DataFrame, path: str, compression: str | None = None, mode: str = "overwrite") -> None:
    """Write a header line and tab-separated rows, ``\\N`` for NULL, no index column.

    The result is a folder of part files that :func:`read_tsv` reads back.
    """
    (df.write.mode(mode).format("csv")
       .option("header", "true")
       .option("sep", "\t")
       .option("nullValue", NULL_TEXT)
       .option("quote", "")
       .option("escape", "")
       .option("emptyValue", "")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("compression", compression or "none")
       .save(path))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder`` with its file name and position facts.

    ``first_of_file`` marks rows that come from the split starting at byte 0
    of their file; within one task lines keep file order, so the line with the
    smallest ``line_id`` among those is the file's first line.
    """
    return (spark.read.format("text").load(folder)
            .select(F.col("value"),
                    F.col("_metadata.file_name").alias("file_name"),
                    (F.col("_metadata.file_block_start") == 0).alias("first_of_file"),
                    F.monotonically_increasing_id().alias("line_id")))


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: fields in its header line and its non-blank data lines.

    Files with different layouts can sit side by side because the count is
    made on raw lines, in one distributed pass over the whole folder.
    """
    lines = text_lines(spark, folder)
    blank = F.trim(F.col("value")) == ""
    per_file = lines.groupBy("file_name").agg(
        F.count(F.when(~blank, 1)).alias("_non_blank"),
        # Numbers only: with texts in the result, a whole file would be sorted in one task.
        F.min_by(F.size(F.split("value", "\t", -1)), F.when(F.col("first_of_file"), F.col("line_id"))).alias("columns"),
    )
    return per_file.select(
        "file_name",
        "columns",
        (F.col("_non_blank") - 1).cast("bigint").alias("rows"),
    )


def with_line_numbers(df: DataFrame, column: str = "line_no") -> DataFrame:
    """Add each row's 0-based position within its source file, in file order.

    ``df`` must come straight from a file scan. Rows of one file split stay
    in file order inside their task, and splits are ordered by their start
    offset, so the position is the number of rows in earlier splits of the
    same file plus the position within the split. Only one count per split
    is aggregated and broadcast back; no task ever sees a whole file.
    """
    tagged = df.withColumns({
        "_file": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
        "_mid": F.monotonically_increasing_id(),
    })
    splits = tagged.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), ["_file", "_start"])
            .withColumn(column, F.col("_offset") + F.col("_mid") - F.col("_first"))
            .drop("_file", "_start", "_mid", "_first", "_offset"))


def decompress_file(spark: SparkSession, src: str, dst: str) -> None:
    """Write the plain text of one gzip file to ``dst`` (a single file).

    A gzip stream cannot be split, so one task reads and writes it line by
    line, keeping line order; different files decompress in parallel tasks.
    The single part file Spark writes is then renamed to ``dst``.
    """
    staging = f"{dst}._writing"
    spark.read.format("text").load(src).coalesce(1).write.mode("errorifexists").format("text").save(staging)
    parts = [e for e in fs.list_dir(spark, staging) if e.name.startswith("part-")]
    if len(parts) != 1:
        raise OSError(f"expected one part file in {staging}, found {len(parts)}")
    fs.rename(spark, parts[0].path, dst)
    fs.delete(spark, staging)


# Not found in text, so every line is a single field and is written as it was read.
_WHOLE_LINES = {"header": "true", "sep": "\x01", "quote": "", "escape": "", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def decompress_in_parts(spark: SparkSession, src: str, dst: str, parts: int) -> None:
    """Write the plain text of one gzip dump as the folder ``dst`` of ``parts`` files, each with the header line.

    One task has to read the gzip stream, but it deals the lines out at once, so they are written in parallel and
    later reads of the folder are parallel too. The order of lines is not kept. A dump that comes in several files
    keeps them.
    """
    lines = spark.read.format("csv").options(**_WHOLE_LINES).load(src)
    if not comes_in_parts(spark, src):
        lines = dealt_out(lines, parts)
    lines.write.mode("errorifexists").format("csv").options(**_WHOLE_LINES).save(dst)


def decompress_folder(spark: SparkSession, src_folder: str, dst_folder: str, parts: int | None = None) -> list[str]:
    """Decompress every ``*.gz`` file of ``src_folder`` into ``dst_folder`` (name without ``.gz``).

    Files are decompressed concurrently, one Spark job each. With ``parts``, each becomes a folder of that many plain
    files, which suits large dumps; :func:`read_tsv` reads either. A dump that is a folder of gzip files becomes a folder in
    any case. Returns the paths written.
    """
    fs.mkdirs(spark, dst_folder)
    dumps = [e for e in fs.list_dir(spark, src_folder) if e.name.endswith(".gz")]
    written = [f"{dst_folder.rstrip('/')}/{e.name[:-3]}" for e in dumps]
    with ThreadPoolExecutor(max_workers=max(1, len(dumps))) as pool:
        for future in [pool.submit(decompress_in_parts, spark, e.path, dst, parts or 1) if parts or e.is_dir
                       else pool.submit(decompress_file, spark, e.path, dst) for e, dst in zip(dumps, written)]:
            future.result()
    return written


def data_row_counts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file_name, rows): data rows (after the header) of each delimited file, one unioned plan."""
    out = None
    for path in paths:
        name = path.rstrip("/").rsplit("/", 1)[-1]
        part = read_tsv(spark, path).groupBy().count().select(
            F.lit(name).alias("file_name"), F.col("count").cast("bigint").alias("rows"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "file_name string, rows bigint")
    return out
