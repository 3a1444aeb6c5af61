"""Code lists scraped from web pages: extract, land as delimited lists, refresh the region dimension.

Snapshots of the code pages are rows of a ``code_pages`` table
(page_id, url, fetched_at, html). Country codes are list items of each
page's first table; language codes are the cells of a table with a
two-level header.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.extract import cells_to_rows, html_list_items, html_table_cells, split_code_label
from reelhouse.operators.upsert import fold
from reelhouse.plans import gold, silver
from reelhouse.session import scratch_path
from reelhouse.sources.landing import read_table
from reelhouse.sources.tsv import read_list, write_list


def country_codes_of(pages: DataFrame) -> DataFrame:
    """(page_id, pos, code, country) from the list items of each page's first table."""
    return split_code_label(html_list_items(pages)).select("page_id", "pos", "code", "country")


def language_cells_of(pages: DataFrame) -> DataFrame:
    """(page_id, row, column_name, value) of each page's first table with a header."""
    return html_table_cells(pages)


def _extracted(rows: DataFrame) -> DataFrame:
    """Write what was extracted, so that no page is parsed again when it is read more than once."""
    path = scratch_path(rows.sparkSession, "extracted_pages")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def land_country_codes(codes: DataFrame, path: str) -> None:
    """Write (code, country) as a tab-separated list with a header and no index column."""
    write_list(codes.orderBy("page_id", "pos").select("code", "country"), path)


def land_language_codes(cells: DataFrame, path: str) -> None:
    """Write one wide tab-separated list per page (folder ``page_id=<id>``), its own flattened names as header.

    Pages with the same header are written together, so there is one write per kind of header.
    """
    columns = cells.groupBy("page_id", "column_name").agg(F.min("row").alias("first"))
    headers = columns.groupBy("page_id").agg(F.sort_array(F.collect_list(F.struct("first", "column_name"))).alias("names"))
    headers = headers.select("page_id", F.col("names.column_name").alias("names"))
    for header in headers.select("names").distinct().collect():
        same = headers.where(F.col("names") == F.array(*map(F.lit, header["names"]))).select("page_id")
        wide = cells_to_rows(cells.join(same, "page_id", "left_semi"), header["names"])
        write_list(wide.orderBy("page_id", "row").drop("row"), path, mode="append", partition_by=("page_id",))


def country_codes_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract country codes from the code pages and land them as a list."""
    codes = _extracted(country_codes_of(read_table(spark, folder, "code_pages")))
    land_country_codes(codes, scratch_path(spark, "country_codes_list"))
    return codes


def language_codes_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the language table cells from the code pages and land one list per page."""
    cells = _extracted(language_cells_of(read_table(spark, folder, "code_pages")))
    land_language_codes(cells, scratch_path(spark, "language_codes_lists"))
    return cells


def newest_page_codes(pages: DataFrame) -> DataFrame:
    """Rows of the newest page (by fetch time) among pages that yield at least one code row."""
    codes = country_codes_of(pages)
    fetched = pages.select("page_id", "fetched_at")
    with_time = codes.join(fetched, "page_id")
    newest = with_time.groupBy().agg(F.max(F.struct("fetched_at", "page_id")).alias("m"))
    return (with_time.join(newest, (F.col("fetched_at") == F.col("m.fetched_at"))
                           & (F.col("page_id") == F.col("m.page_id")))
            .select("pos", "code", "country"))


def region_dimension_from_pages(spark: SparkSession, pages: DataFrame, load_dt: dt.datetime,
                                landing_path: str) -> DataFrame:
    """Region dimension rebuilt from the newest scraped country list.

    The extracted list is landed as a delimited file and then follows the
    same bronze, silver and dimension steps as the published list; empty
    fields count as NULL.
    """
    land_country_codes(newest_page_codes(pages).withColumn("page_id", F.lit(0)), landing_path)
    bronze = read_list(spark, landing_path, load_dt)
    bronze = bronze.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("code", "country")})
    cleaned = silver.clean("silver_country_codes", silver.country_codes(bronze))
    staged = gold.region_staging(cleaned, load_dt)
    return fold(gold.DIM_REGION, None, staged).select(*gold.DIM_REGION.public_columns)


def code_dimensions_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    pages = read_table(spark, folder, "code_pages")
    dim = region_dimension_from_pages(spark, pages, dt.datetime.now(dt.timezone.utc),
                                      scratch_path(spark, "country_codes_landed"))
    return dim.select("region_code", "country")

