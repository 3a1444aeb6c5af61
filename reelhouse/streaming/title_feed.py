"""Keep the title dimension (and the title-genre fact) current from the update feed as a stream.

The feed is read with Structured Streaming from a folder where new files
land. Each micro-batch is cleaned like titles (joined to the ratings and
episode links of the landed bronze tables, both title rules applied) and
upserted with :func:`reelhouse.operators.upsert.upsert` inside
``foreachBatch``. The upsert is an order-free, idempotent fold, so late
rows need no watermark, and re-running a micro-batch after a failure
before its offsets were committed changes nothing. The checkpoint records
which files were processed, so a stopped query restarts where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.plans import gold
from reelhouse.plans.updates import feed_as_silver_titles
from reelhouse.plans.warehouse import Warehouse


def feed_stream(spark: SparkSession, folder: str, schema: StructType | str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame over Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def apply_feed_batch(warehouse: Warehouse, batch: DataFrame, with_genres: bool = False) -> None:
    """Upsert one micro-batch of feed rows into ``dim_title`` (and ``fact_genre``)."""
    bronze = {n: warehouse.table(f"bronze_{n}") for n in ("title_ratings", "title_episode")}
    rows = feed_as_silver_titles(batch, bronze["title_ratings"], bronze["title_episode"])
    warehouse.upsert_table(gold.DIM_TITLE, gold.title_staging(rows))
    if with_genres:
        dim_title = warehouse.table("dim_title")
        warehouse.upsert_table(gold.FACT_GENRE, gold.genre_staging(rows, dim_title))


def start_title_stream(warehouse: Warehouse, stream: DataFrame, checkpoint: str,
                       with_genres: bool = False, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the upsert stream; ``available_now`` processes what has landed and then stops."""
    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _batch_id: apply_feed_batch(warehouse, batch, with_genres)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
