"""Streaming ingest of feed A minute bars into a stored bar table.

The landed feed folder is read as a file stream; each micro-batch keeps the
wanted stocks and the latest delivery per bar within the batch, then only the
rows at least as recent as what is stored for the same key (the table keeps
each bar's ``received_at``). Those rows are upserted by the partition
rewrite. There is no watermark: a bar arriving days late still replaces an
older delivery, and an older delivery arriving late never replaces a newer
one. Replaying a batch after a restart rewrites identical rows, so the
result does not depend on batch boundaries, arrival order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.operators import stores
from barsmith.operators import bars as bar_ops
from barsmith.session import materialise
from barsmith.sources import tables

INGEST_TABLE = T.StructType(schemas.BARS.fields + [T.StructField("received_at", schemas.TS)])
INGEST_COLUMNS = [f.name for f in INGEST_TABLE.fields]


def create_ingest_table(spark: SparkSession, name: str) -> None:
    tables.create_series_table(spark, name, INGEST_TABLE, tables.BAR_PARTITIONS)


def upsert_latest(batch: DataFrame, table: str, universe: DataFrame) -> None:
    """Upsert one batch of raw feed rows, the latest delivery winning across batches.

    Rows whose key is not stored yet are appended as new files; only late
    corrections and repeats of stored keys go through a partition rewrite, so
    a batch of fresh bars does not rewrite the month it lands in.
    """
    spark = batch.sparkSession
    latest = bar_ops.latest_feed_a(stores.wanted_feed_a(batch, universe))
    rows = (bar_ops.normalize_stock_bars(latest, extra=("received_at",))
            .withColumn("open_interest", F.lit(0.0)).select(*INGEST_COLUMNS))
    # Only the stored partitions that the batch touches are read.
    keyed = materialise(tables.layout(rows, tables.SERIES_KEY, tables.table_buckets(spark, table)))
    on = [*schemas.BAR_KEY, "month", "bucket"]
    stored = tables.within_partitions(spark.table(table), keyed, tables.BAR_PARTITIONS).select(*on, F.col("received_at").alias("_stored_at"))
    newer = (keyed.join(stored, on, "left")
             .where(F.col("_stored_at").isNull() | (F.col("received_at") >= F.col("_stored_at")))
             .select(*INGEST_COLUMNS, F.col("_stored_at").isNull().alias("_fresh")))
    staged, staging = tables.stage(newer)
    corrections = staged.where(~F.col("_fresh")).drop("_fresh")
    if corrections.limit(1).count() > 0:
        tables.rewrite_table(spark, table, corrections.dropDuplicates(schemas.BAR_KEY), key=schemas.BAR_KEY, series_key=tables.SERIES_KEY,
                             rows_staged=True)
    tables.append_rows_laid_out(spark, table, staged.where(F.col("_fresh")).drop("_fresh"), tables.SERIES_KEY)
    tables.drop_table(spark, staging)


def run_bar_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                   universe: DataFrame, max_files_per_trigger: int | None = None):
    """Consume every file landed in ``source`` so far (``availableNow``), then stop.

    Progress lives in ``checkpoint``; a later call resumes after the files
    already consumed.
    """
    reader = spark.readStream.schema(schemas.FEEDS["feed_a_minute"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda df, _epoch: upsert_latest(df, table, universe))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
