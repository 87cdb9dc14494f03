"""Contract daily bars as a stream of landed files.

Each landing holds consecutive whole days, and each of its files all bars of some
products, so a reader that takes landings in order, such as the streamed roll decision,
never sees half a product-day or an earlier day after a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.functions import codes
from barsmith.sources import tables

DAILY = schemas.FEEDS["contract_daily"]
LANDED = T.StructType([*DAILY.fields, T.StructField("product", schemas.S), T.StructField("file_no", schemas.L)])


def date_ranges(daily: DataFrame, count: int) -> list[tuple]:
    """Up to ``count`` ranges (first, last) of about as many dates each, in order."""
    # One row per date.
    dates = daily.select("date").distinct().withColumn("part", F.ntile(count).over(Window.orderBy("date")))
    ranges = dates.groupBy("part").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return [(r["first"], r["last"]) for r in ranges.orderBy("part").collect()]


def land_days(daily: DataFrame, folder: str, number: int) -> None:
    """Land whole days of contract bars, repeats once, as landing ``number`` of ``folder``.

    Later landings must have larger numbers and later days."""
    once = daily.select(*DAILY.names).dropDuplicates(["order_book_id", "date"])
    by_product = once.repartition(codes.contract_product("order_book_id"))
    by_product.sortWithinPartitions("date", "order_book_id").write.mode("overwrite").parquet(f"{folder}/landing={number:06d}")


def store_landed(batch: DataFrame, table: str) -> None:
    """Append a batch of landed bars to ``table``, its files numbered on from those stored.

    A bar that is stored already is left out, so a batch that is repeated after a
    failure adds nothing and uses up no number."""
    stored = batch.sparkSession.table(table).agg(F.coalesce(F.max("file_no"), F.lit(0))).first()[0]
    # One row per file. Paths begin with the landing's number, so they sort in date order.
    files = batch.select("landed_file").distinct().withColumn(
        "file_no", F.row_number().over(Window.orderBy("landed_file")).cast("long") + F.lit(stored))
    rows = batch.join(F.broadcast(files), "landed_file").withColumn("product", codes.contract_product("order_book_id"))
    tables.append_new_rows(rows.select(*LANDED.names), table, ["order_book_id", "date"])


def run_daily_stream(spark: SparkSession, folder: str, table: str, checkpoint: str):
    """Read what has landed in ``folder`` since the last run into ``table``, then stop."""
    landed = spark.readStream.schema(DAILY).parquet(folder).select(*DAILY.names, F.col("_metadata.file_path").alias("landed_file"))
    query = (landed.writeStream
             .foreachBatch(lambda batch, _epoch: store_landed(batch, table))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
