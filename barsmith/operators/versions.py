"""Every version of a bar with the time it was valid, so that bars can be read as
they were known at any past moment.

A delivery makes a new version if any of its values differs from the delivery before
it. The stored table also keeps when the deliveries of each version came in: one that
arrives late may fall between two deliveries of the same version and split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.sources import tables

BAR = ["order_book_id", "datetime"]
VALUES = ["open", "high", "low", "close", "volume", "total_turnover", "open_interest"]
VERSION_COLUMNS = ["order_book_id", "datetime", "version", *VALUES, "valid_from", "valid_to"]
SERIES = ["order_book_id"]

VERSIONS = T.StructType([
    T.StructField("order_book_id", schemas.S), T.StructField("datetime", schemas.TS), T.StructField("version", schemas.L),
    *[T.StructField(v, schemas.D) for v in VALUES],
    T.StructField("valid_from", schemas.TS), T.StructField("valid_to", schemas.TS),
    T.StructField("deliveries", T.ArrayType(schemas.TS))])


def bar_versions(deliveries: DataFrame) -> DataFrame:
    """One row per version of each bar, numbered from 1, with the times of its ``deliveries``.

    A delivery that repeats counts once. Everything happens within one bar, so the
    deliveries are shuffled once, on the whole bar key, and no busy series gathers in one task.
    """
    order = Window.partitionBy(*BAR).orderBy("received_at")
    values = F.struct(*VALUES)
    once = deliveries.dropDuplicates([*BAR, "received_at"]).repartition(*BAR)
    marked = once.withColumn("changed", (~values.eqNullSafe(F.lag(values).over(order))).cast("long"))
    numbered = marked.withColumn("version", F.sum("changed").over(order))
    grouped = numbered.groupBy(*BAR, "version").agg(
        F.min_by(values, "received_at").alias("values"), F.sort_array(F.collect_list("received_at")).alias("deliveries"))
    next_version = F.lead(F.col("deliveries")[0]).over(Window.partitionBy(*BAR).orderBy("version"))
    return grouped.select(*BAR, "version", "values.*", F.col("deliveries")[0].alias("valid_from"),
                          next_version.alias("valid_to"), "deliveries")


def bars_known_at(versions: DataFrame, moment: str) -> DataFrame:
    """The bars as they were known at ``moment``: at most one version of each."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def create_version_table(spark: SparkSession, name: str, buckets: int | None = None) -> None:
    tables.create_series_table(spark, name, VERSIONS, ["month", "bucket"], buckets)


def add_deliveries(spark: SparkSession, name: str, deliveries: DataFrame) -> None:
    """Add deliveries to a version table, whatever the order in which they arrive.

    Only the stored versions of delivered bars are built again, and only their partitions
    are read. More deliveries never leave a bar with fewer versions, so replacing
    versions by number is enough. Bars that aren't stored yet are appended as new files.
    """
    new, staging = tables.stage(deliveries.select(*BAR, *VALUES, "received_at"))
    laid = tables.layout(new, SERIES, tables.table_buckets(spark, name))
    stored = tables.within_partitions(spark.table(name), laid, ["month", "bucket"]).join(new.select(*BAR), BAR, "left_semi")
    earlier = stored.select(*BAR, *VALUES, F.explode("deliveries").alias("received_at"))
    tables.rewrite_table(spark, name, bar_versions(earlier.unionByName(new)), key=[*BAR, "version"], series_key=SERIES)
    tables.drop_table(spark, staging)
