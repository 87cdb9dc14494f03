"""Repair of stored bars: find the days that differ from the feed and reload only those."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import times
from barsmith.session import materialise
from barsmith.sources import tables

SERIES_DAY = ["symbol", "exchange", "interval", "day"]


def fingerprints(bars: DataFrame) -> DataFrame:
    """One row per series-day with the number of bars and the sum of their hashes, which
    depends on every value but not on the order of the bars."""
    row = F.xxhash64(*schemas.BAR_COLUMNS).cast("decimal(38,0)")
    return bars.groupBy(*SERIES_DAY[:3], F.to_date("datetime").alias("day")).agg(F.struct(F.count("*").alias("n"), F.sum(row).alias("sum")).alias("print"))


def differing_days(stored: DataFrame, truth: DataFrame) -> DataFrame:
    """The series-days of which either side has other bars than the other."""
    left, right = fingerprints(stored).withColumnRenamed("print", "a"), fingerprints(truth).withColumnRenamed("print", "b")
    return left.join(right, SERIES_DAY, "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(*SERIES_DAY)


def repair_bars(spark: SparkSession, table: str, truth: DataFrame) -> DataFrame:
    """Make a stored bar table equal to ``truth``, and report each stock and day that differed: bars
    ``missing`` in the table, ``extra`` ones, and ``changed`` ones with another value.

    Both sides shrink to one row per series-day before they meet. Bars are compared one by one, and
    reloaded, for damaged days only; all other days stay as stored. A table without faults is not written.
    """
    stored = tables.read_bars(spark, table)
    days = materialise(differing_days(stored, truth))
    damaged = lambda bars: bars.withColumn("day", F.to_date("datetime")).join(days, SERIES_DAY, "left_semi")
    values = [c for c in schemas.BAR_COLUMNS if c not in schemas.BAR_KEY]
    right = materialise(damaged(truth))
    sides = [bars.groupBy(*SERIES_DAY, "datetime").agg(F.count("*").alias(f"n_{name}"), F.first(F.struct(*values)).alias(name))
             for name, bars in (("stored", damaged(stored)), ("true", right))]
    both = sides[0].join(sides[1], [*SERIES_DAY, "datetime"], "full")
    # A bar stored several times is one bar, and the others are extra.
    count = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
    more = F.greatest(F.coalesce("n_stored", F.lit(0)) - F.coalesce("n_true", F.lit(0)), F.lit(0))
    differs = F.col("stored").isNotNull() & F.col("true").isNotNull() & ~F.col("stored").eqNullSafe(F.col("true"))
    report = materialise(both.groupBy("symbol", "exchange", times.date_int("day").alias("date")).agg(
        count(F.col("stored").isNull().cast("int")).alias("missing"), count(more).alias("extra"), count(differs.cast("int")).alias("changed")))
    if not days.isEmpty():
        tables.replace_days(spark, table, days, right.select(*schemas.BAR_COLUMNS))
    return report
