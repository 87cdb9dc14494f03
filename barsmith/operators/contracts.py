"""Minute bars of single futures contracts: their trading days, continuous series
stitched from them, and their agreement with the daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import codes, times
from barsmith.operators import calendar as cal
from barsmith.operators import futures as fut
from barsmith.operators import rolls

NIGHT_START, NIGHT_END = 20, 8  # hours between which a bar belongs to the next trading day
VALUES = ["open", "high", "low", "close", "volume"]


def with_trading_day(minutes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Contract minute bars once each, with their ``start`` and ``trading_day``.

    Night sessions belong to the next trading day, also where they run past midnight. That day
    is looked up once per date, in a table as small as the calendar."""
    once = minutes.dropDuplicates(["order_book_id", "datetime"]).withColumn("start", times.bar_start("datetime"))
    hour = F.hour("start")
    evening = F.when(hour >= NIGHT_START, F.to_date("start")).when(hour < NIGHT_END, F.date_sub(F.to_date("start"), 1))
    dated = once.withColumn("evening", evening)
    evenings = dated.select("evening").where("evening IS NOT NULL").distinct()
    following = F.broadcast(cal.next_trading_day(evenings, calendar, "evening", "following"))
    return (dated.join(following, "evening", "left")
            .withColumn("trading_day", F.when(F.col("evening").isNull(), F.to_date("start")).otherwise(F.col("following")))
            .drop("evening", "following"))


def continuous_minute_bars(minutes: DataFrame, ledger: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Minute bars of each product's dominant contract as one series, with earlier prices
    rescaled by the ratios of all later rolls; after the last roll they are the contract's own.

    The ledger has a few rows per product and month. Its validity intervals are broadcast to the bars.
    """
    order = Window.partitionBy("order_book_id").orderBy("ex_date", "book_closure_date")
    later = order.rowsBetween(1, Window.unboundedFollowing)
    spells = rolls.roll_intervals(ledger).select(
        F.col("order_book_id").alias("label"), "ex_date", "next_ex_date", F.col("to_contract").alias("contract"),
        (1 / F.coalesce(F.product(F.coalesce("ex_factor", F.lit(1.0))).over(later), F.lit(1.0))).alias("factor"))
    bars = fut.match_products(with_trading_day(minutes, calendar), products)
    bars = bars.withColumns({"label": codes.continuous_vt_symbol("product", "exchange"), "contract": F.col("order_book_id")})
    day = F.col("trading_day")
    found = bars.join(F.broadcast(spells), ["label", "contract"]).where(
        (day >= F.col("ex_date")) & (F.col("next_ex_date").isNull() | (day < F.col("next_ex_date"))))
    return found.select(
        codes.continuous_symbol("product").alias("symbol"), "exchange", F.col("start").alias("datetime"), F.lit("1m").alias("interval"),
        "volume", *[(F.col(c) * F.col("factor")).alias(f"{c}_price") for c in VALUES[:4]],
        F.col("total_turnover").alias("turnover"), "open_interest", "contract", "factor")


def check_contract_days(minutes: DataFrame, daily: DataFrame, calendar: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Where a contract's minute bars of a trading day don't add up to its daily bar.

    One row for each field that differs, and one of field 'row' where one side lacks the
    day; a day without volume needs no minute bars. Daily bars from before all minute bars aren't judged.
    """
    bars = with_trading_day(minutes, calendar)
    summed = bars.groupBy("order_book_id", F.col("trading_day").alias("date")).agg(F.struct(
        F.min_by("open", "start").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "start").alias("close"), F.sum("volume").alias("volume")).alias("m"))
    first = F.broadcast(summed.agg(F.min("date").alias("first")))
    given = (daily.dropDuplicates(["order_book_id", "date"]).join(first, F.col("date") >= F.col("first"))
             .select("order_book_id", "date", F.struct(*VALUES).alias("d")))
    both = summed.join(given, ["order_book_id", "date"], "full")
    alone = (F.col("d").isNull()) | (F.col("m").isNull() & ~F.col("d.volume").eqNullSafe(F.lit(0.0)))
    line = lambda field, left, right: F.struct(F.lit(field).alias("field"), left.alias("minute_value"), right.alias("daily_value"))
    none = F.lit(None).cast("double")

    def compared(field: str):
        a, b = F.col(f"m.{field}"), F.col(f"d.{field}")
        differs = (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > (0 if field == "volume" else tolerance), F.lit(False))
        return F.when(F.col("m").isNotNull() & F.col("d").isNotNull() & differs, line(field, a, b))

    lines = F.array(F.when(alone, line("row", none, none)), *[compared(field) for field in VALUES])
    return both.select("order_book_id", "date", F.explode(F.filter(lines, F.isnotnull)).alias("x")).select("order_book_id", "date", "x.*")
