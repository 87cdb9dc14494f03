"""Trading-calendar operators.

The calendar holds one row per trading day (about 250 a year), so it is a
bounded dimension: it is broadcast to whatever it meets, and its single
neighbour window is over that small table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import times


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Distinct trading days as DATE ``day`` with their ``yyyyMMdd`` key."""
    return calendar.select(F.col("date"), times.int_to_date("date").alias("day")).distinct()


def trading_days_between(calendar: DataFrame, sdate: str, edate: str) -> DataFrame:
    """Trading days in the closed range ``sdate..edate``; empty when the range is."""
    lo, hi = times.date_int(F.lit(sdate).cast("date")), times.date_int(F.lit(edate).cast("date"))
    return calendar_days(calendar.where(F.col("date").between(lo, hi)))


def neighbours(calendar: DataFrame) -> DataFrame:
    """Each trading day with the next one (NULL after the last).

    The calendar holds one row per trading day (a few thousand, whatever the
    bar volume), so one ordered window over it is a small single task.
    """
    days = calendar_days(calendar).select("day")
    w = Window.orderBy("day")
    return days.select("day", F.lead("day").over(w).alias("next_day"))


def date_range(spark, sdate: str, edate: str, name: str = "day") -> DataFrame:
    """Every calendar day in ``sdate..edate`` as one column."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(sdate).cast("date"),
                                                      F.lit(edate).cast("date"))).alias(name))


def previous_trading_day(dates: DataFrame, calendar: DataFrame, col: str = "day",
                         out: str = "prev_day") -> DataFrame:
    """For each date, the largest trading day strictly before it (NULL if none).

    A range join against the broadcast calendar intervals (day, next_day]:
    date d falls in exactly one interval whose start is its predecessor.
    """
    n = F.broadcast(neighbours(calendar).alias("n"))
    d = dates.alias("q")
    cond = (F.col(f"q.{col}") > F.col("n.day")) & (
        F.col("n.next_day").isNull() | (F.col(f"q.{col}") <= F.col("n.next_day")))
    return d.join(n, cond, "left").select("q.*", F.col("n.day").alias(out))


def next_trading_day(dates: DataFrame, calendar: DataFrame, col: str = "day",
                     out: str = "next_day") -> DataFrame:
    """For each date, the smallest trading day strictly after it (NULL if none),
    across month and year ends."""
    n = neighbours(calendar)
    first = n.agg(F.min("day").alias("first_day"))
    # Intervals [day, next_day) map to next_day; dates before the first trading
    # day map to it.
    spans = n.select(F.col("day").alias("lo"), F.col("next_day").alias("hi"), F.col("next_day").alias("nd")) \
        .unionByName(first.select(F.lit(None).cast("date").alias("lo"), F.col("first_day").alias("hi"),
                                  F.col("first_day").alias("nd")))
    s = F.broadcast(spans.alias("s"))
    d = dates.alias("q")
    cond = (F.col("s.lo").isNull() | (F.col(f"q.{col}") >= F.col("s.lo"))) & \
           (F.col("s.hi").isNull() | (F.col(f"q.{col}") < F.col("s.hi")))
    return d.join(s, cond, "left").select("q.*", F.col("s.nd").alias(out))


def refresh_window(cases: DataFrame, calendar: DataFrame, cutoff_hhmm: str = "15:02") -> DataFrame:
    """Refresh window of continuous futures bars from a high-water mark.

    ``cases`` holds ``mark`` (DATE) and ``now`` (TIMESTAMP_NTZ). ``start`` is the
    first trading day after the mark; ``end`` is today when the clock is past
    the cutoff and today trades, else the last trading day before today. No
    window (NULLs) when the mark is today or the window is empty.
    """
    cal = F.broadcast(calendar_days(calendar).select(F.col("day").alias("tday")))
    today = F.to_date("now")
    with_start = next_trading_day(cases, calendar, "mark", "_start")
    with_prev = previous_trading_day(with_start.withColumn("_today", today), calendar, "_today", "_prev")
    trades_today = with_prev.join(cal, F.col("_today") == F.col("tday"), "left")
    late = times.hhmm("now") > F.lit(cutoff_hhmm)
    end = F.when(late & F.col("tday").isNotNull(), F.col("_today")).otherwise(F.col("_prev"))
    empty = (F.col("mark") == F.col("_today")) | (end < F.col("_start")) | end.isNull() | F.col("_start").isNull()
    return trades_today.select(
        *[c for c in cases.columns],
        F.when(empty, None).otherwise(F.col("_start")).alias("start_date"),
        F.when(empty, None).otherwise(end).alias("end_date"))


def calendar_rows(days: DataFrame) -> DataFrame:
    """Stored calendar rows (``yyyyMMdd``, midnight) from a DATE column ``day``."""
    return days.select(times.date_int("day").alias("date"), times.midnight("day").alias("datetime"))


def calendar_extension(stored: DataFrame, feed: DataFrame, today: str,
                       history_start: str = "2005-01-01") -> DataFrame:
    """Calendar rows to append to ``stored`` from the exchange calendar ``feed``.

    Empty store: every feed day from ``history_start``. Otherwise, when
    ``today`` is after the stored last day: every feed day after it. Else none.
    The decision is a scalar subquery over the store, not a driver branch.
    """
    last = stored.agg(F.max("date")).scalar()
    start_key = times.date_int(F.lit(history_start).cast("date"))
    today_key = times.date_int(F.lit(today).cast("date"))
    cond = (last.isNull() & (F.col("date") >= start_key)) | (
        last.isNotNull() & (today_key > last) & (F.col("date") > last))
    return feed.where(cond).select("date", "datetime").dropDuplicates(["date"])
