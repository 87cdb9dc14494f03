"""Trading-calendar jobs over the landed exchange calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import times
from barsmith.operators import calendar as cal
from barsmith.sources import feeds


def _calendar(spark: SparkSession, root: str) -> DataFrame:
    return feeds.read_table(spark, root, "trade_days")


def trading_days_between(spark: SparkSession, root: str, sdate: str = "2023-01-01",
                         edate: str = "2024-12-31") -> DataFrame:
    """Trading days in a closed date range."""
    return cal.trading_days_between(_calendar(spark, root), sdate, edate)


TRADING_DAYS_BETWEEN_SQL = """
SELECT DISTINCT date, strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day
FROM trade_days WHERE date BETWEEN 20230101 AND 20241231
"""


def previous_trading_day(spark: SparkSession, root: str, sdate: str = "2014-12-25",
                         edate: str = "2026-01-10") -> DataFrame:
    """For every calendar day in a range, the trading day strictly before it."""
    return cal.previous_trading_day(cal.date_range(spark, sdate, edate), _calendar(spark, root))


_QUERY_DAYS = """
WITH q AS (SELECT CAST(range AS DATE) AS day
           FROM range(DATE '2014-12-25', DATE '2026-01-11', INTERVAL 1 DAY)),
c AS (SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS d FROM trade_days)
"""

PREVIOUS_TRADING_DAY_SQL = _QUERY_DAYS + """
SELECT day, (SELECT max(d) FROM c WHERE d < q.day) AS prev_day FROM q
"""


def next_trading_day(spark: SparkSession, root: str, sdate: str = "2014-12-25",
                     edate: str = "2026-01-10") -> DataFrame:
    """For every calendar day in a range, the trading day strictly after it."""
    return cal.next_trading_day(cal.date_range(spark, sdate, edate), _calendar(spark, root))


NEXT_TRADING_DAY_SQL = _QUERY_DAYS + """
SELECT day, (SELECT min(d) FROM c WHERE d > q.day) AS next_day FROM q
"""


def lookahead_date(spark: SparkSession, root: str) -> DataFrame:
    """Each day from the first to the last year of the trading calendar with the
    same day a year later (29 February to 28 February)."""
    year = F.floor(F.col("date") / 10000).cast("int")
    years = _calendar(spark, root).agg(F.min(year).alias("first"), F.max(year).alias("last"))
    days = years.select(F.explode(F.sequence(F.make_date("first", F.lit(1), F.lit(1)),
                                             F.make_date("last", F.lit(12), F.lit(31)))).alias("day"))
    return days.select("day", times.same_day_next_year("day").alias("ahead"))


LOOKAHEAD_DATE_SQL = """
SELECT CAST(d AS DATE) AS day, CAST(d + INTERVAL 1 YEAR AS DATE) AS ahead
FROM (SELECT unnest(generate_series(CAST(make_date(min(date) // 10000, 1, 1) AS TIMESTAMP),
                                    CAST(make_date(max(date) // 10000, 12, 31) AS TIMESTAMP),
                                    INTERVAL 1 DAY)) AS d FROM trade_days)
"""


def futures_refresh_window(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Refresh windows for every trading day of a year taken as the high-water
    mark, with the clock at 15:02 and 15:03 on the second trading day after it."""
    calendar = _calendar(spark, root)
    marks = cal.trading_days_between(calendar, f"{year}-01-01", f"{year}-12-31").select(F.col("day").alias("mark"))
    n = cal.neighbours(calendar)
    second = (n.alias("a").join(n.alias("b"), F.col("a.next_day") == F.col("b.day"))
              .select(F.col("a.day").alias("mark"), F.col("b.next_day").alias("now_day")))
    cases = (marks.join(F.broadcast(second), "mark", "left")
             .where(F.col("now_day").isNotNull())
             .select("mark", F.explode(F.array(times.at_time("now_day", 15, 2),
                                               times.at_time("now_day", 15, 3))).alias("now")))
    return cal.refresh_window(cases, calendar)


FUTURES_REFRESH_WINDOW_SQL = """
WITH c AS (SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS d FROM trade_days),
n AS (SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM c),
m AS (SELECT a.d AS mark, b.nd AS now_day FROM n a JOIN n b ON a.nd = b.d
      WHERE a.d BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND b.nd IS NOT NULL),
cases AS (SELECT mark, CAST(now_day AS TIMESTAMP) + INTERVAL '15 hours 2 minutes' AS now FROM m
          UNION ALL SELECT mark, CAST(now_day AS TIMESTAMP) + INTERVAL '15 hours 3 minutes' FROM m),
w AS (
  SELECT mark, now,
         (SELECT min(d) FROM c WHERE d > mark) AS s,
         CASE WHEN strftime(now, '%H:%M') > '15:02' AND CAST(now AS DATE) IN (SELECT d FROM c)
              THEN CAST(now AS DATE)
              ELSE (SELECT max(d) FROM c WHERE d < CAST(now AS DATE)) END AS e
  FROM cases)
SELECT mark, now,
       CASE WHEN mark = CAST(now AS DATE) OR e < s OR e IS NULL OR s IS NULL THEN NULL ELSE s END AS start_date,
       CASE WHEN mark = CAST(now AS DATE) OR e < s OR e IS NULL OR s IS NULL THEN NULL ELSE e END AS end_date
FROM w
"""
