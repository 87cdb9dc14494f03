"""Stock bar jobs over the landed feeds: normalisation, deduplication, factor
attachment and forward adjustment.

Every job takes the Spark session and the folder holding the landed tables
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import codes, times
from barsmith.operators import adjust, bars
from barsmith.sources import feeds


def _feed_a(spark: SparkSession, root: str) -> DataFrame:
    return feeds.read_table(spark, root, "feed_a_minute")


def latest_stock_bars(spark: SparkSession, root: str) -> DataFrame:
    """Feed A stock bars, one per (symbol, exchange, datetime), latest delivery."""
    return bars.normalize_stock_bars(bars.latest_feed_a(_feed_a(spark, root)))


def stock_bars_with_factors(spark: SparkSession, root: str) -> DataFrame:
    """Latest feed A stock bars with each bar's factor, running product and series total."""
    opening = bars.normalize_stock_bars(_feed_a(spark, root)).select("symbol", "exchange", "datetime")
    return adjust.with_factor_products(latest_stock_bars(spark, root),
                                       feeds.read_table(spark, root, "stock_factors"),
                                       opening_bars=opening)


def normalize_stock_bars(spark: SparkSession, root: str) -> DataFrame:
    """Feed A stock bars in the common bar schema, bar-start labelled, repeats kept."""
    return bars.normalize_stock_bars(_feed_a(spark, root))


NORMALIZE_STOCK_BARS_SQL = """
SELECT split_part(order_book_id, '.', 1) AS symbol,
       CASE WHEN order_book_id LIKE '%.XSHG' THEN 'SSE' ELSE 'SZSE' END AS exchange,
       datetime - INTERVAL 1 MINUTE AS datetime, '1m' AS interval, volume,
       open AS open_price, high AS high_price, low AS low_price, close AS close_price,
       total_turnover AS turnover
FROM feed_a_minute
WHERE order_book_id LIKE '%.XSHG' OR order_book_id LIKE '%.XSHE'
"""


def dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """One feed A row per (order_book_id, datetime): the latest delivery."""
    return bars.latest_feed_a(_feed_a(spark, root))


DEDUPE_LATEST_SQL = """
SELECT * FROM feed_a_minute
QUALIFY row_number() OVER (PARTITION BY order_book_id, datetime ORDER BY received_at DESC) = 1
"""


def attach_ex_factor(spark: SparkSession, root: str) -> DataFrame:
    """Each stock bar with the factor of an event starting at that bar, else 1."""
    return stock_bars_with_factors(spark, root).select(
        "symbol", "exchange", "datetime", "close_price", "ex_factor")


_LATEST_STOCK_BARS_SQL = """
WITH latest AS (
  SELECT * FROM feed_a_minute
  WHERE order_book_id LIKE '%.XSHG' OR order_book_id LIKE '%.XSHE'
  QUALIFY row_number() OVER (PARTITION BY order_book_id, datetime ORDER BY received_at DESC) = 1
), b AS (
  SELECT order_book_id, split_part(order_book_id, '.', 1) AS symbol,
         CASE WHEN order_book_id LIKE '%.XSHG' THEN 'SSE' ELSE 'SZSE' END AS exchange,
         datetime - INTERVAL 1 MINUTE AS datetime,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price
  FROM latest
), ev AS (
  SELECT order_book_id, CAST(ex_date AS TIMESTAMP) + INTERVAL '9 hours 30 minutes' AS ex_dt,
         max(ex_factor) AS ex_factor
  FROM stock_factors GROUP BY 1, 2
), f AS (
  SELECT b.*, coalesce(ev.ex_factor, 1.0) AS ex_factor
  FROM b LEFT JOIN ev ON b.order_book_id = ev.order_book_id AND b.datetime = ev.ex_dt
), c AS (
  SELECT *, product(ex_factor) OVER (PARTITION BY symbol, exchange ORDER BY datetime
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_factor
  FROM f
)
"""

ATTACH_EX_FACTOR_SQL = _LATEST_STOCK_BARS_SQL + """
SELECT symbol, exchange, datetime, close_price, ex_factor FROM f
"""


def cumulative_factor(spark: SparkSession, root: str) -> DataFrame:
    """Running product of factors along each stock series in time order."""
    return stock_bars_with_factors(spark, root).select("symbol", "exchange", "datetime", "cum_factor")


CUMULATIVE_FACTOR_SQL = _LATEST_STOCK_BARS_SQL + """
SELECT symbol, exchange, datetime, cum_factor FROM c
"""


def forward_adjust(spark: SparkSession, root: str, ex_f: float = 1.0) -> DataFrame:
    """Forward-adjusted OHLC: the latest price unchanged, history rescaled."""
    adjusted = adjust.forward_adjust(stock_bars_with_factors(spark, root), ex_f)
    return adjusted.select("symbol", "exchange", "datetime", "factor",
                           "open_price", "high_price", "low_price", "close_price")


FORWARD_ADJUST_SQL = _LATEST_STOCK_BARS_SQL + """
, g AS (
  SELECT *, cum_factor / last_value(cum_factor) OVER (
              PARTITION BY symbol, exchange ORDER BY datetime
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) / 1.0 AS factor
  FROM c
)
SELECT symbol, exchange, datetime, factor, open_price * factor AS open_price,
       high_price * factor AS high_price, low_price * factor AS low_price,
       close_price * factor AS close_price
FROM g
"""


def read_universe(spark: SparkSession, root: str) -> DataFrame:
    """Wanted stock codes: trimmed, distinct, split into symbol and exchange."""
    return feeds.read_universe(feeds.read_table(spark, root, "universe_codes"))


READ_UNIVERSE_SQL = """
SELECT DISTINCT trim(code) AS code, split_part(trim(code), '.', 1) AS symbol,
       split_part(trim(code), '.', 2) AS exchange
FROM universe_codes
"""


def read_feed(spark: SparkSession, root: str, sdate: str = "2024-01-01",
              edate: str = "2024-03-31") -> DataFrame:
    """Feed A bars of every universe code for a closed range of days, as delivered."""
    requests = feeds.wanted_stocks(feeds.read_table(spark, root, "universe_codes"))
    return feeds.read_feed(_feed_a(spark, root), requests, sdate, edate)


READ_FEED_SQL = """
SELECT f.* FROM feed_a_minute f
WHERE f.order_book_id IN (
  SELECT replace(replace(trim(code), '.SSE', '.XSHG'), '.SZSE', '.XSHE') FROM universe_codes)
  AND CAST(f.datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
"""


def translate_code(spark: SparkSession, root: str) -> DataFrame:
    """Each wanted code in feed A and feed B form."""
    u = feeds.read_table(spark, root, "universe_codes").select(codes.universe_code("code").alias("code"))
    return u.distinct().select(
        "code",
        codes.translate_code("code", codes.FEED_A_SUFFIX).alias("feed_a"),
        codes.translate_code("code", codes.FEED_B_SUFFIX).alias("feed_b"))


TRANSLATE_CODE_SQL = """
WITH u AS (SELECT DISTINCT trim(code) AS code FROM universe_codes),
p AS (SELECT code, split_part(code, '.', 1) AS s,
             CASE WHEN position('.' IN code) > 0 THEN substr(code, position('.' IN code) + 1) END AS x
      FROM u)
SELECT code,
       CASE x WHEN 'SSE' THEN s || '.XSHG' WHEN 'SZSE' THEN s || '.XSHE' ELSE code END AS feed_a,
       CASE x WHEN 'SSE' THEN s || '.SH' WHEN 'SZSE' THEN s || '.SZ' ELSE code END AS feed_b
FROM p
"""


def split_code(spark: SparkSession, root: str) -> DataFrame:
    """Every vendor id of both feeds split into symbol and exchange."""
    ids = (_feed_a(spark, root).select(F.col("order_book_id").alias("code"))
           .union(feeds.read_table(spark, root, "feed_b_minute").select("code")).distinct())
    return ids.select("code", codes.code_symbol("code").alias("symbol"),
                      codes.code_exchange("code").alias("exchange"))


SPLIT_CODE_SQL = """
WITH ids AS (SELECT order_book_id AS code FROM feed_a_minute UNION SELECT code FROM feed_b_minute)
SELECT code, split_part(code, '.', 1) AS symbol,
       CASE CASE WHEN position('.' IN code) > 0 THEN substr(code, position('.' IN code) + 1) END
         WHEN 'XSHG' THEN 'SSE' WHEN 'SH' THEN 'SSE' WHEN 'XSHE' THEN 'SZSE' WHEN 'SZ' THEN 'SZSE'
         ELSE '' END AS exchange
FROM ids
"""


def date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each feed A bar time as integer day, DATE, ISO text, HH:mm and bar start."""
    t = _feed_a(spark, root).select("datetime").distinct()
    return t.select("datetime", times.date_int("datetime").alias("date_int"),
                    times.day_of("datetime").alias("day"), times.iso_date("datetime").alias("iso"),
                    times.hhmm("datetime").alias("hhmm"), times.bar_start("datetime").alias("start"))


DATE_KEYS_SQL = """
SELECT DISTINCT datetime, CAST(strftime(datetime, '%Y%m%d') AS INTEGER) AS date_int,
       CAST(datetime AS DATE) AS day, strftime(datetime, '%Y-%m-%d') AS iso,
       strftime(datetime, '%H:%M') AS hhmm, datetime - INTERVAL 1 MINUTE AS start
FROM feed_a_minute
"""


def bar_start_time(spark: SparkSession, root: str) -> DataFrame:
    """Each feed A bar time relabelled by its start, in exchange time and in UTC."""
    t = _feed_a(spark, root).select("datetime").distinct()
    start = times.bar_start("datetime")
    return t.select("datetime", start.alias("start"), times.to_utc_wall(start).alias("start_utc"))


BAR_START_TIME_SQL = """
SELECT DISTINCT datetime, datetime - INTERVAL 1 MINUTE AS start,
       datetime - INTERVAL 1 MINUTE - INTERVAL 8 HOUR AS start_utc
FROM feed_a_minute
"""


def select_bars(spark: SparkSession, root: str, sdate: str = "2024-03-01",
                edate: str = "2024-03-31", interval: str = "1m") -> DataFrame:
    """Stored stock bars of symbols ending in 1, 3 or 5 over a closed day range."""
    stored = bars.normalize_stock_bars(_feed_a(spark, root))
    wanted = stored.select("symbol").where(F.col("symbol").rlike("[135]$")).distinct()
    return bars.select_bars(stored, wanted, interval, sdate, edate)


SELECT_BARS_SQL = """
SELECT * FROM (""" + NORMALIZE_STOCK_BARS_SQL + """) b
WHERE regexp_matches(symbol, '[135]$') AND interval = '1m'
  AND CAST(datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Feed A minute rows and contract daily rows combined by column name."""
    a = _feed_a(spark, root).select("order_book_id", "datetime", "close", "open_interest")
    d = feeds.read_table(spark, root, "contract_daily").select(
        "order_book_id", times.midnight("date").alias("datetime"), "close", "settlement")
    return bars.union_batches(a, d).select("order_book_id", "datetime", "close",
                                           "open_interest", "settlement")


UNION_BATCHES_SQL = """
SELECT order_book_id, datetime, close, open_interest, NULL::DOUBLE AS settlement FROM feed_a_minute
UNION ALL
SELECT order_book_id, CAST(date AS TIMESTAMP), close, NULL::DOUBLE, settlement FROM contract_daily
"""


def normalize_feed_b_bars(spark: SparkSession, root: str) -> DataFrame:
    """Feed B bars in the common bar schema, auction bars kept, no shift."""
    return bars.normalize_feed_b_bars(feeds.read_table(spark, root, "feed_b_minute"))


NORMALIZE_FEED_B_BARS_SQL = """
SELECT split_part(code, '.', 1) AS symbol,
       CASE split_part(code, '.', 2) WHEN 'SH' THEN 'SSE' WHEN 'SZ' THEN 'SZSE' ELSE '' END AS exchange,
       strptime(time, '%Y-%m-%d %H:%M:%S') AS datetime, '1m' AS interval, volume,
       open AS open_price, high AS high_price, low AS low_price, close AS close_price,
       amount AS turnover
FROM feed_b_minute
"""


MERGED_COLUMNS = ["symbol", "exchange", "datetime", "volume", "open_price",
                  "high_price", "low_price", "close_price", "turnover"]


def _merged_feed_b(spark: SparkSession, root: str) -> DataFrame:
    """Feed B bars once per key, auction bars merged, partitioned by (series, day)."""
    once = (bars.by_series_day(bars.normalize_feed_b_bars(feeds.read_table(spark, root, "feed_b_minute")))
            .dropDuplicates(["symbol", "exchange", bars.DAY, "datetime"]))
    return bars.merge_session_open(once.select(*MERGED_COLUMNS, bars.DAY))


def merge_session_open(spark: SparkSession, root: str) -> DataFrame:
    """Feed B bars with the 09:30 and 13:00 bars folded into the next minute."""
    return _merged_feed_b(spark, root).select(*MERGED_COLUMNS)


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Merged feed B bars with gaps filled from the latest earlier value of the series."""
    return bars.forward_fill(_merged_feed_b(spark, root)).select(*MERGED_COLUMNS)


# Feed B bars once per (code, time) -- repeats are copies -- with the auction
# bars of 09:30 and 13:00 folded into the next minute, as SQL.
_MERGED_FEED_B = """
WITH b AS (
  SELECT DISTINCT split_part(code, '.', 1) AS symbol,
         CASE split_part(code, '.', 2) WHEN 'SH' THEN 'SSE' WHEN 'SZ' THEN 'SZSE' ELSE '' END AS exchange,
         strptime(time, '%Y-%m-%d %H:%M:%S') AS datetime, volume, open AS open_price, high AS high_price,
         low AS low_price, close AS close_price, amount AS turnover
  FROM feed_b_minute WHERE code IN (SELECT code FROM wanted_b)),
a AS (SELECT symbol, exchange, datetime + INTERVAL 1 MINUTE AS a_datetime, open_price AS a_open,
             volume AS a_volume, turnover AS a_turnover
      FROM b WHERE strftime(datetime, '%H:%M') IN ('09:30', '13:00')),
m AS (
  SELECT b.symbol, b.exchange, b.datetime,
         CASE WHEN strftime(b.datetime, '%H:%M') = '09:31' AND a.a_volume IS NOT NULL
              THEN coalesce(b.volume, 0) + a.a_volume ELSE b.volume END AS volume,
         CASE WHEN strftime(b.datetime, '%H:%M') IN ('09:31', '13:01') AND a.a_open IS NOT NULL
              THEN a.a_open ELSE b.open_price END AS open_price,
         CASE WHEN strftime(b.datetime, '%H:%M') IN ('09:31', '13:01') AND a.a_open IS NOT NULL
              THEN greatest(b.high_price, a.a_open) ELSE b.high_price END AS high_price,
         CASE WHEN strftime(b.datetime, '%H:%M') IN ('09:31', '13:01') AND a.a_open IS NOT NULL
              THEN least(b.low_price, a.a_open) ELSE b.low_price END AS low_price,
         b.close_price,
         CASE WHEN strftime(b.datetime, '%H:%M') = '09:31' AND a.a_turnover IS NOT NULL
              THEN coalesce(b.turnover, 0) + a.a_turnover ELSE b.turnover END AS turnover
  FROM b LEFT JOIN a ON b.symbol = a.symbol AND b.exchange = a.exchange AND b.datetime = a.a_datetime
  WHERE strftime(b.datetime, '%H:%M') NOT IN ('09:30', '13:00')),
f AS (
  SELECT symbol, exchange, datetime,
         last_value(volume IGNORE NULLS) OVER w AS volume,
         last_value(open_price IGNORE NULLS) OVER w AS open_price,
         last_value(high_price IGNORE NULLS) OVER w AS high_price,
         last_value(low_price IGNORE NULLS) OVER w AS low_price,
         last_value(close_price IGNORE NULLS) OVER w AS close_price,
         last_value(turnover IGNORE NULLS) OVER w AS turnover
  FROM m
  WINDOW w AS (PARTITION BY symbol, exchange ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

_ALL_FEED_B = "WITH wanted_b AS (SELECT DISTINCT code FROM feed_b_minute), " + _MERGED_FEED_B.lstrip()[5:]

MERGE_SESSION_OPEN_SQL = _ALL_FEED_B + "SELECT * FROM m"

FORWARD_FILL_SQL = _ALL_FEED_B + "SELECT * FROM f"
