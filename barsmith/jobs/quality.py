"""Data-quality jobs over the stored stock bars (feed A as store 1, feed B as
store 2), the continuous futures bars and the trade ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.jobs import actions as actions_jobs
from barsmith.jobs import stocks as stock_jobs
from barsmith.operators import quality, stores
from barsmith.sources import feeds


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return feeds.read_table(spark, root, name)


def vendor_store(spark: SparkSession, root: str) -> DataFrame:
    """Store 1: wanted feed A stock bars, latest delivery, labelled by bar start."""
    return stores.vendor_bars(_t(spark, root, "feed_a_minute"), _t(spark, root, "universe_codes"))


def feed_b_store(spark: SparkSession, root: str) -> DataFrame:
    """Store 2: wanted feed B stock bars, auction bars merged, gaps filled, labelled by bar start."""
    return stores.feed_b_bars(_t(spark, root, "feed_b_minute"), _t(spark, root, "universe_codes"))


# Store 1 as SQL: wanted feed A stock bars, latest delivery, bar start.
_STORE1 = """
WITH u AS (SELECT DISTINCT trim(code) AS code FROM universe_codes),
w AS (SELECT replace(replace(code, '.SSE', '.XSHG'), '.SZSE', '.XSHE') AS id FROM u),
s1 AS (
  SELECT split_part(order_book_id, '.', 1) AS symbol,
         CASE WHEN order_book_id LIKE '%.XSHG' THEN 'SSE' ELSE 'SZSE' END AS exchange,
         datetime - INTERVAL 1 MINUTE AS datetime, '1m' AS interval, volume,
         open AS open_price, high AS high_price, low AS low_price, close AS close_price,
         total_turnover AS turnover, 0.0 AS open_interest
  FROM feed_a_minute
  WHERE (order_book_id LIKE '%.XSHG' OR order_book_id LIKE '%.XSHE') AND order_book_id IN (SELECT id FROM w)
  QUALIFY row_number() OVER (PARTITION BY order_book_id, datetime ORDER BY received_at DESC) = 1)
"""


def check_missing_symbols(spark: SparkSession, root: str, day: str = "2024-12-31") -> DataFrame:
    """Universe stocks without a bar on the audited day."""
    return quality.check_missing_symbols(vendor_store(spark, root), _t(spark, root, "universe_codes"), day)


CHECK_MISSING_SYMBOLS_SQL = _STORE1 + """
SELECT 'missing_symbol' AS check_name, split_part(code, '.', 1) AS symbol, split_part(code, '.', 2) AS exchange,
       20241231 AS date, NULL::TIMESTAMP AS datetime, 0.0 AS observed, 240.0 AS expected
FROM u WHERE NOT EXISTS (SELECT 1 FROM s1 WHERE s1.symbol = split_part(code, '.', 1)
                         AND s1.exchange = split_part(code, '.', 2) AND CAST(s1.datetime AS DATE) = DATE '2024-12-31')
"""


def check_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Bars on non-trading days and trading days without bars, per stock."""
    return quality.check_calendar(vendor_store(spark, root), _t(spark, root, "trade_days"))


CHECK_CALENDAR_SQL = _STORE1 + """
, c AS (SELECT symbol, exchange, CAST(datetime AS DATE) AS day, count(*) AS n FROM s1 GROUP BY 1, 2, 3),
t AS (SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day FROM trade_days),
sp AS (SELECT symbol, exchange, min(day) AS lo, max(day) AS hi FROM c GROUP BY 1, 2)
SELECT 'non_trading_day' AS check_name, symbol, exchange, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date,
       NULL::TIMESTAMP AS datetime, CAST(n AS DOUBLE) AS observed, 0.0 AS expected
FROM c WHERE day NOT IN (SELECT day FROM t)
UNION ALL
SELECT 'missing_day', sp.symbol, sp.exchange, CAST(strftime(t.day, '%Y%m%d') AS INTEGER), NULL, 0.0, 240.0
FROM sp JOIN t ON t.day BETWEEN sp.lo AND sp.hi
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.symbol = sp.symbol AND c.exchange = sp.exchange AND c.day = t.day)
"""


def check_bar_count(spark: SparkSession, root: str) -> DataFrame:
    """Stock symbol-days whose bar count is not 240."""
    return quality.check_bar_count(vendor_store(spark, root))


CHECK_BAR_COUNT_SQL = _STORE1 + """
SELECT 'bar_count' AS check_name, symbol, exchange, CAST(strftime(datetime, '%Y%m%d') AS INTEGER) AS date,
       NULL::TIMESTAMP AS datetime, CAST(count(*) AS DOUBLE) AS observed, 240.0 AS expected
FROM s1 GROUP BY symbol, exchange, CAST(strftime(datetime, '%Y%m%d') AS INTEGER) HAVING count(*) <> 240
"""


def check_zero_price(spark: SparkSession, root: str) -> DataFrame:
    """Per stock-day count of bars with a zero or missing price."""
    return quality.check_zero_price(vendor_store(spark, root))


CHECK_ZERO_PRICE_SQL = _STORE1 + """
SELECT 'zero_price' AS check_name, symbol, exchange, CAST(strftime(datetime, '%Y%m%d') AS INTEGER) AS date,
       NULL::TIMESTAMP AS datetime,
       CAST(count_if(coalesce(open_price, 0) = 0 OR coalesce(high_price, 0) = 0
                     OR coalesce(low_price, 0) = 0 OR coalesce(close_price, 0) = 0) AS DOUBLE) AS observed,
       0.0 AS expected
FROM s1 GROUP BY 2, 3, 4 HAVING observed > 0
"""


def check_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Bars where feed A and feed B stores disagree by a cent or more in total."""
    return quality.check_price_gap(vendor_store(spark, root), feed_b_store(spark, root))


def resample_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly, daily and weekly stock bars from the stored minute bars."""
    return quality.resample_bars(vendor_store(spark, root))


RESAMPLE_BARS_SQL = _STORE1 + """
, x AS (
  SELECT *, '1h' AS iv, date_trunc('hour', datetime) AS bucket FROM s1
  UNION ALL SELECT *, 'd', date_trunc('day', datetime) FROM s1
  UNION ALL SELECT *, 'w', date_trunc('week', datetime) FROM s1)
SELECT symbol, exchange, iv AS interval, bucket AS datetime,
       arg_min(open_price, datetime) FILTER (WHERE open_price IS NOT NULL) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, datetime) FILTER (WHERE close_price IS NOT NULL) AS close_price,
       sum(volume) AS volume, sum(turnover) AS turnover, count(*) AS bars
FROM x GROUP BY 1, 2, 3, 4
"""


def check_session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Continuous futures trading days whose bar count differs from the sessions' length."""
    bars = stores.futures_bars(_t(spark, root, "feed_a_minute"), _t(spark, root, "products"))
    return quality.check_session_counts(bars, _t(spark, root, "products"), _t(spark, root, "trade_days"))


def check_suspect_bars(spark: SparkSession, root: str, max_ratio: float = 1.2) -> DataFrame:
    """Zero-volume stock bars and closes jumping beyond a ratio from the previous close."""
    bars = stores.vendor_bars_by_day(_t(spark, root, "feed_a_minute"), _t(spark, root, "universe_codes"))
    return quality.check_suspect_bars(bars, max_ratio)


def reconcile_bars(spark: SparkSession, root: str) -> DataFrame:
    """Field-by-field comparison of the feed A and feed B stock bar stores."""
    return quality.reconcile_bars(vendor_store(spark, root), feed_b_store(spark, root))


def check_ticks(spark: SparkSession, root: str, expected: int = 1) -> DataFrame:
    """Audit of trade ticks: thin minutes, bad prices, off-session prints, missing days."""
    return quality.check_ticks(_t(spark, root, "ticks"), _t(spark, root, "trade_days"), expected)


def audit_daily(spark: SparkSession, root: str, today: str = "2024-12-31") -> DataFrame:
    """One-day audit of the stock bar stores for the trading day before ``today``."""
    return quality.audit_daily(vendor_store(spark, root), feed_b_store(spark, root),
                               _t(spark, root, "universe_codes"), _t(spark, root, "trade_days"), today)


def audit_history(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history audit of the stock bar stores."""
    return quality.audit_history(vendor_store(spark, root), feed_b_store(spark, root),
                                 _t(spark, root, "trade_days"))


def audit_report(spark: SparkSession, root: str, today: str = "2024-12-31") -> DataFrame:
    """The daily and whole-history audits of the stock bar stores as one findings table."""
    return quality.audit_report(vendor_store(spark, root), feed_b_store(spark, root),
                                _t(spark, root, "universe_codes"), _t(spark, root, "trade_days"), today)


def check_factor_drift(spark: SparkSession, root: str, tolerance: float = quality.FACTOR_TOLERANCE) -> DataFrame:
    """Vendor stock factors disagreeing with the factor recomputed from dividends, splits and close."""
    return quality.check_factor_drift(_t(spark, root, "stock_factors"), _t(spark, root, "dividends"),
                                      _t(spark, root, "splits"), _t(spark, root, "feed_a_minute"), tolerance)


CHECK_FACTOR_DRIFT_SQL = actions_jobs._ACTIONS_CTE + """
, v AS (SELECT DISTINCT order_book_id, ex_date, book_closure_date, ex_factor FROM stock_factors),
x AS (SELECT v.*, CASE WHEN t.p <> 0 THEN t.close / t.p END AS theory
      FROM v JOIN t USING (order_book_id, ex_date, book_closure_date))
SELECT CASE WHEN theory IS NULL THEN 'factor_unverified' ELSE 'factor_drift' END AS check_name,
       split_part(order_book_id, '.', 1) AS symbol,
       CASE WHEN order_book_id LIKE '%.XSHG' OR order_book_id LIKE '%.SH' THEN 'SSE'
            WHEN order_book_id LIKE '%.XSHE' OR order_book_id LIKE '%.SZ' THEN 'SZSE' ELSE '' END AS exchange,
       CAST(strftime(ex_date, '%Y%m%d') AS INTEGER) AS date, NULL::TIMESTAMP AS datetime,
       ex_factor AS observed, theory AS expected
FROM x WHERE theory IS NULL OR abs(ex_factor / theory - 1) > 0.005
"""


CHECK_TICKS_SQL = """
WITH t AS (SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY ts) = 1),
cal AS (SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day FROM trade_days),
x AS (
  SELECT split_part(symbol, '.', 1) AS symbol,
         CASE WHEN symbol LIKE '%.XSHG' OR symbol LIKE '%.SH' THEN 'SSE'
              WHEN symbol LIKE '%.XSHE' OR symbol LIKE '%.SZ' THEN 'SZSE' ELSE '' END AS exchange,
         ts, price, date_trunc('minute', ts) AS minute, CAST(ts AS DATE) AS day,
         hour(ts) * 60 + minute(ts) AS mod
  FROM t),
spans AS (SELECT symbol, exchange, min(day) AS lo, max(day) AS hi FROM x GROUP BY 1, 2),
sd AS (SELECT s.symbol, s.exchange, c.day FROM spans s JOIN cal c ON c.day BETWEEN s.lo AND s.hi),
mins AS (SELECT m FROM range(570, 690) r(m) UNION ALL SELECT m FROM range(780, 900) r(m)),
grid AS (SELECT sd.symbol, sd.exchange, sd.day, CAST(sd.day AS TIMESTAMP) + to_minutes(m) AS minute FROM sd, mins),
cnt AS (SELECT symbol, exchange, minute, count(*) AS n FROM x GROUP BY 1, 2, 3)
SELECT 'few_ticks' AS check_name, g.symbol, g.exchange, CAST(strftime(g.day, '%Y%m%d') AS INTEGER) AS date,
       g.minute AS datetime, CAST(coalesce(c.n, 0) AS DOUBLE) AS observed, 1.0 AS expected
FROM grid g LEFT JOIN cnt c ON g.symbol = c.symbol AND g.exchange = c.exchange AND g.minute = c.minute
WHERE coalesce(c.n, 0) < 1
UNION ALL
SELECT 'bad_price', symbol, exchange, CAST(strftime(day, '%Y%m%d') AS INTEGER), ts, price, NULL
FROM x WHERE price IS NULL OR price <= 0
UNION ALL
SELECT 'off_session', symbol, exchange, CAST(strftime(day, '%Y%m%d') AS INTEGER), ts, price, NULL
FROM x WHERE NOT ((mod >= 570 AND mod < 690) OR (mod >= 780 AND mod < 900)) OR day NOT IN (SELECT day FROM cal)
UNION ALL
SELECT 'missing_day', symbol, exchange, CAST(strftime(day, '%Y%m%d') AS INTEGER), NULL, 0.0, 1.0
FROM sd WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.symbol = sd.symbol AND x.exchange = sd.exchange AND x.day = sd.day)
"""


# Store 2 as SQL: wanted feed B bars merged, filled and labelled by bar start,
# next to store 1.
_STORES = _STORE1 + """, wanted_b AS (
  SELECT DISTINCT CASE WHEN code LIKE '%.SSE' THEN replace(code, '.SSE', '.SH')
                       WHEN code LIKE '%.SZSE' THEN replace(code, '.SZSE', '.SZ') ELSE code END AS code
  FROM (SELECT trim(code) AS code FROM universe_codes)), """ + stock_jobs._MERGED_FEED_B.lstrip()[5:] + """
, s2 AS (SELECT symbol, exchange, datetime - INTERVAL 1 MINUTE AS datetime, '1m' AS interval, volume, open_price,
                high_price, low_price, close_price, turnover, 0.0 AS open_interest FROM f)
"""

CHECK_PRICE_GAP_SQL = _STORES + """
, g AS (SELECT s1.symbol, s1.exchange, s1.datetime,
               coalesce(s1.open_price - s2.open_price, 0) + coalesce(s1.high_price - s2.high_price, 0)
               + coalesce(s1.low_price - s2.low_price, 0) + coalesce(s1.close_price - s2.close_price, 0) AS gap
        FROM s1 JOIN s2 USING (symbol, exchange, datetime, interval))
SELECT 'price_gap' AS check_name, symbol, exchange, CAST(strftime(datetime, '%Y%m%d') AS INTEGER) AS date,
       datetime, gap AS observed, 0.0 AS expected
FROM g WHERE abs(round(gap, 6)) >= 0.01
"""


AUDIT_HISTORY_SQL = " UNION ALL ".join(
    f"({q})" for q in [CHECK_CALENDAR_SQL, CHECK_BAR_COUNT_SQL, CHECK_ZERO_PRICE_SQL, CHECK_PRICE_GAP_SQL])


CHECK_SUSPECT_BARS_SQL = _STORE1 + """
, v AS (SELECT *, last_value(CASE WHEN close_price <> 0 THEN close_price END IGNORE NULLS) OVER (
          PARTITION BY symbol, exchange ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
        FROM s1)
SELECT 'zero_volume' AS check_name, symbol, exchange, CAST(strftime(datetime, '%Y%m%d') AS INTEGER) AS date,
       datetime, 0.0 AS observed, NULL::DOUBLE AS expected
FROM s1 WHERE volume = 0
UNION ALL
SELECT 'price_jump', symbol, exchange, CAST(strftime(datetime, '%Y%m%d') AS INTEGER), datetime,
       close_price / prev, 1.2
FROM v WHERE close_price IS NOT NULL AND close_price <> 0 AND prev IS NOT NULL
         AND (close_price / prev > 1.2 OR close_price / prev < 1.0 / 1.2)
"""


def _reconcile_sql() -> str:
    """Reconciliation of the two stores as SQL, one line per field of ``RECONCILE_FIELDS``."""
    cols = [c for c, _ in quality.RECONCILE_FIELDS]
    pairs = ", ".join(f"a.{c} AS l_{c}, b.{c} AS r_{c}" for c in cols)
    lines = [f"""SELECT symbol, exchange, datetime, '{c}' AS field, l_{c} AS "left", r_{c} AS "right" FROM j
WHERE NOT one_sided AND ((l_{c} IS NULL) <> (r_{c} IS NULL) OR abs(l_{c} - r_{c}) > {tol})"""
             for c, tol in quality.RECONCILE_FIELDS]
    return _STORES + f"""
, j AS (SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.exchange, b.exchange) AS exchange,
               coalesce(a.datetime, b.datetime) AS datetime, a.symbol IS NULL OR b.symbol IS NULL AS one_sided, {pairs}
        FROM s1 a FULL OUTER JOIN s2 b ON a.symbol = b.symbol AND a.exchange = b.exchange
             AND a.datetime = b.datetime AND a.interval = b.interval)
SELECT symbol, exchange, datetime, 'row' AS field, l_close_price AS "left", r_close_price AS "right" FROM j
WHERE one_sided
UNION ALL
""" + "\nUNION ALL\n".join(lines)


RECONCILE_BARS_SQL = _reconcile_sql()


CHECK_SESSION_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT product, exchange, sessions FROM products),
f AS (SELECT * FROM feed_a_minute WHERE regexp_matches(order_book_id, '^[A-Za-z]+888$')
      QUALIFY row_number() OVER (PARTITION BY order_book_id, datetime ORDER BY received_at DESC) = 1),
b AS (SELECT p.product || '888' AS symbol, p.exchange, f.datetime - INTERVAL 1 MINUTE AS datetime,
             list_sum(list_transform(p.sessions, lambda s: s.end_minute - s.start_minute)) AS expected
      FROM f JOIN p ON upper(regexp_replace(f.order_book_id, '888$', '')) = upper(p.product)),
cal AS (SELECT strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS d FROM trade_days),
t AS (SELECT *, hour(datetime) * 60 + minute(datetime) AS mod, CAST(datetime AS DATE) AS day FROM b),
td AS (SELECT symbol, exchange, expected,
              CASE WHEN mod >= 1200 THEN (SELECT min(d) FROM cal WHERE cal.d > t.day)
                   WHEN mod < 480 THEN (SELECT min(d) FROM cal WHERE cal.d > t.day - 1)
                   ELSE day END AS trading_day
       FROM t)
SELECT 'session_count' AS check_name, symbol, exchange, CAST(strftime(trading_day, '%Y%m%d') AS INTEGER) AS date,
       NULL::TIMESTAMP AS datetime, CAST(count(*) AS DOUBLE) AS observed, CAST(any_value(expected) AS DOUBLE) AS expected
FROM td GROUP BY symbol, exchange, trading_day HAVING count(*) <> any_value(expected)
"""


AUDIT_DAILY_SQL = _STORES + """
, prev AS (SELECT max(strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE) AS d FROM trade_days
           WHERE strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE < DATE '2024-12-31'),
day1 AS (SELECT * FROM s1 WHERE CAST(datetime AS DATE) = (SELECT d FROM prev)),
day2 AS (SELECT * FROM s2 WHERE CAST(datetime AS DATE) = (SELECT d FROM prev)),
k AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS key FROM prev),
cnt AS (SELECT count(*) AS n FROM day1),
wu AS (SELECT DISTINCT split_part(code, '.', 1) AS symbol,
              CASE WHEN instr(code, '.') > 0 THEN substr(code, instr(code, '.') + 1) ELSE '' END AS exchange
       FROM (SELECT DISTINCT trim(code) AS code FROM universe_codes)),
g AS (SELECT day1.symbol, day1.exchange, day1.datetime,
             coalesce(day1.open_price - day2.open_price, 0) + coalesce(day1.high_price - day2.high_price, 0)
             + coalesce(day1.low_price - day2.low_price, 0) + coalesce(day1.close_price - day2.close_price, 0) AS gap
      FROM day1 JOIN day2 USING (symbol, exchange, datetime, interval))
SELECT 'not_updated' AS check_name, NULL AS symbol, NULL AS exchange, (SELECT key FROM k) AS date,
       NULL::TIMESTAMP AS datetime, 0.0 AS observed, NULL::DOUBLE AS expected
FROM cnt WHERE n = 0
UNION ALL
SELECT 'missing_symbol', symbol, exchange, (SELECT key FROM k), NULL, 0.0, 240.0 FROM wu
WHERE (SELECT n FROM cnt) > 0
  AND NOT EXISTS (SELECT 1 FROM day1 WHERE day1.symbol = wu.symbol AND day1.exchange = wu.exchange)
UNION ALL
SELECT 'bar_count', symbol, exchange, CAST(strftime(CAST(datetime AS DATE), '%Y%m%d') AS INTEGER), NULL,
       count(*), 240.0
FROM day1 GROUP BY symbol, exchange, CAST(datetime AS DATE) HAVING count(*) <> 240
UNION ALL
SELECT 'zero_price', NULL, NULL, (SELECT key FROM k), NULL, z, 0.0
FROM (SELECT count(*) FILTER (WHERE open_price IS NULL OR open_price = 0 OR high_price IS NULL OR high_price = 0
                              OR low_price IS NULL OR low_price = 0 OR close_price IS NULL OR close_price = 0) AS z
      FROM day1) WHERE z > 0
UNION ALL
SELECT 'price_gap', symbol, exchange, CAST(strftime(datetime, '%Y%m%d') AS INTEGER), datetime, gap, 0.0
FROM g WHERE abs(round(gap, 6)) >= 0.01
"""

AUDIT_REPORT_SQL = (f"SELECT 'daily' AS scope, * FROM ({AUDIT_DAILY_SQL}) d UNION ALL "
                    f"SELECT 'history' AS scope, * FROM ({AUDIT_HISTORY_SQL}) h")


def consolidate_bars(spark: SparkSession, root: str) -> DataFrame:
    """One best stock minute-bar table from both feeds, each bar from one of them."""
    return stores.consolidated_bars(_t(spark, root, "feed_a_minute"), _t(spark, root, "feed_b_minute"),
                                    _t(spark, root, "universe_codes"), _t(spark, root, "trade_days"))


CONSOLIDATE_BARS_SQL = _STORES + """
, alls AS (
  SELECT 'A' AS source, symbol, exchange, datetime, volume, open_price, high_price, low_price, close_price, turnover FROM s1
  UNION ALL
  SELECT 'B', symbol, exchange, datetime - INTERVAL 1 MINUTE, volume, open_price, high_price, low_price, close_price, turnover FROM m)
SELECT symbol, exchange, datetime, '1m' AS interval, volume, open_price, high_price, low_price, close_price, turnover,
       0.0 AS open_interest, source
FROM alls
WHERE open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0
  AND CAST(datetime AS DATE) IN (SELECT CAST(datetime AS DATE) FROM trade_days)
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, datetime ORDER BY source) = 1
"""


def tick_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stock minute bars built from trade prints."""
    return stores.tick_bars(_t(spark, root, "ticks"), _t(spark, root, "trade_days"), quality.SESSION_MINUTES)


TICK_BARS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (trade_id) *, date_trunc('minute', ts) AS datetime FROM ticks
  WHERE price > 0 AND CAST(ts AS DATE) IN (SELECT CAST(datetime AS DATE) FROM trade_days)
    AND (strftime(ts, '%H:%M') BETWEEN '09:30' AND '11:29' OR strftime(ts, '%H:%M') BETWEEN '13:00' AND '14:59'))
SELECT split_part(symbol, '.', 1) AS symbol,
       CASE WHEN symbol LIKE '%.XSHG' THEN 'SSE' WHEN symbol LIKE '%.XSHE' THEN 'SZSE' ELSE '' END AS exchange,
       datetime, '1m' AS interval, CAST(sum(qty) AS DOUBLE) AS volume, arg_min(price, (ts, trade_id)) AS open_price,
       max(price) AS high_price, min(price) AS low_price, arg_max(price, (ts, trade_id)) AS close_price,
       sum(price * qty) AS turnover, 0.0 AS open_interest, count(*) AS trades
FROM t GROUP BY t.symbol, datetime
"""
