"""Jobs that maintain stored tables: each builds its table in a fresh place
under the shared folder and returns the table as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import codes
from barsmith.jobs import actions as ajobs
from barsmith.jobs import futures as fjobs
from barsmith.jobs import quality as qjobs
from barsmith.operators import bars as bar_ops
from barsmith.operators import futures as fut
from barsmith.operators import rolls, stores
from barsmith.plans import refresh
from barsmith.sources import feeds, tables


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return feeds.read_table(spark, root, name)


def _stored_union(spark: SparkSession, root: str) -> DataFrame:
    """Every stored bar dataset together: stock, continuous futures and contract daily."""
    fa, prods = _t(spark, root, "feed_a_minute"), _t(spark, root, "products")
    stock = stores.with_open_interest(bar_ops.normalize_stock_bars(fa))
    return (stock.unionByName(bar_ops.normalize_futures_bars(fa, prods))
            .unionByName(bar_ops.normalize_contract_daily(_t(spark, root, "contract_daily"), prods)))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored bar time per series and the day loads resume, plus a table-wide row."""
    return refresh.high_water_mark(_stored_union(spark, root)).select(
        "symbol", "exchange", "interval", "last_datetime", "resume_date")


def stored_symbols(spark: SparkSession, root: str, interval: str = "1m") -> DataFrame:
    """Distinct stored series of one interval."""
    return refresh.stored_symbols(_stored_union(spark, root), interval)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bar count and first and last time per series of the loaded stock bars."""
    return refresh.load_summary(stores.vendor_bars(_t(spark, root, "feed_a_minute"),
                                                   _t(spark, root, "universe_codes")))


def universe_diff(spark: SparkSession, root: str) -> DataFrame:
    """Stored stock codes against the wanted universe: kept, removed, added."""
    fa = _t(spark, root, "feed_a_minute").where(codes.is_stock_feed_a("order_book_id"))
    stored = fa.select(F.concat(codes.code_symbol("order_book_id"), F.lit("."),
                                codes.code_exchange("order_book_id")).alias("code")).distinct()
    wanted = _t(spark, root, "universe_codes").select(codes.universe_code("code").alias("code"))
    return refresh.universe_diff(stored, wanted)


def order_bars(spark: SparkSession, root: str) -> DataFrame:
    """The stored stock bars with each bar's position in its series' time order."""
    bars = stores.vendor_bars_by_day(_t(spark, root, "feed_a_minute"), _t(spark, root, "universe_codes"))
    return bar_ops.sequence_bars(bars).drop(bar_ops.DAY)


ORDER_BARS_SQL = qjobs._STORE1 + """
SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY datetime) AS seq FROM s1
"""


def read_sql_table(spark: SparkSession, root: str, sdate: str = "2024-03-01",
                   edate: str = "2024-03-31") -> DataFrame:
    """Scan a stored bar table with pushed predicates.

    The wanted stock bars are written to a partitioned bar table first; the
    scan then asks for minute bars of the universe stocks whose symbol ends
    in 1, 3 or 5 over a closed day range, reading only matching partitions.
    """
    name = _bars_table(spark, "vendor_bars")
    tables.append_bars(spark, name, qjobs.vendor_store(spark, root))
    series = refresh.wanted_series(_t(spark, root, "universe_codes")).where(F.col("symbol").rlike("[135]$"))
    return tables.scan_bars(spark, name, "1m", sdate, edate, series)


READ_SQL_TABLE_SQL = qjobs._STORE1 + """
SELECT * FROM s1
WHERE interval = '1m' AND regexp_matches(symbol, '[135]$')
  AND CAST(datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""


def _ledger_table(spark: SparkSession) -> str:
    name = tables.new_table_name(spark, "rolls")
    tables.create_table(spark, name, schemas.ROLLS)
    return name


def roll_history(spark: SparkSession, root: str) -> DataFrame:
    """Replay the roll decision over all trading days and write the roll ledger."""
    name = _ledger_table(spark)
    fjobs.roll_ledger(spark, root).select(*schemas.ROLL_COLUMNS).write.insertInto(name)
    return spark.table(name)


def roll_history_overseas(spark: SparkSession, root: str) -> DataFrame:
    """The overseas roll replay: full-size challengers, effective the same day."""
    name = _ledger_table(spark)
    fjobs.roll_ledger(spark, root, overseas=True).select(*schemas.ROLL_COLUMNS).write.insertInto(name)
    return spark.table(name)


def roll_step(spark: SparkSession, root: str, d: str | None = None) -> DataFrame:
    """Decide one trading day's rolls against the stored ledger and append them.

    The ledger is first replayed up to the day before ``d``; the day's events
    are appended by natural key, so rerunning a day adds nothing.
    """
    day = d or str(_t(spark, root, "contract_daily").agg(F.max("date")).first()[0])
    name = _ledger_table(spark)
    bars = fjobs._contract_bars(spark, root)
    cal = _t(spark, root, "trade_days")
    rolls.roll_history(bars, cal).where(F.col("book_closure_date") < F.lit(day).cast("date")) \
        .select(*schemas.ROLL_COLUMNS).write.insertInto(name)
    events = rolls.roll_step(bars, cal, spark.table(name), day)
    return tables.append_new_rows(events, name, ["order_book_id", "book_closure_date"])


def seed_rolls(spark: SparkSession, root: str, sdate: str = "2024-12-31") -> DataFrame:
    """Seed an empty roll ledger from the vendor's roll factors; returns the seed rows."""
    return seed_ledger(_ledger_table(spark), _t(spark, root, "futures_factors"), _t(spark, root, "products"), sdate)


def seed_ledger(ledger: str, futures_factors: DataFrame, products: DataFrame, sdate: str) -> DataFrame:
    """Append a starting event per product to the ledger that roll decisions
    read, unless it is there; returns the seeds with the vendor's cumulative factor."""
    seeds = fut.seed_rolls(futures_factors, products, sdate)
    own = {"create_date": F.lit(sdate).cast("date"), "close": F.lit(None).cast("double"),
           "from_contract": F.lit(None).cast("string"), "reason": F.lit("seed"),
           "remarks": codes.roll_remark(None, F.lit(None).cast("string"), "to_contract")}
    tables.append_new_rows(seeds.withColumns(own).select(*schemas.ROLL_COLUMNS), ledger, ["order_book_id", "book_closure_date"])
    stored = seeds.sparkSession.table(ledger).where(F.col("reason") == "seed")
    return (stored.join(seeds.select("order_book_id", "book_closure_date", "ex_cum_factor"), ["order_book_id", "book_closure_date"])
            .select("order_book_id", "ex_date", "book_closure_date", "ex_factor", F.col("ex_factor").alias("ex_factor_theory"),
                    "spread", "ex_cum_factor", "to_contract"))


def _bars_table(spark: SparkSession, label: str) -> str:
    name = tables.new_table_name(spark, label)
    tables.create_bars_table(spark, name)
    return name


def refresh_contract_daily(spark: SparkSession, root: str, sdate: str | None = None,
                           edate: str | None = None, excluded: list[str] | None = None) -> DataFrame:
    """Load listed contracts' daily bars for a range into an empty bars table."""
    name = _bars_table(spark, "contract_bars")
    refresh.refresh_contract_daily(spark, name, _t(spark, root, "contract_daily"),
                                   _t(spark, root, "contract_listings"), _t(spark, root, "products"),
                                   sdate, edate, excluded)
    return tables.read_bars(spark, name)


def refresh_feed_b_bars(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Build the feed B stock bar table from empty through the last feed day."""
    name = _bars_table(spark, "feed_b_bars")
    day = as_of or str(_t(spark, root, "feed_b_minute").agg(F.max(F.to_date("time"))).first()[0])
    refresh.refresh_feed_b_bars(spark, name, _t(spark, root, "feed_b_minute"), _t(spark, root, "universe_codes"),
                                _t(spark, root, "stock_factors"), _t(spark, root, "trade_days"), day)
    return tables.read_bars(spark, name)


def _raw_table(spark: SparkSession) -> str:
    name = tables.new_table_name(spark, "raw_bars")
    tables.create_series_table(spark, name, schemas.RAW_BARS, tables.BAR_PARTITIONS)
    return name


def refresh_raw_bars(spark: SparkSession, root: str) -> DataFrame:
    """Build the unadjusted stock bar table with factors from empty."""
    name = _raw_table(spark)
    refresh.refresh_raw_bars(spark, name, _t(spark, root, "feed_a_minute"), _t(spark, root, "universe_codes"),
                             _t(spark, root, "stock_factors"))
    return spark.table(name).select(*[f.name for f in schemas.RAW_BARS.fields])


def _adjusted_build(spark: SparkSession, root: str, as_of: str | None) -> tuple[str, str]:
    raw_name = _raw_table(spark)
    refresh.refresh_raw_bars(spark, raw_name, _t(spark, root, "feed_a_minute"),
                             _t(spark, root, "universe_codes"), _t(spark, root, "stock_factors"))
    day = as_of or str(_t(spark, root, "feed_a_minute").agg(F.max(F.to_date("datetime"))).first()[0])
    s1 = _bars_table(spark, "adjusted_bars")
    s2 = tables.new_table_name(spark, "adjusted_prices")
    tables.create_series_table(spark, s2, refresh.ADJUSTED_STORE2, ["month", "bucket"])
    refresh.refresh_adjusted_bars(spark, s1, s2, raw_name, _t(spark, root, "stock_factors"), day)
    return s1, s2


def refresh_adjusted_bars(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Build forward-adjusted stock bars from empty, as of the last feed day."""
    s1, _ = _adjusted_build(spark, root, as_of)
    return tables.read_bars(spark, s1)


def dual_write(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The adjusted bars as written to the second store, with its own columns."""
    _, s2 = _adjusted_build(spark, root, as_of)
    return spark.table(s2).select(*refresh.ADJUSTED_STORE2_COLUMNS)


def refresh_futures_bars(spark: SparkSession, root: str, now: str | None = None) -> DataFrame:
    """Build continuous futures minute bars from empty through the last feed day."""
    name = _bars_table(spark, "futures_bars")
    fa = _t(spark, root, "feed_a_minute")
    clock = now or str(fa.agg(F.max(F.to_date("datetime"))).first()[0]) + " 16:00:00"
    refresh.refresh_futures_bars(spark, name, fa, _t(spark, root, "products"),
                                 _t(spark, root, "futures_factors"), _t(spark, root, "trade_days"), clock)
    return tables.read_bars(spark, name)


def refresh_factor_ledger(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """Build the stock corporate-action ledger into empty tables; returns the ledger."""
    ledger = tables.new_table_name(spark, "ex_factors")
    tables.create_table(spark, ledger, schemas.EX_FACTORS)
    narrow = tables.new_table_name(spark, "ex_factors_narrow")
    tables.create_table(spark, narrow, refresh.NARROW_LEDGER)
    refresh.refresh_factor_ledger(spark, ledger, narrow, _t(spark, root, "stock_factors"),
                                  _t(spark, root, "dividends"), _t(spark, root, "splits"),
                                  _t(spark, root, "feed_a_minute"), as_of)
    return spark.table(ledger)


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create every stored table if absent, load it from the landed tables, and list
    them with their column and row counts. They are created again after the load,
    to show that existing ones are kept."""
    db = tables.new_table_name(spark, "schema").split(".")[1]
    specs = {
        "bars": (tables.BARS_TABLE, tables.BAR_PARTITIONS),
        "raw_bars": (schemas.RAW_BARS, None), "calendar": (schemas.CALENDAR, None),
        "ex_factors": (schemas.EX_FACTORS, None), "rolls": (schemas.ROLLS, None),
        "findings": (schemas.FINDINGS, None),
    }
    names = {label: f"{tables.DATABASE}.{db}_{label}" for label in specs}

    def create() -> None:
        for label, (schema, parts) in specs.items():
            tables.create_table(spark, names[label], schema, parts)

    create()
    tables.append_bars(spark, names["bars"], stores.vendor_bars(_t(spark, root, "feed_a_minute"),
                                                                _t(spark, root, "universe_codes")))
    loads = {
        "raw_bars": refresh_raw_bars, "calendar": lambda s, r: _t(s, r, "trade_days"),
        "ex_factors": refresh_factor_ledger, "rolls": roll_history, "findings": qjobs.audit_history,
    }
    for label, load in loads.items():
        tables.append_rows(load(spark, root), names[label], specs[label][0].fieldNames())
    create()
    rows = [(label, name, len(spark.table(name).columns), spark.table(name).count()) for label, name in names.items()]
    return spark.createDataFrame(rows, "table string, name string, columns int, rows long")


# Every stored bar dataset together, as SQL: stock and continuous futures
# minute bars from feed A (repeats kept) and contract daily bars.
_STORED_UNION = """
WITH p AS (SELECT DISTINCT product, exchange FROM products),
u AS (
  SELECT split_part(order_book_id, '.', 1) AS symbol,
         CASE WHEN order_book_id LIKE '%.XSHG' THEN 'SSE' ELSE 'SZSE' END AS exchange,
         datetime - INTERVAL 1 MINUTE AS datetime, '1m' AS interval
  FROM feed_a_minute WHERE order_book_id LIKE '%.XSHG' OR order_book_id LIKE '%.XSHE'
  UNION ALL
  SELECT p.product || '888', p.exchange, f.datetime - INTERVAL 1 MINUTE, '1m'
  FROM feed_a_minute f JOIN p ON upper(regexp_replace(f.order_book_id, '888$', '')) = upper(p.product)
  WHERE regexp_matches(f.order_book_id, '^[A-Za-z]+888$')
  UNION ALL
  SELECT c.order_book_id, p.exchange, CAST(c.date AS TIMESTAMP), 'd'
  FROM contract_daily c JOIN p ON upper(regexp_replace(c.order_book_id, '[0-9]', '', 'g')) = upper(p.product))
"""

HIGH_WATER_MARK_SQL = _STORED_UNION + """
SELECT symbol, exchange, interval, max(datetime) AS last_datetime, CAST(max(datetime) AS DATE) + 1 AS resume_date
FROM u GROUP BY 1, 2, 3
UNION ALL
SELECT NULL, NULL, NULL, max(datetime), CAST(max(datetime) AS DATE) + 1 FROM u
"""

STORED_SYMBOLS_SQL = _STORED_UNION + "SELECT DISTINCT symbol, exchange FROM u WHERE interval = '1m'"

LOAD_SUMMARY_SQL = qjobs._STORE1 + """
SELECT symbol, exchange, interval, count(*) AS bars, min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM s1 GROUP BY 1, 2, 3
"""

UNIVERSE_DIFF_SQL = """
WITH s AS (SELECT DISTINCT split_part(order_book_id, '.', 1) || '.'
                           || CASE WHEN order_book_id LIKE '%.XSHG' THEN 'SSE' ELSE 'SZSE' END AS code
           FROM feed_a_minute WHERE order_book_id LIKE '%.XSHG' OR order_book_id LIKE '%.XSHE'),
w AS (SELECT DISTINCT trim(code) AS code FROM universe_codes)
SELECT coalesce(s.code, w.code) AS code,
       CASE WHEN s.code IS NOT NULL AND w.code IS NOT NULL THEN 'kept'
            WHEN s.code IS NOT NULL THEN 'removed' ELSE 'added' END AS status
FROM s FULL OUTER JOIN w ON s.code = w.code
"""

SEED_ROLLS_SQL = """
WITH p AS (SELECT DISTINCT product, exchange FROM products),
ff AS (SELECT f.*, p.product, p.exchange FROM futures_factors f
       JOIN p ON upper(regexp_replace(f.underlying_symbol, '[0-9]', '', 'g')) = upper(p.product)
       WHERE f.ex_date <= DATE '2024-12-31'),
last AS (SELECT product, max(ex_date) AS ex_date FROM ff GROUP BY 1),
dom AS (SELECT ff.product, max(ff.dominant) AS to_contract FROM ff JOIN last USING (product, ex_date) GROUP BY 1),
agg AS (SELECT product, exchange,
               arg_max(ex_factor, ex_date) FILTER (WHERE adjust_method = 'ratio' AND ex_factor IS NOT NULL) AS ratio,
               arg_max(ex_factor, ex_date) FILTER (WHERE adjust_method = 'spread' AND ex_factor IS NOT NULL) AS spread,
               arg_max(ex_cum_factor, ex_date) FILTER (WHERE adjust_method = 'ratio') AS ex_cum_factor
        FROM ff GROUP BY 1, 2)
SELECT agg.product || '888.' || agg.exchange AS order_book_id, last.ex_date, last.ex_date AS book_closure_date,
       ratio AS ex_factor, ratio AS ex_factor_theory, spread, ex_cum_factor, dom.to_contract
FROM agg JOIN last USING (product) JOIN dom USING (product)
"""

REFRESH_CONTRACT_DAILY_SQL = """
WITH p AS (SELECT DISTINCT product, exchange FROM products),
c AS (SELECT DISTINCT * FROM contract_daily)
SELECT c.order_book_id AS symbol, p.exchange, CAST(c.date AS TIMESTAMP) AS datetime, 'd' AS interval, c.volume,
       c.open AS open_price, c.high AS high_price, c.low AS low_price, c.close AS close_price,
       c.total_turnover AS turnover, c.open_interest
FROM c JOIN p ON upper(regexp_replace(c.order_book_id, '[0-9]', '', 'g')) = upper(p.product)
WHERE EXISTS (SELECT 1 FROM contract_listings l WHERE l.contract = c.order_book_id
              AND l.listed_date <= c.date AND (l.delisted_date IS NULL OR c.date <= l.delisted_date))
"""


REFRESH_FACTOR_LEDGER_SQL = ajobs._ACTIONS_CTE + """
, v AS (SELECT order_book_id, ex_date, book_closure_date, max(ex_factor) AS ex_factor,
               max(ex_cum_factor) AS ex_cum_factor, max(ex_end_date) AS ex_end_date
        FROM stock_factors GROUP BY 1, 2, 3)
SELECT t.ex_date, t.order_book_id, t.book_closure_date, v.ex_cum_factor,
       coalesce(v.ex_end_date, DATE '2050-01-01') AS ex_end_date, v.ex_factor,
       CASE WHEN t.p <> 0 THEN t.close / t.p END AS ex_factor_theory, DATE '2024-12-31' AS create_date,
       t.cash, t.round_lot, t.split_coefficient_from, t.split_coefficient_to, t.close - t.p AS spread, t.close,
       NULL::VARCHAR AS remarks
FROM t JOIN v USING (order_book_id, ex_date, book_closure_date)
WHERE t.book_closure_date <= DATE '2024-12-31'
"""


ROLL_HISTORY_SQL = fjobs.roll_history_sql()

ROLL_HISTORY_OVERSEAS_SQL = fjobs.roll_history_sql(threshold=1.0, same_day=True)

ROLL_STEP_SQL = fjobs.roll_history_sql(then="""
SELECT * FROM ledger WHERE book_closure_date = (SELECT max(date) FROM contract_daily)
""")

# Built from empty through the last feed day, the feed B table is store 2.
REFRESH_FEED_B_BARS_SQL = qjobs._STORES + "SELECT * FROM s2"

REFRESH_FUTURES_BARS_SQL = """
WITH p AS (SELECT DISTINCT product, exchange FROM products),
f AS (SELECT * FROM feed_a_minute WHERE regexp_matches(order_book_id, '^[A-Za-z]+888$')
      QUALIFY row_number() OVER (PARTITION BY order_book_id, datetime ORDER BY received_at DESC) = 1)
SELECT p.product || '888' AS symbol, p.exchange, f.datetime - INTERVAL 1 MINUTE AS datetime, '1m' AS interval,
       f.volume, f.open AS open_price, f.high AS high_price, f.low AS low_price, f.close AS close_price,
       f.total_turnover AS turnover, f.open_interest
FROM f JOIN p ON upper(regexp_replace(f.order_book_id, '888$', '')) = upper(p.product)
"""

REFRESH_RAW_BARS_SQL = """
WITH u AS (SELECT DISTINCT trim(code) AS code FROM universe_codes),
w AS (SELECT replace(replace(code, '.SSE', '.XSHG'), '.SZSE', '.XSHE') AS id FROM u),
latest AS (SELECT * FROM feed_a_minute
           WHERE (order_book_id LIKE '%.XSHG' OR order_book_id LIKE '%.XSHE') AND order_book_id IN (SELECT id FROM w)
           QUALIFY row_number() OVER (PARTITION BY order_book_id, datetime ORDER BY received_at DESC) = 1),
ev AS (SELECT order_book_id, CAST(ex_date AS TIMESTAMP) + INTERVAL '9 hours 30 minutes' AS ex_dt,
              max(ex_factor) AS ex_factor
       FROM stock_factors GROUP BY 1, 2)
SELECT l.datetime - INTERVAL 1 MINUTE AS datetime,
       CAST(strftime(l.datetime - INTERVAL 1 MINUTE, '%Y%m%d') AS INTEGER) AS date,
       split_part(l.order_book_id, '.', 1) AS symbol,
       CASE WHEN l.order_book_id LIKE '%.XSHG' THEN 'SSE' ELSE 'SZSE' END AS exchange, '1m' AS interval,
       l.open AS open_price, l.high AS high_price, l.low AS low_price, l.close AS close_price,
       l.total_turnover AS turnover, l.volume, coalesce(ev.ex_factor, 1.0) AS ex_factor
FROM latest l LEFT JOIN ev ON l.order_book_id = ev.order_book_id AND l.datetime - INTERVAL 1 MINUTE = ev.ex_dt
"""

# Forward-adjusted wanted stock bars as of the last feed day, as SQL: running
# and total factor products per series, and the product of announced events
# whose ex-date lies after the series' last bar.
_ADJUSTED = """
WITH run_day AS (SELECT max(CAST(datetime AS DATE)) AS d FROM feed_a_minute),
u AS (SELECT DISTINCT trim(code) AS code FROM universe_codes),
w AS (SELECT replace(replace(code, '.SSE', '.XSHG'), '.SZSE', '.XSHE') AS id FROM u),
latest AS (SELECT * FROM feed_a_minute
           WHERE (order_book_id LIKE '%.XSHG' OR order_book_id LIKE '%.XSHE') AND order_book_id IN (SELECT id FROM w)
           QUALIFY row_number() OVER (PARTITION BY order_book_id, datetime ORDER BY received_at DESC) = 1),
ev AS (SELECT order_book_id, CAST(ex_date AS TIMESTAMP) + INTERVAL '9 hours 30 minutes' AS ex_dt,
              max(ex_factor) AS ex_factor
       FROM stock_factors GROUP BY 1, 2),
f AS (SELECT split_part(l.order_book_id, '.', 1) AS symbol,
             CASE WHEN l.order_book_id LIKE '%.XSHG' THEN 'SSE' ELSE 'SZSE' END AS exchange,
             l.datetime - INTERVAL 1 MINUTE AS datetime, l.volume, l.open AS open_price, l.high AS high_price,
             l.low AS low_price, l.close AS close_price, l.total_turnover AS turnover,
             coalesce(ev.ex_factor, 1.0) AS ex_factor
      FROM latest l LEFT JOIN ev ON l.order_book_id = ev.order_book_id AND l.datetime - INTERVAL 1 MINUTE = ev.ex_dt),
c AS (SELECT *, product(ex_factor) OVER (PARTITION BY symbol, exchange ORDER BY datetime
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             product(ex_factor) OVER (PARTITION BY symbol, exchange) AS total
      FROM f),
pend AS (SELECT e.symbol, e.exchange, product(e.ex_factor) AS ex_f
         FROM (SELECT split_part(order_book_id, '.', 1) AS symbol,
                      CASE split_part(order_book_id, '.', 2) WHEN 'XSHG' THEN 'SSE' WHEN 'SH' THEN 'SSE'
                           WHEN 'XSHE' THEN 'SZSE' WHEN 'SZ' THEN 'SZSE' ELSE '' END AS exchange,
                      ex_date, max(ex_factor) AS ex_factor
               FROM stock_factors WHERE book_closure_date <= (SELECT d FROM run_day) GROUP BY 1, 2, 3) e
         JOIN (SELECT symbol, exchange, max(datetime) AS last_dt FROM f GROUP BY 1, 2) lb USING (symbol, exchange)
         WHERE CAST(e.ex_date AS TIMESTAMP) + INTERVAL '9 hours 30 minutes' > lb.last_dt
         GROUP BY 1, 2),
adj AS (SELECT c.*, c.cum / c.total / coalesce(pend.ex_f, 1.0) AS factor
        FROM c LEFT JOIN pend USING (symbol, exchange))
"""

REFRESH_ADJUSTED_BARS_SQL = _ADJUSTED + """
SELECT symbol, exchange, datetime, '1m' AS interval, volume, open_price * factor AS open_price,
       high_price * factor AS high_price, low_price * factor AS low_price, close_price * factor AS close_price,
       turnover, 0.0 AS open_interest
FROM adj
"""

DUAL_WRITE_SQL = _ADJUSTED + """
SELECT datetime, CAST(strftime(datetime, '%Y%m%d') AS INTEGER) AS date, symbol, open_price * factor AS open_price,
       high_price * factor AS high_price, low_price * factor AS low_price, close_price * factor AS close_price,
       turnover, volume
FROM adj
"""
