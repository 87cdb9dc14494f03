"""Jobs on contract minute bars, the seeded roll ledger and returns across series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import codes
from barsmith.jobs import futures as fjobs
from barsmith.jobs import tables as tjobs
from barsmith.operators import calendar as cal
from barsmith.operators import backtest, contracts, returns, rolls, stores
from barsmith.session import fresh_dir, remove_dir
from barsmith.sources import feeds, tables
from barsmith.streaming import landing


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return feeds.read_table(spark, root, name)


def continuous_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Continuous futures minute bars stitched from contract minute bars by the replayed roll ledger."""
    return contracts.continuous_minute_bars(_t(spark, root, "contract_minute"), fjobs.roll_ledger(spark, root),
                                            _t(spark, root, "products"), _t(spark, root, "trade_days"))


_MINUTES = """
mins AS (SELECT DISTINCT ON (order_book_id, datetime) *, datetime - INTERVAL 1 MINUTE AS s FROM contract_minute),
days AS (SELECT CAST(datetime AS DATE) AS day FROM trade_days),
tmin AS (SELECT mins.*, CASE WHEN hour(s) >= 20 THEN (SELECT min(day) FROM days WHERE day > CAST(s AS DATE))
                             WHEN hour(s) < 8 THEN (SELECT min(day) FROM days WHERE day > CAST(s AS DATE) - 1)
                             ELSE CAST(s AS DATE) END AS t FROM mins)
"""

CONTINUOUS_MINUTE_BARS_SQL = fjobs.roll_history_sql(then=", " + _MINUTES + """
, prods AS (SELECT DISTINCT ON (product) product, exchange FROM products),
b AS (SELECT p.product, p.exchange, tmin.* FROM tmin JOIN prods p ON upper(p.product) = upper(regexp_replace(order_book_id, '[0-9]', '', 'g'))),
r AS (SELECT b.*, (SELECT max(ex_date) FROM ledger l WHERE l.order_book_id = b.product || '888.' || b.exchange AND l.ex_date <= b.t) AS ex FROM b)
SELECT r.product || '888' AS symbol, r.exchange, s AS datetime, '1m' AS interval, volume, open * f AS open_price, high * f AS high_price,
       low * f AS low_price, r.close * f AS close_price, total_turnover AS turnover, open_interest, r.order_book_id AS contract, f AS factor
FROM r JOIN ledger l ON l.order_book_id = r.product || '888.' || r.exchange AND l.ex_date = r.ex AND l.to_contract = r.order_book_id,
LATERAL (SELECT 1 / coalesce(product(coalesce(k.ex_factor, 1.0)), 1.0) AS f FROM ledger k
         WHERE k.order_book_id = r.product || '888.' || r.exchange AND k.ex_date > r.t) factors
""")


def check_contract_days(spark: SparkSession, root: str) -> DataFrame:
    """Contract-days whose minute bars don't add up to the daily bar."""
    return contracts.check_contract_days(_t(spark, root, "contract_minute"), _t(spark, root, "contract_daily"), _t(spark, root, "trade_days"))


CHECK_CONTRACT_DAYS_SQL = "WITH " + _MINUTES + """
, m AS (SELECT order_book_id, t AS date, arg_min(open, s) AS open, max(high) AS high, min(low) AS low, arg_max(close, s) AS close,
               sum(volume) AS volume FROM tmin GROUP BY ALL),
d AS (SELECT DISTINCT ON (order_book_id, date) order_book_id, date, open, high, low, close, volume FROM contract_daily
      WHERE date >= (SELECT min(date) FROM m)),
mu AS (UNPIVOT m ON open, high, low, close, volume INTO NAME field VALUE v),
du AS (UNPIVOT d ON open, high, low, close, volume INTO NAME field VALUE v)
SELECT order_book_id, date, field, mu.v AS minute_value, du.v AS daily_value FROM mu JOIN du USING (order_book_id, date, field)
WHERE abs(mu.v - du.v) > CASE field WHEN 'volume' THEN 0 ELSE 0.005 END
UNION ALL
SELECT order_book_id, date, 'row', NULL, NULL FROM (SELECT order_book_id, date FROM m EXCEPT SELECT order_book_id, date FROM d)
UNION ALL
SELECT order_book_id, date, 'row', NULL, NULL
FROM (SELECT order_book_id, date FROM d WHERE volume <> 0 EXCEPT SELECT order_book_id, date FROM m)
"""


def extend_roll_ledger(spark: SparkSession, root: str, ledger: str, sdate: str, until: str | None = None) -> DataFrame:
    """Seed a stored ledger as of ``sdate`` where seeds are missing, and add the events of all
    later trading days that it lacks. Returns the ledger."""
    tjobs.seed_ledger(ledger, _t(spark, root, "futures_factors"), _t(spark, root, "products"), sdate)
    bars = fjobs._contract_bars(spark, root)
    events = rolls.continue_ledger(bars, _t(spark, root, "trade_days"), spark.table(ledger), sdate, until)
    tables.append_new_rows(events, ledger, ["order_book_id", "book_closure_date"])
    return spark.table(ledger)


def roll_ledger(spark: SparkSession, root: str, sdate: str | None = None) -> DataFrame:
    """The roll ledger from the vendor's seeds as of ``sdate`` (by default its first ex-date)
    through the last day with contract bars."""
    start = sdate or str(_t(spark, root, "futures_factors").agg(F.min("ex_date")).first()[0])
    return extend_roll_ledger(spark, root, tjobs._ledger_table(spark), start).select(*schemas.ROLL_COLUMNS)


def _adjusted_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Forward-adjusted stock minute bars on trading days."""
    fa, key = _t(spark, root, "feed_a_minute"), ["order_book_id", "ex_date"]
    # Of an event delivered with several factors the smallest counts.
    events = _t(spark, root, "stock_factors")
    least = events.groupBy(*key).agg(F.min_by(F.struct("*"), F.struct("ex_factor", "ex_cum_factor")).alias("e")).select("e.*")
    as_of = str(fa.agg(F.max(F.to_date("datetime"))).first()[0])
    bars = stores.adjusted_bars(fa, _t(spark, root, "universe_codes"), least, as_of)
    days = F.broadcast(cal.calendar_days(_t(spark, root, "trade_days")).select("day"))
    return bars.join(days, F.to_date("datetime") == F.col("day"), "left_semi")


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlations of daily returns between all adjusted stocks and continuous futures."""
    stocks = (_adjusted_stocks(spark, root).where("close_price IS NOT NULL").groupBy(F.concat_ws(".", "symbol", "exchange").alias("id"), F.to_date("datetime").alias("date"))
              .agg(F.max_by("close_price", "datetime").alias("close")))
    exchanges = F.broadcast(_t(spark, root, "products").dropDuplicates(["product"]).select("product", "exchange"))
    futures = (fjobs.continuous_series(spark, root).join(exchanges, "product")
               .select(codes.continuous_vt_symbol("product", "exchange").alias("id"), "date", F.col("ratio_close").alias("close")))
    days = F.broadcast(cal.calendar_days(_t(spark, root, "trade_days")).select(F.col("day").alias("date")))
    return returns.correlations(returns.daily_returns(stocks.unionByName(futures).join(days, "date", "left_semi")))


def backtest_crossover(spark: SparkSession, root: str) -> DataFrame:
    """Moving-average crossovers on the minute bars of all adjusted stocks and continuous futures."""
    bars = _adjusted_stocks(spark, root).unionByName(continuous_minute_bars(spark, root).select(*schemas.BAR_COLUMNS))
    return backtest.crossover(bars.select(F.concat_ws(".", "symbol", "exchange").alias("id"), "datetime", F.col("close_price").alias("close")))


def stream_contract_daily(spark: SparkSession, root: str, landings: int = 4) -> DataFrame:
    """Contract daily bars landed as files of whole product-days and read back as a stream,
    which stops after each landing and goes on from its checkpoint."""
    daily = _t(spark, root, "contract_daily")
    folder, checkpoint = fresh_dir(spark, "daily-landing"), fresh_dir(spark, "daily-checkpoint")
    name = tables.new_table_name(spark, "landed_daily")
    tables.create_table(spark, name, landing.LANDED)
    for number, (first, last) in enumerate(landing.date_ranges(daily, landings), 1):
        landing.land_days(daily.where(F.col("date").between(first, last)), folder, number)
        landing.run_daily_stream(spark, folder, name, checkpoint)
    for made in (folder, checkpoint):
        remove_dir(spark, made)
    return spark.table(name)
