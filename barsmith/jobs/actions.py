"""Corporate-action jobs: the factor events joined to dividends, splits and
record-date closes, the theoretical factor, and the ledger built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import actions
from barsmith.sources import feeds


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return feeds.read_table(spark, root, name)


def join_corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor factor event with its same-day cash dividends and split."""
    events = _t(spark, root, "stock_factors").select(*actions.EVENT_KEY).distinct()
    out = actions.join_corporate_actions(events, _t(spark, root, "dividends"), _t(spark, root, "splits"))
    return out.select(*actions.EVENT_KEY, "cash", "round_lot", "split_coefficient_from",
                      "split_coefficient_to", "record_date")


_ACTIONS_CTE = """
WITH e AS (SELECT DISTINCT order_book_id, ex_date, book_closure_date FROM stock_factors),
dv AS (SELECT order_book_id, ex_dividend_date AS ex_date, sum(dividend_cash_before_tax) AS cash,
              max(round_lot) AS round_lot, max(book_closure_date) AS drd
       FROM dividends GROUP BY 1, 2),
sp AS (SELECT order_book_id, ex_dividend_date AS ex_date, max(split_coefficient_from) AS sf,
              max(split_coefficient_to) AS st, max(book_closure_date) AS srd
       FROM splits GROUP BY 1, 2),
a AS (SELECT e.order_book_id, e.ex_date, e.book_closure_date, coalesce(dv.cash, 0.0) AS cash,
             coalesce(dv.round_lot, 10) AS round_lot, coalesce(sp.sf, 1.0) AS split_coefficient_from,
             coalesce(sp.st, 1.0) AS split_coefficient_to,
             coalesce(dv.drd, sp.srd, e.book_closure_date) AS record_date
      FROM e LEFT JOIN dv USING (order_book_id, ex_date) LEFT JOIN sp USING (order_book_id, ex_date)),
fl AS (SELECT * FROM feed_a_minute
       QUALIFY row_number() OVER (PARTITION BY order_book_id, datetime ORDER BY received_at DESC) = 1),
cl AS (SELECT k.order_book_id, k.book_closure_date,
              (SELECT arg_max(close, datetime) FROM fl
               WHERE fl.order_book_id = k.order_book_id
                 AND CAST(fl.datetime AS DATE) = k.book_closure_date) AS close
       FROM (SELECT DISTINCT order_book_id, book_closure_date FROM stock_factors) k),
t AS (SELECT a.*, cl.close,
             round_even((cl.close - a.cash / a.round_lot) / (a.split_coefficient_to / a.split_coefficient_from) * 100, 0) / 100 AS p
      FROM a LEFT JOIN cl USING (order_book_id, book_closure_date))
"""

JOIN_CORPORATE_ACTIONS_SQL = _ACTIONS_CTE + "SELECT order_book_id, ex_date, book_closure_date, cash, round_lot, split_coefficient_from, split_coefficient_to, record_date FROM a"


def record_date_close(spark: SparkSession, root: str) -> DataFrame:
    """Unadjusted close of each stock on each event's record date."""
    requests = _t(spark, root, "stock_factors").select("order_book_id", "book_closure_date").distinct()
    return actions.record_date_close(_t(spark, root, "feed_a_minute"), requests)


RECORD_DATE_CLOSE_SQL = _ACTIONS_CTE + "SELECT * FROM cl"


def theoretical_ex_factor(spark: SparkSession, root: str) -> DataFrame:
    """Each event's factor and spread recomputed from cash, split and close."""
    events = _t(spark, root, "stock_factors").select(*actions.EVENT_KEY).distinct()
    acts = actions.join_corporate_actions(events, _t(spark, root, "dividends"), _t(spark, root, "splits"))
    closes = actions.record_date_close(_t(spark, root, "feed_a_minute"),
                                       events.select("order_book_id", "book_closure_date"))
    rows = acts.join(closes, ["order_book_id", "book_closure_date"], "left")
    p, factor, spread = actions.theoretical_ex_factor(
        F.col("close"), F.col("cash"), F.col("round_lot"),
        F.col("split_coefficient_from"), F.col("split_coefficient_to"))
    return rows.select(*actions.EVENT_KEY, "close", p.alias("reference_price"),
                       factor.alias("ex_factor_theory"), spread.alias("spread"))


THEORETICAL_EX_FACTOR_SQL = _ACTIONS_CTE + """
SELECT order_book_id, ex_date, book_closure_date, close, p AS reference_price,
       CASE WHEN p <> 0 THEN close / p END AS ex_factor_theory, close - p AS spread
FROM t
"""


def ledger_defaults(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """Vendor factor rows with the ledger's defaults applied."""
    return actions.ledger_defaults(_t(spark, root, "stock_factors"), as_of)


LEDGER_DEFAULTS_SQL = """
SELECT order_book_id, ex_date, book_closure_date, coalesce(ex_end_date, DATE '2050-01-01') AS ex_end_date,
       CASE WHEN isnan(ex_factor) THEN NULL ELSE ex_factor END AS ex_factor,
       CASE WHEN isnan(ex_cum_factor) THEN NULL ELSE ex_cum_factor END AS ex_cum_factor,
       DATE '2024-12-31' AS create_date
FROM stock_factors
"""


def symbols_going_ex(spark: SparkSession, root: str, day: str = "2024-06-27",
                     wstart: str = "2024-06-01", wend: str = "2024-06-30") -> DataFrame:
    """Stocks with a record date on a day; futures products with a roll in a window."""
    return actions.symbols_going_ex(_t(spark, root, "stock_factors"), _t(spark, root, "futures_factors"),
                                    day, wstart, wend)


SYMBOLS_GOING_EX_SQL = """
SELECT DISTINCT 'stock' AS kind, order_book_id AS id FROM stock_factors WHERE book_closure_date = DATE '2024-06-27'
UNION
SELECT DISTINCT 'future', underlying_symbol FROM futures_factors
WHERE ex_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""


def factor_ledger(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """The stock corporate-action ledger computed from the landed feeds."""
    return actions.factor_ledger(_t(spark, root, "stock_factors"), _t(spark, root, "dividends"),
                                 _t(spark, root, "splits"), _t(spark, root, "feed_a_minute"), as_of)
