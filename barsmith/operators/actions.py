"""Stock corporate actions: vendor factor events joined to dividends and
splits, the unadjusted close on each record date, and the theoretical factor
recomputed from them.

Event tables hold a handful of rows per stock per year, so they meet the bar
table only as a broadcast filter: the bars are cut down to event days before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import codes, times
from barsmith.operators import bars as bar_ops
from barsmith.session import bounded_broadcast

EVENT_KEY = ["order_book_id", "ex_date", "book_closure_date"]
DEFAULT_ROUND_LOT = 10
OPEN_END_DATE = "2050-01-01"


def factor_events(stock_factors: DataFrame) -> DataFrame:
    """One row per (order_book_id, ex_date, book_closure_date).

    Revised deliveries of an event differ slightly in ``ex_factor``; the
    largest is kept so the result is deterministic.
    """
    return stock_factors.groupBy(*EVENT_KEY).agg(
        F.max("ex_factor").alias("ex_factor"),
        F.max("ex_cum_factor").alias("ex_cum_factor"),
        F.max("ex_end_date").alias("ex_end_date"),
        F.max("announcement_date").alias("announcement_date"))


def join_corporate_actions(events: DataFrame, dividends: DataFrame, splits: DataFrame) -> DataFrame:
    """Attach same-day dividends and splits to each factor event.

    Dividends on one ex-date (regular and special) are summed before the join,
    so an event never multiplies. Missing actions default to no cash, a round
    lot of 10 and a 1-to-1 split. The record date prefers the dividend's, then
    the split's, then the event's own.
    """
    div = (dividends.groupBy("order_book_id", F.col("ex_dividend_date").alias("ex_date"))
           .agg(F.sum("dividend_cash_before_tax").alias("cash"),
                F.max("round_lot").alias("round_lot"),
                F.max("book_closure_date").alias("div_record_date")))
    spl = (splits.groupBy("order_book_id", F.col("ex_dividend_date").alias("ex_date"))
           .agg(F.max("split_coefficient_from").alias("split_coefficient_from"),
                F.max("split_coefficient_to").alias("split_coefficient_to"),
                F.max("book_closure_date").alias("split_record_date")))
    joined = (events.join(div, ["order_book_id", "ex_date"], "left")
              .join(spl, ["order_book_id", "ex_date"], "left"))
    return joined.select(
        *events.columns,
        F.coalesce("cash", F.lit(0.0)).alias("cash"),
        F.coalesce("round_lot", F.lit(DEFAULT_ROUND_LOT)).alias("round_lot"),
        F.coalesce("split_coefficient_from", F.lit(1.0)).alias("split_coefficient_from"),
        F.coalesce("split_coefficient_to", F.lit(1.0)).alias("split_coefficient_to"),
        F.coalesce("div_record_date", "split_record_date", "book_closure_date").alias("record_date"))


def record_date_close(feed_a: DataFrame, requests: DataFrame, date_col: str = "book_closure_date") -> DataFrame:
    """Unadjusted close of each (order_book_id, ``date_col``): the close of the
    day's latest bar after keeping the latest delivery per bar; NULL if the
    stock has no bar that day or that bar's close is NULL.

    Bars are first cut to the requested stock-days by a semi join on (id, day),
    broadcast when the request list counts under the broadcast limit, so only
    those days reach the deduplicating shuffle.
    """
    wanted = requests.select("order_book_id", F.col(date_col).alias("_day")).distinct()
    day_bars = (feed_a.withColumn("_day", times.day_of("datetime"))
                .join(bounded_broadcast(wanted), ["order_book_id", "_day"], "left_semi"))
    latest = bar_ops.dedupe_latest(day_bars, ["order_book_id", "datetime"])
    closes = latest.groupBy("order_book_id", "_day").agg(F.max_by("close", "datetime").alias("close"))
    return (requests.select("order_book_id", date_col).distinct()
            .join(closes.withColumnRenamed("_day", date_col), ["order_book_id", date_col], "left"))


def cents_half_even(x: Column) -> Column:
    """Round to cents half to even on the binary value times 100."""
    return F.rint(x * 100) / 100


def theoretical_ex_factor(close: Column, cash: Column, round_lot: Column,
                          split_from: Column, split_to: Column) -> tuple[Column, Column, Column]:
    """Reference price, theoretical factor and spread of an event.

    p = round_half_even_cents((close - cash / round_lot) / (to / from));
    factor = close / p (NULL when p is 0); spread = close - p.
    """
    share = F.try_divide(split_to, split_from)
    cash_pro = F.try_divide(cash, round_lot.cast("double"))
    p = cents_half_even(F.try_divide(close - cash_pro, share))
    factor = F.when(p != 0, F.try_divide(close, p))
    return p, factor, close - p


def ledger_defaults(stock_factors: DataFrame, as_of: str) -> DataFrame:
    """Vendor factor rows with the ledger's defaults: an open end date becomes
    2050-01-01, NaN becomes NULL, and the creation date is stamped."""
    return stock_factors.select(
        "order_book_id", "ex_date", "book_closure_date",
        F.coalesce("ex_end_date", F.lit(OPEN_END_DATE).cast("date")).alias("ex_end_date"),
        nan_to_null("ex_factor").alias("ex_factor"),
        nan_to_null("ex_cum_factor").alias("ex_cum_factor"),
        F.lit(as_of).cast("date").alias("create_date"))


def nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c))


def symbols_going_ex(stock_factors: DataFrame, futures_factors: DataFrame, day: str,
                     wstart: str, wend: str) -> DataFrame:
    """Stocks whose record date is ``day``, and futures products whose vendor
    roll ex-date falls in ``wstart..wend``."""
    stocks = (stock_factors.where(F.col("book_closure_date") == F.lit(day).cast("date"))
              .select(F.lit("stock").alias("kind"), F.col("order_book_id").alias("id")))
    futures = (futures_factors.where(F.col("ex_date").between(F.lit(wstart).cast("date"),
                                                              F.lit(wend).cast("date")))
               .select(F.lit("future").alias("kind"), F.col("underlying_symbol").alias("id")))
    return stocks.unionByName(futures).distinct()


def factor_ledger(stock_factors: DataFrame, dividends: DataFrame, splits: DataFrame,
                  feed_a: DataFrame, as_of: str) -> DataFrame:
    """The stock corporate-action ledger up to ``as_of`` (by record date)."""
    events = factor_events(stock_factors.where(F.col("book_closure_date") <= F.lit(as_of).cast("date")))
    actions = join_corporate_actions(events, dividends, splits)
    closes = record_date_close(feed_a, events.select("order_book_id", "book_closure_date"))
    rows = actions.join(closes, ["order_book_id", "book_closure_date"], "left")
    _, factor, spread = theoretical_ex_factor(F.col("close"), F.col("cash"), F.col("round_lot"),
                                              F.col("split_coefficient_from"), F.col("split_coefficient_to"))
    return rows.select(
        "ex_date", "order_book_id", "book_closure_date", "ex_cum_factor",
        F.coalesce("ex_end_date", F.lit(OPEN_END_DATE).cast("date")).alias("ex_end_date"),
        "ex_factor", factor.alias("ex_factor_theory"),
        F.lit(as_of).cast("date").alias("create_date"),
        "cash", "round_lot", "split_coefficient_from", "split_coefficient_to",
        spread.alias("spread"), "close", F.lit(None).cast("string").alias("remarks"))


def stock_id_parts(df: DataFrame, col: str = "order_book_id") -> DataFrame:
    return df.withColumn("symbol", codes.code_symbol(col)).withColumn("exchange", codes.code_exchange(col))
