"""Corporate-action factors on stock minute bars and forward adjustment.

A factor event takes effect at the 09:30 bar of its ex-date. The running
product of factors along a series only changes at those bars, so instead of a
window over every bar (one exchange and sort of the whole bar table, with a
busy symbol landing in one task) the products are taken over the small event
table. Each series' events cut it into validity intervals carrying the
running product up to the interval start and the series total. The bars then
meet the intervals in a join on the series key with a time-range condition:
broadcast when the interval table is proven small (it is counted first), a
skew-aware sort-merge join otherwise. Only the 09:30 bars are shuffled, to find
which events have a bar to land on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import codes, times
from barsmith.session import BROADCAST_ROW_LIMIT, bounded_broadcast

SERIES = ["symbol", "exchange"]


def stock_events(stock_factors: DataFrame) -> DataFrame:
    """One factor per stock and ex-date, keyed by the 09:30 bar it applies to.

    Revised deliveries of an event carry slightly different factors; the
    largest is taken so the choice is deterministic.
    """
    return (stock_factors
            .select(codes.code_symbol("order_book_id").alias("symbol"),
                    codes.code_exchange("order_book_id").alias("exchange"),
                    times.at_time("ex_date", 9, 30).alias("ex_datetime"),
                    "ex_factor")
            .groupBy("symbol", "exchange", "ex_datetime")
            .agg(F.max("ex_factor").alias("ex_factor")))


def landed_events(bars: DataFrame, events: DataFrame) -> DataFrame:
    """Events whose ex-date 09:30 bar exists; an event without that bar is lost."""
    opening = (bars.where((F.hour("datetime") == 9) & (F.minute("datetime") == 30))
               .select(*SERIES, F.col("datetime").alias("ex_datetime")))
    return events.join(opening, SERIES + ["ex_datetime"], "left_semi")


def factor_intervals(events: DataFrame) -> DataFrame:
    """Validity intervals of the running factor product, per series.

    Columns: series key, ``start`` (NULL for the interval before the first
    event), ``end`` (NULL after the last), ``event_factor`` (the factor applied
    at ``start``, NULL for the leading interval), ``cum`` (running product up to
    and including ``start``) and ``last_cum`` (the series' total product).
    """
    w = Window.partitionBy(*SERIES).orderBy("ex_datetime")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_event = events.select(
        *SERIES,
        F.col("ex_datetime").alias("start"),
        F.lead("ex_datetime").over(w).alias("end"),
        F.col("ex_factor").alias("event_factor"),
        F.product("ex_factor").over(running).alias("cum"),
    ).withColumn("last_cum", F.last("cum").over(
        Window.partitionBy(*SERIES).orderBy("start").rowsBetween(Window.unboundedPreceding,
                                                                 Window.unboundedFollowing)))
    leading = (per_event.groupBy(*SERIES)
               .agg(F.min("start").alias("end"), F.max_by("last_cum", "start").alias("last_cum"))
               .select(*SERIES, F.lit(None).cast("timestamp_ntz").alias("start"), "end",
                       F.lit(None).cast("double").alias("event_factor"),
                       F.lit(1.0).alias("cum"), "last_cum"))
    return per_event.unionByName(leading)


def with_factor_products(bars: DataFrame, stock_factors: DataFrame,
                         opening_bars: DataFrame | None = None,
                         broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``ex_factor``, ``cum_factor`` and ``last_cum`` to deduplicated stock bars.

    ``bars`` has one row per (symbol, exchange, datetime), bar-start labelled.
    ``opening_bars`` may be the same bars before deduplication: whether a 09:30
    bar exists does not depend on which delivery wins, and reading them straight
    from the scan keeps the size check off the deduplicating shuffle.
    """
    landed = landed_events(opening_bars if opening_bars is not None else bars,
                           stock_events(stock_factors))
    side = bounded_broadcast(factor_intervals(landed), broadcast_limit)
    b, i = bars.alias("b"), side.alias("i")
    cond = ((F.col("b.symbol") == F.col("i.symbol")) & (F.col("b.exchange") == F.col("i.exchange"))
            & (F.col("i.start").isNull() | (F.col("b.datetime") >= F.col("i.start")))
            & (F.col("i.end").isNull() | (F.col("b.datetime") < F.col("i.end"))))
    joined = b.join(i, cond, "left")
    hit = F.col("i.event_factor").isNotNull() & (F.col("b.datetime") == F.col("i.start"))
    return joined.select(
        "b.*",
        F.when(hit, F.col("i.event_factor")).otherwise(F.lit(1.0)).alias("ex_factor"),
        F.coalesce(F.col("i.cum"), F.lit(1.0)).alias("cum_factor"),
        F.coalesce(F.col("i.last_cum"), F.lit(1.0)).alias("last_cum"),
    )


def forward_factor(cum: Column, last_cum: Column, ex_f: Column | float = 1.0) -> Column:
    """``cum / cum of the series' last bar / ex_f``: 1 on the latest bar when ex_f is 1."""
    ex = ex_f if isinstance(ex_f, Column) else F.lit(float(ex_f))
    return cum / last_cum / ex


def apply_factor(bars: DataFrame, factor: Column,
                 price_columns: tuple[str, ...] = ("open_price", "high_price", "low_price", "close_price")
                 ) -> DataFrame:
    """Multiply the price columns by ``factor``; NULL prices stay NULL, nothing is rounded."""
    return bars.select(*[(F.col(c) * factor).alias(c) if c in price_columns else F.col(c)
                         for c in bars.columns])


def pending_ex_factor(bars: DataFrame, stock_factors: DataFrame, as_of: str) -> DataFrame:
    """Per series, the product of factors already announced (record date on or
    before ``as_of``) whose ex-date lies after the series' last bar.

    Such an event has no bar to land on yet, but the latest prices must
    already be expressed on its new basis. Series without one get no row.
    """
    last_bar = bars.groupBy(*SERIES).agg(F.max("datetime").alias("last_datetime"))
    events = (stock_factors.where(F.col("book_closure_date") <= F.lit(as_of).cast("date"))
              .select(codes.code_symbol("order_book_id").alias("symbol"),
                      codes.code_exchange("order_book_id").alias("exchange"),
                      "ex_date", "ex_factor")
              .groupBy(*SERIES, "ex_date").agg(F.max("ex_factor").alias("ex_factor")))
    return (events.join(last_bar, SERIES)
            .where(times.at_time("ex_date", 9, 30) > F.col("last_datetime"))
            .groupBy(*SERIES).agg(F.product("ex_factor").alias("ex_f")))


def forward_adjust(bars_with_products: DataFrame, ex_f: DataFrame | float = 1.0) -> DataFrame:
    """Forward-adjusted prices plus the ``factor`` applied to each bar.

    ``ex_f`` is either a constant or a per-series table (symbol, exchange, ex_f);
    series absent from the table use 1.
    """
    df = bars_with_products
    if isinstance(ex_f, DataFrame):
        df = df.join(F.broadcast(ex_f), SERIES, "left")
        ex = F.coalesce(F.col("ex_f"), F.lit(1.0))
    else:
        ex = F.lit(float(ex_f))
    df = df.withColumn("factor", forward_factor(F.col("cum_factor"), F.col("last_cum"), ex))
    return apply_factor(df, F.col("factor"))
