"""Full builds of the stored bar tables from the landed feeds.

Each function returns the complete table a refresh job maintains; the
incremental jobs in ``barsmith.plans.refresh`` must end equal to these. Wanted
stocks come from the universe list, a dimension of one row per stock that is
broadcast into a semi join ahead of the deduplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from barsmith import schemas
from barsmith.functions import codes, times
from barsmith.operators import adjust
from barsmith.operators import bars as bar_ops
from barsmith.operators import calendar as cal
from barsmith.operators import futures as fut
from barsmith.sources import feeds


def wanted_feed_a(feed_a: DataFrame, universe: DataFrame) -> DataFrame:
    """Feed A stock rows of wanted stocks only (.XSHG/.XSHE ids)."""
    wanted = F.broadcast(feeds.wanted_stocks(universe))
    return feed_a.where(codes.is_stock_feed_a("order_book_id")).join(wanted, "order_book_id", "left_semi")


def wanted_feed_b(feed_b: DataFrame, universe: DataFrame) -> DataFrame:
    wanted = F.broadcast(universe.select(codes.translate_code("code", codes.FEED_B_SUFFIX).alias("code")).distinct())
    return feed_b.join(wanted, "code", "left_semi")


def with_open_interest(bars: DataFrame, value: float = 0.0) -> DataFrame:
    return bars.withColumn("open_interest", F.lit(value)).select(*schemas.BAR_COLUMNS)


def vendor_bars(feed_a: DataFrame, universe: DataFrame) -> DataFrame:
    """Feed A stock bars of the universe, latest delivery per bar, bar-start
    labelled, open interest 0."""
    latest = bar_ops.latest_feed_a(wanted_feed_a(feed_a, universe))
    return with_open_interest(bar_ops.normalize_stock_bars(latest))


def vendor_bars_by_day(feed_a: DataFrame, universe: DataFrame) -> DataFrame:
    """``vendor_bars`` plus the day column, hash-partitioned by (symbol,
    exchange, day): the latest delivery is picked inside that partitioning, so
    series-day windows downstream (previous close, bar order, fills) need no
    further shuffle of the bars."""
    rows = bar_ops.by_series_day(bar_ops.normalize_stock_bars(wanted_feed_a(feed_a, universe),
                                                              extra=("received_at",)))
    latest = bar_ops.dedupe_latest(rows, ["symbol", "exchange", bar_ops.DAY, "datetime"])
    return latest.withColumn("open_interest", F.lit(0.0)).select(*schemas.BAR_COLUMNS, bar_ops.DAY)


def raw_bars_with_factors(feed_a: DataFrame, universe: DataFrame, stock_factors: DataFrame) -> DataFrame:
    """Unadjusted wanted stock bars with their factor products attached."""
    wanted = wanted_feed_a(feed_a, universe)
    latest = bar_ops.normalize_stock_bars(bar_ops.latest_feed_a(wanted))
    opening = bar_ops.normalize_stock_bars(wanted).select("symbol", "exchange", "datetime")
    return adjust.with_factor_products(latest, stock_factors, opening_bars=opening)


def raw_bars(feed_a: DataFrame, universe: DataFrame, stock_factors: DataFrame) -> DataFrame:
    """The unadjusted stock minute-bar table with each bar's factor."""
    b = raw_bars_with_factors(feed_a, universe, stock_factors)
    return b.select(*[F.col(f.name) if f.name != "date" else times.date_int("datetime").alias("date")
                      for f in schemas.RAW_BARS.fields])


def adjusted_bars(feed_a: DataFrame, universe: DataFrame, stock_factors: DataFrame, as_of: str) -> DataFrame:
    """Forward-adjusted wanted stock bars as of ``as_of``.

    Factors already announced whose ex-date has no bar yet (``ex_f``) are
    applied per series, so the latest price sits on the newest basis.
    """
    b = raw_bars_with_factors(feed_a, universe, stock_factors)
    pending = adjust.pending_ex_factor(b.select("symbol", "exchange", "datetime"), stock_factors, as_of)
    return with_open_interest(adjust.forward_adjust(b, pending))


def feed_b_bars(feed_b: DataFrame, universe: DataFrame) -> DataFrame:
    """Feed B stock bars of the universe: auction bars merged into the next
    minute, gaps forward-filled across days, then labelled by bar start.

    Deduplication, the merge and the within-day fill share one partitioning by
    (series, day); only the small per-day carry table is shuffled besides.
    """
    rows = bar_ops.normalize_feed_b_bars(wanted_feed_b(feed_b, universe)).drop("interval")
    once = bar_ops.by_series_day(rows).dropDuplicates(["symbol", "exchange", bar_ops.DAY, "datetime"])
    filled = bar_ops.forward_fill(bar_ops.merge_session_open(once))
    shifted = filled.withColumns({"datetime": times.bar_start("datetime"), "interval": F.lit("1m")})
    return with_open_interest(shifted)


def consolidated_bars(feed_a: DataFrame, feed_b: DataFrame, universe: DataFrame, calendar: DataFrame) -> DataFrame:
    """The best bar for each wanted stock and minute of a trading day: feed A's if
    all its prices are there and above 0, else feed B's on the same terms.

    All values of a bar come from the feed named in ``source``; nothing is filled.
    Both feeds meet on the whole bar key, so no busy stock gathers in one task.
    """
    values = ["volume", *schemas.PRICE_COLUMNS, "turnover"]
    rows = bar_ops.normalize_feed_b_bars(wanted_feed_b(feed_b, universe)).drop("interval")
    once = bar_ops.by_series_day(rows).dropDuplicates(["symbol", "exchange", bar_ops.DAY, "datetime"])
    second = bar_ops.merge_session_open(once).withColumn("datetime", times.bar_start("datetime"))
    usable = F.lit(True)
    for price in schemas.PRICE_COLUMNS:
        usable = usable & (F.col(price) > 0)
    key = ["symbol", "exchange", "datetime"]
    a, b = (bars.where(usable).select(*key, F.struct(F.lit(name).alias("source"), *values).alias(name))
            for name, bars in (("A", vendor_bars(feed_a, universe)), ("B", second)))
    best = a.join(b, key, "full").select(*key, F.coalesce("A", "B").alias("bar"))
    days = F.broadcast(cal.calendar_days(calendar).select("day"))
    return (best.join(days, F.to_date("datetime") == F.col("day"), "left_semi")
            .select(*key, F.lit("1m").alias("interval"), *[F.col(f"bar.{v}").alias(v) for v in values],
                    F.lit(0.0).alias("open_interest"), F.col("bar.source").alias("source")))


def tick_bars(ticks: DataFrame, calendar: DataFrame, sessions: list[tuple[int, int]]) -> DataFrame:
    """Stock minute bars from trade prints in the ``sessions`` (minutes after midnight)
    of trading days, with the number of ``trades``. Prints without a price above 0 don't count.

    A print delivered again has the same symbol and minute, so repeats are dropped on the
    partitioning by symbol and minute that the bars are built on: ticks are shuffled once.
    They are sorted once too, and the sort, which can spill, is all that a task holds.
    """
    days = F.broadcast(cal.calendar_days(calendar).select("day"))
    minute = times.minute_of_day("ts")
    open_now = F.lit(False)
    for start, end in sessions:
        open_now = open_now | ((minute >= start) & (minute < end))
    counted = (ticks.where((F.col("price") > 0) & open_now).join(days, F.to_date("ts") == F.col("day"), "left_semi")
               .withColumn("datetime", F.date_trunc("minute", "ts").cast("timestamp_ntz")))
    copy = F.row_number().over(W.partitionBy("symbol", "datetime", "trade_id").orderBy("ts"))
    once = counted.repartition("symbol", "datetime").withColumn("copy", copy).where(F.col("copy") == 1)
    order = F.struct("ts", "trade_id")
    bars = once.groupBy("symbol", "datetime").agg(
        F.sum("qty").cast("double").alias("volume"), F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"), F.min("price").alias("low_price"), F.max_by("price", order).alias("close_price"),
        F.sum(F.col("price") * F.col("qty")).alias("turnover"), F.count("*").alias("trades"))
    return bars.select(codes.code_symbol("symbol").alias("symbol"), codes.code_exchange("symbol").alias("exchange"), "datetime",
                       F.lit("1m").alias("interval"), "volume", *schemas.PRICE_COLUMNS, "turnover",
                       F.lit(0.0).alias("open_interest"), "trades")


def futures_bars(feed_a: DataFrame, products: DataFrame) -> DataFrame:
    """Continuous futures minute bars, latest delivery per bar."""
    feed = feed_a.where(F.col("order_book_id").rlike("^[A-Za-z]+888$"))
    return bar_ops.normalize_futures_bars(bar_ops.latest_feed_a(feed), products).select(*schemas.BAR_COLUMNS)


def contract_daily_bars(daily: DataFrame, listings: DataFrame, products: DataFrame,
                        sdate: str | None = None, edate: str | None = None,
                        excluded: list[str] | None = None) -> DataFrame:
    """Daily bars of listed contracts of configured products, one per contract-day."""
    d = daily
    if sdate is not None:
        d = d.where(F.col("date") >= F.lit(sdate).cast("date"))
    if edate is not None:
        d = d.where(F.col("date") <= F.lit(edate).cast("date"))
    listed = fut.listed_contract_bars(d.dropDuplicates(["order_book_id", "date"]), listings, products, excluded)
    return listed.select(
        F.col("order_book_id").alias("symbol"), "exchange", times.midnight("date").alias("datetime"),
        F.lit("d").alias("interval"), "volume", F.col("open").alias("open_price"),
        F.col("high").alias("high_price"), F.col("low").alias("low_price"),
        F.col("close").alias("close_price"), F.col("total_turnover").alias("turnover"), "open_interest")
