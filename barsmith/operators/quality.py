"""Data-quality checks over stored bars and ticks.

Every check returns rows of the findings schema (check_name, symbol,
exchange, date, datetime, observed, expected), one per violation, so audits
are plain unions. Per-day checks aggregate bars to one row per symbol-day
first (partial aggregation on the map side), and compare against the
broadcast calendar; no check collects anything to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import codes, times
from barsmith.operators import actions
from barsmith.operators import bars as bar_ops
from barsmith.operators import calendar as cal
from barsmith.session import materialise

BARS_PER_DAY = 240
PRICE_TOLERANCE = 0.01
FACTOR_TOLERANCE = 0.005
SESSION_MINUTES = [(570, 690), (780, 900)]  # stock sessions as minutes after midnight: 09:30-11:30, 13:00-15:00


def finding(name: str | Column, symbol, exchange, date, datetime, observed, expected) -> list[Column]:
    def lit(v, t):
        return v.cast(t) if isinstance(v, Column) else F.lit(v).cast(t)
    return [lit(name, "string").alias("check_name"), lit(symbol, "string").alias("symbol"),
            lit(exchange, "string").alias("exchange"), lit(date, "int").alias("date"),
            lit(datetime, "timestamp_ntz").alias("datetime"), lit(observed, "double").alias("observed"),
            lit(expected, "double").alias("expected")]


def day_counts(bars: DataFrame) -> DataFrame:
    """Bars per (symbol, exchange, day), and how many have a zero or missing price."""
    return (bars.groupBy("symbol", "exchange", times.day_of("datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("bars"), F.count_if(bad_price()).alias("zero")))


def check_missing_symbols(bars: DataFrame, universe: DataFrame, day: str,
                          expected: int = BARS_PER_DAY) -> DataFrame:
    """Universe stocks with no bar on ``day``."""
    d = F.lit(day).cast("date")
    present = (bars.where((F.col("datetime") >= d.cast("timestamp_ntz"))
                          & (F.col("datetime") < F.date_add(d, 1).cast("timestamp_ntz")))
               .select("symbol", "exchange").distinct())
    wanted = (universe.select(codes.universe_code("code").alias("code")).distinct()
              .select(codes.code_symbol("code").alias("symbol"),
                      F.coalesce(codes.code_suffix("code"), F.lit("")).alias("exchange")))
    missing = wanted.join(present, ["symbol", "exchange"], "left_anti")
    return missing.select(*finding("missing_symbol", F.col("symbol"), F.col("exchange"), times.date_int(d),
                                   None, 0, expected))


def calendar_findings(counts: DataFrame, calendar: DataFrame, expected: int = BARS_PER_DAY) -> DataFrame:
    """``check_calendar`` from the per-day counts."""
    tdays = F.broadcast(cal.calendar_days(calendar).select("day"))
    off = counts.join(tdays, "day", "left_anti").select(
        *finding("non_trading_day", F.col("symbol"), F.col("exchange"), times.date_int("day"), None,
                 F.col("bars"), 0))
    spans = counts.groupBy("symbol", "exchange").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = spans.join(tdays, (F.col("day") >= F.col("lo")) & (F.col("day") <= F.col("hi")))
    gaps = grid.select("symbol", "exchange", "day").join(counts, ["symbol", "exchange", "day"], "left_anti")
    missing = gaps.select(*finding("missing_day", F.col("symbol"), F.col("exchange"), times.date_int("day"),
                                   None, 0, expected))
    return off.unionByName(missing)


def check_calendar(bars: DataFrame, calendar: DataFrame, expected: int = BARS_PER_DAY) -> DataFrame:
    """Within each series' own first and last bar day: bars on non-trading days,
    and trading days without bars.

    The per-series-day counts feed three branches, so they are checkpointed
    (one row per series-day) and the bars are read and deduplicated once.
    """
    return calendar_findings(materialise(day_counts(bars)), calendar, expected)


def count_findings(counts: DataFrame, expected: int = BARS_PER_DAY) -> DataFrame:
    """``check_bar_count`` from the per-day counts."""
    return (counts.where(F.col("bars") != expected)
            .select(*finding("bar_count", F.col("symbol"), F.col("exchange"), times.date_int("day"), None,
                             F.col("bars"), expected)))


def check_bar_count(bars: DataFrame, expected: int = BARS_PER_DAY) -> DataFrame:
    """Symbol-days whose bar count is not ``expected``."""
    return count_findings(day_counts(bars), expected)


def bad_price(prefix: str = "") -> Column:
    """A bar with any OHLC value zero or missing; negative prices pass."""
    cols = [F.col(prefix + c) for c in schemas.PRICE_COLUMNS]
    out = None
    for c in cols:
        t = c.isNull() | (c == 0)
        out = t if out is None else (out | t)
    return out


def zero_findings(counts: DataFrame) -> DataFrame:
    """``check_zero_price`` from the per-day counts."""
    return counts.where(F.col("zero") > 0).select(
        *finding("zero_price", F.col("symbol"), F.col("exchange"), times.date_int("day"), None, F.col("zero"), 0))


def check_zero_price(bars: DataFrame) -> DataFrame:
    """Per symbol-day, the number of bars with a zero or missing OHLC value."""
    return zero_findings(day_counts(bars))


def price_gap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Aligned bars with gap = sum of the signed OHLC differences (left - right),
    skipping terms where either side is NULL.

    Bars present in one store only have gap 0 and can never be flagged, so an
    inner join on the bar key is exact and avoids the outer join's extra work.
    """
    l = left.select(*schemas.BAR_KEY, *[F.col(c).alias("l_" + c) for c in schemas.PRICE_COLUMNS])
    r = right.select(*schemas.BAR_KEY, *[F.col(c).alias("r_" + c) for c in schemas.PRICE_COLUMNS])
    j = l.join(r, schemas.BAR_KEY)
    gap = sum((F.coalesce(F.col("l_" + c) - F.col("r_" + c), F.lit(0.0)) for c in schemas.PRICE_COLUMNS),
              F.lit(0.0))
    return j.select(*schemas.BAR_KEY, gap.alias("gap"))


def check_price_gap(left: DataFrame, right: DataFrame, tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Bars where the two stores disagree by at least one cent in total."""
    g = price_gap(left, right).where(F.abs(F.round("gap", 6)) >= tolerance)
    return g.select(*finding("price_gap", F.col("symbol"), F.col("exchange"), times.date_int("datetime"),
                             F.col("datetime"), F.col("gap"), 0))


def audit_stored_day(first: DataFrame, second: DataFrame, universe: DataFrame, day: str) -> DataFrame:
    """Faults of one day in two stored bar tables, as they stand: wanted stocks without bars, bar
    counts, disagreement between the tables, and how many bars of ``first`` have a zero or missing price.

    ``first`` and ``second`` are the day's bars, read with ``tables.scan_bars``, which reads
    only the partitions of that day's month. They are few, and are kept for all checks."""
    first = materialise(first)
    day_key = times.date_int(F.lit(day).cast("date"))
    zero = first.where(bad_price()).agg(F.count("*").alias("n")).where("n > 0")
    return (check_missing_symbols(first, universe, day).unionByName(check_bar_count(first)).unionByName(check_price_gap(first, second))
            .unionByName(zero.select(*finding("zero_price", None, None, day_key, None, F.col("n"), 0))))


def resample_bars(bars: DataFrame) -> DataFrame:
    """Hourly, daily and weekly bars from start-labelled minute bars.

    Minute bars are aggregated to hours once; days are built from the hours and
    weeks from the days, so the longer bars cost next to nothing. Open is the
    earliest non-null open, close the latest non-null close.
    """
    day = times.day_of("datetime")
    hour = times.at_time(day, 0) + F.make_dt_interval(F.lit(0), F.hour("datetime"))
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7).cast("timestamp_ntz")
    hours = _longer_bars(bars.withColumn("bars", F.lit(1)), "1h", hour)
    days = _longer_bars(hours, "d", times.midnight(day))
    return hours.unionByName(days).unionByName(_longer_bars(days, "w", monday))


def _longer_bars(bars: DataFrame, interval: str, start: Column) -> DataFrame:
    """Combine bars with the same ``start`` into one; ``bars`` counts minute bars."""
    known = lambda price: F.when(F.col(price).isNotNull(), F.col("datetime"))
    return (bars.groupBy("symbol", "exchange", start.alias("start"))
            .agg(F.min_by("open_price", known("open_price")).alias("open_price"),
                 F.max("high_price").alias("high_price"),
                 F.min("low_price").alias("low_price"),
                 F.max_by("close_price", known("close_price")).alias("close_price"),
                 F.sum("volume").alias("volume"),
                 F.sum("turnover").alias("turnover"),
                 F.sum("bars").alias("bars"))
            .select("symbol", "exchange", F.lit(interval).alias("interval"), F.col("start").alias("datetime"),
                    "open_price", "high_price", "low_price", "close_price", "volume", "turnover", "bars"))


def futures_day_counts(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Bars per futures series and trading day: the calendar date for day
    sessions (08:00-20:00 starts); the next trading day after the date for
    evening bars (from 20:00); the next trading day after the previous date
    for bars after midnight (before 08:00).

    Bars are counted per date and part of the day first, so only the few
    distinct dates are looked up in the calendar.
    """
    mod, day = times.minute_of_day("datetime"), times.day_of("datetime")
    evening = F.when(mod >= 20 * 60, day).when(mod < 8 * 60, F.date_sub(day, 1))
    parts = (bars.groupBy("symbol", "exchange", day.alias("day"), evening.alias("evening"))
             .agg(F.count(F.lit(1)).alias("n")))
    evenings = parts.select("evening").where(F.col("evening").isNotNull()).distinct()
    mornings = cal.next_trading_day(evenings, calendar, "evening", "morning")
    trading_day = F.when(F.col("evening").isNull(), F.col("day")).otherwise(F.col("morning"))
    return (parts.join(F.broadcast(mornings), "evening", "left")
            .groupBy("symbol", "exchange", trading_day.alias("trading_day")).agg(F.sum("n").alias("n")))


def check_session_counts(bars: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Continuous-series trading days whose bar count differs from the sum of
    the product's session lengths."""
    prods = products.dropDuplicates(["product"]).select(
        codes.continuous_symbol("product").alias("symbol"),
        F.aggregate("sessions", F.lit(0), lambda acc, s: acc + (s["end_minute"] - s["start_minute"])).alias("expected"))
    j = (futures_day_counts(bars, calendar).join(F.broadcast(prods), "symbol")
         .where(F.col("n") != F.col("expected")))
    return j.select(*finding("session_count", F.col("symbol"), F.col("exchange"), times.date_int("trading_day"),
                             None, F.col("n"), F.col("expected")))


def check_suspect_bars(bars: DataFrame, max_ratio: float = 1.2) -> DataFrame:
    """Zero-volume bars, and closes that jump beyond ``max_ratio`` (either way)
    from the latest earlier non-null, non-zero close of the series."""
    zero = bars.where(F.col("volume") == 0).select(
        *finding("zero_volume", F.col("symbol"), F.col("exchange"), times.date_int("datetime"),
                 F.col("datetime"), 0, None))
    day = [bar_ops.DAY] if bar_ops.DAY in bars.columns else []
    valid = bars.select("symbol", "exchange", "datetime", "close_price", *day,
                        F.when(F.col("close_price") != 0, F.col("close_price")).alias("_valid"))
    prev = bar_ops.carry_forward(valid, ["_valid"], include_current=False, prefix="_p").withColumnRenamed(
        "_p_valid", "_prev")
    ratio = F.col("close_price") / F.col("_prev")
    jumps = (prev.where(F.col("close_price").isNotNull() & (F.col("close_price") != 0) & F.col("_prev").isNotNull())
             .withColumn("_r", ratio)
             .where((F.col("_r") > max_ratio) | (F.col("_r") < 1.0 / max_ratio)))
    jump = jumps.select(*finding("price_jump", F.col("symbol"), F.col("exchange"), times.date_int("datetime"),
                                 F.col("datetime"), F.col("_r"), max_ratio))
    return zero.unionByName(jump)


RECONCILE_FIELDS = [("open_price", 0.005), ("high_price", 0.005), ("low_price", 0.005), ("close_price", 0.005),
                    ("volume", 0.0), ("turnover", 0.0), ("open_interest", 0.0)]


def reconcile_bars(left: DataFrame, right: DataFrame) -> DataFrame:
    """Field-by-field differences between two bar stores.

    One 'row' line per bar present in only one store (its close on the side
    that has it), else one line per field whose values differ beyond the
    tolerance (0.005 for prices, exact for the rest) or where exactly one side
    is NULL. The full outer join is unpivoted with one explode.
    """
    cols = [c for c, _ in RECONCILE_FIELDS]
    l = left.select(*schemas.BAR_KEY, F.lit(True).alias("_l"), *[F.col(c).alias("l_" + c) for c in cols])
    r = right.select(*schemas.BAR_KEY, F.lit(True).alias("_r"), *[F.col(c).alias("r_" + c) for c in cols])
    j = l.join(r, schemas.BAR_KEY, "full_outer")
    one_sided = F.col("_l").isNull() | F.col("_r").isNull()
    lines = [F.struct(F.lit("row").alias("field"), F.col("l_close_price").alias("left"),
                      F.col("r_close_price").alias("right"), one_sided.alias("flag"))]
    for c, tol in RECONCILE_FIELDS:
        a, b = F.col("l_" + c), F.col("r_" + c)
        differs = (a.isNull() != b.isNull()) | (F.abs(a - b) > tol)
        lines.append(F.struct(F.lit(c).alias("field"), a.alias("left"), b.alias("right"),
                              (~one_sided & F.coalesce(differs, F.lit(False))).alias("flag")))
    x = j.select("symbol", "exchange", "datetime", F.explode(F.array(*lines)).alias("x"))
    return (x.where(F.col("x.flag"))
            .select("symbol", "exchange", "datetime", F.col("x.field").alias("field"),
                    F.col("x.left").alias("left"), F.col("x.right").alias("right")))


def _session_minute(ts: Column) -> Column:
    mod = times.minute_of_day(ts)
    out = None
    for lo, hi in SESSION_MINUTES:
        t = (mod >= lo) & (mod < hi)
        out = t if out is None else (out | t)
    return out


def check_ticks(ticks: DataFrame, calendar: DataFrame, expected: int = 1) -> DataFrame:
    """Audit trade ticks (one per trade_id).

    few_ticks: session minutes of trading days inside a symbol's tick span with
    fewer than ``expected`` ticks; bad_price: NULL or non-positive prices;
    off_session: ticks outside session minutes or on non-trading days;
    missing_day: trading days inside the span without ticks.

    The tick table is the largest one, so it is read twice and never shuffled
    whole. Per-minute counts aggregate on the map side, grouped by (symbol,
    minute) so a busy symbol spreads over many keys; copies of a print share
    symbol and time, so distinct trade ids per minute count each print once
    (and for ``expected`` of 1 only presence matters, so rows are counted).
    Spans, tick days and the minute grid all come from those counts. Only the
    rare ticks that break a rule are deduplicated by trade id. Both derived
    tables are checkpointed in the shared folder, so each is computed from one
    read of the ticks however many findings use it.
    """
    t = ticks.select(
        codes.code_symbol("symbol").alias("sym"), codes.code_exchange("symbol").alias("exchange"),
        "ts", "price", "trade_id",
        (times.at_time(times.day_of("ts"), 0)
         + F.make_dt_interval(F.lit(0), F.lit(0), times.minute_of_day("ts"))).alias("minute"),
        times.day_of("ts").alias("day")).withColumnRenamed("sym", "symbol")
    tdays = F.broadcast(cal.calendar_days(calendar).select("day", F.lit(True).alias("_trading")))
    bad_rule = F.col("price").isNull() | (F.col("price") <= 0)
    off_rule = ~_session_minute(F.col("ts")) | F.col("_trading").isNull()
    flagged = materialise(t.join(tdays, "day", "left").where(bad_rule | off_rule)
                          .dropDuplicates(["trade_id"]))
    bad = flagged.where(bad_rule).select(
        *finding("bad_price", F.col("symbol"), F.col("exchange"), times.date_int("day"), F.col("ts"),
                 F.col("price"), None))
    off = flagged.where(off_rule).select(
        *finding("off_session", F.col("symbol"), F.col("exchange"), times.date_int("day"), F.col("ts"),
                 F.col("price"), None))
    prints = F.count(F.lit(1)) if expected <= 1 else F.count_distinct("trade_id")
    counts = materialise(t.groupBy("symbol", "exchange", "minute").agg(prints.alias("n")))
    with_day = counts.withColumn("day", F.to_date("minute"))
    spans = with_day.groupBy("symbol", "exchange").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    span_days = spans.join(tdays.select("day"), (F.col("day") >= F.col("lo")) & (F.col("day") <= F.col("hi")))
    tick_days = with_day.select("symbol", "exchange", "day").distinct()
    missing = span_days.select("symbol", "exchange", "day").join(
        tick_days, ["symbol", "exchange", "day"], "left_anti").select(
        *finding("missing_day", F.col("symbol"), F.col("exchange"), times.date_int("day"), None, 0, expected))
    session_minutes = F.concat(*[F.sequence(F.lit(lo), F.lit(hi - 1)) for lo, hi in SESSION_MINUTES])
    grid = (span_days.select("symbol", "exchange", "day", F.explode(session_minutes).alias("_m"))
            .select("symbol", "exchange", "day",
                    (times.at_time(F.col("day"), 0) + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_m")))
                    .alias("minute")))
    few = (grid.join(counts, ["symbol", "exchange", "minute"], "left")
           .withColumn("n", F.coalesce("n", F.lit(0))).where(F.col("n") < expected)
           .select(*finding("few_ticks", F.col("symbol"), F.col("exchange"), times.date_int("day"),
                            F.col("minute"), F.col("n"), expected)))
    return few.unionByName(bad).unionByName(off).unionByName(missing)


def audit_daily(store1: DataFrame, store2: DataFrame, universe: DataFrame, calendar: DataFrame,
                today: str, expected: int = BARS_PER_DAY) -> DataFrame:
    """One-day audit of the previous trading day before ``today``.

    The audited day and whether store 1 holds any bar on it are scalar
    subqueries, so the whole audit is one lazy plan: 'not_updated' alone when
    the store is empty that day, else the missing-symbol, bar-count,
    zero-price (one total row) and price-gap findings of that day.
    """
    spark = store1.sparkSession
    prev = cal.previous_trading_day(spark.range(1).select(F.lit(today).cast("date").alias("day")), calendar)
    d = prev.select("prev_day").scalar()
    in_day = ((F.col("datetime") >= d.cast("timestamp_ntz"))
              & (F.col("datetime") < F.date_add(d, 1).cast("timestamp_ntz")))
    s1, s2 = store1.where(in_day), store2.where(in_day)
    n = s1.select(F.count(F.lit(1))).scalar()
    key = times.date_int(d)
    not_updated = spark.range(1).where(n == 0).select(*finding("not_updated", None, None, key, None, 0, None))
    present = (s1.select("symbol", "exchange").distinct())
    wanted = (universe.select(codes.universe_code("code").alias("code")).distinct()
              .select(codes.code_symbol("code").alias("symbol"),
                      F.coalesce(codes.code_suffix("code"), F.lit("")).alias("exchange")))
    missing = (wanted.join(present, ["symbol", "exchange"], "left_anti").where(n > 0)
               .select(*finding("missing_symbol", F.col("symbol"), F.col("exchange"), key, None, 0, expected)))
    counts = check_bar_count(s1, expected)
    zero = (s1.agg(F.count_if(bad_price()).alias("z")).where(F.col("z") > 0)
            .select(*finding("zero_price", None, None, key, None, F.col("z"), 0)))
    gaps = check_price_gap(s1, s2)
    return not_updated.unionByName(missing).unionByName(counts).unionByName(zero).unionByName(gaps)


def audit_history(store1: DataFrame, store2: DataFrame, calendar: DataFrame,
                  expected: int = BARS_PER_DAY) -> DataFrame:
    """Whole-history audit: calendar gaps, bar counts, zero prices and price gaps.

    The first three come from one table of per-series-day counts, checkpointed
    in the shared folder (one row per series-day), so store 1 is computed once
    for them and once for the price comparison.
    """
    counts = materialise(day_counts(store1))
    return (calendar_findings(counts, calendar, expected)
            .unionByName(count_findings(counts, expected))
            .unionByName(zero_findings(counts))
            .unionByName(check_price_gap(store1, store2)))


def audit_report(store1: DataFrame, store2: DataFrame, universe: DataFrame, calendar: DataFrame,
                 today: str, expected: int = BARS_PER_DAY) -> DataFrame:
    """Both audits in one findings table, told apart by ``scope``: 'daily' for
    the trading day before ``today``, 'history' for the whole stored span."""
    daily = audit_daily(store1, store2, universe, calendar, today, expected)
    history = audit_history(store1, store2, calendar, expected)
    return (daily.select(F.lit("daily").alias("scope"), *schemas.FINDING_COLUMNS)
            .unionByName(history.select(F.lit("history").alias("scope"), *schemas.FINDING_COLUMNS)))


def check_factor_drift(stock_factors: DataFrame, dividends: DataFrame, splits: DataFrame, feed_a: DataFrame,
                       tolerance: float = FACTOR_TOLERANCE) -> DataFrame:
    """Vendor corporate-action factors that disagree with the factor recomputed
    from the event's dividends, split and record-date close.

    Every distinct delivered factor of an event is checked, so a revision that
    drifts is caught too: 'factor_drift' when |vendor / recomputed - 1| exceeds
    ``tolerance``, 'factor_unverified' when nothing can be recomputed (no close
    on the record date). The event table is small; only the record-date bars
    are read from the feed, through a broadcast semi join.
    """
    events = stock_factors.select(*actions.EVENT_KEY).distinct()
    acts = actions.join_corporate_actions(events, dividends, splits)
    closes = actions.record_date_close(feed_a, events.select("order_book_id", "book_closure_date"))
    _, theory, _ = actions.theoretical_ex_factor(F.col("close"), F.col("cash"), F.col("round_lot"),
                                                 F.col("split_coefficient_from"), F.col("split_coefficient_to"))
    recomputed = (acts.join(closes, ["order_book_id", "book_closure_date"], "left")
                  .select(*actions.EVENT_KEY, theory.alias("theory")))
    vendor = stock_factors.select(*actions.EVENT_KEY, "ex_factor").distinct()
    j = vendor.join(recomputed, actions.EVENT_KEY)
    drift = F.abs(F.col("ex_factor") / F.col("theory") - 1) > tolerance
    flagged = j.where(F.col("theory").isNull() | drift)
    name = F.when(F.col("theory").isNull(), "factor_unverified").otherwise("factor_drift")
    return flagged.select(*finding(name, codes.code_symbol("order_book_id"), codes.code_exchange("order_book_id"),
                                   times.date_int("ex_date"), None, F.col("ex_factor"), F.col("theory")))
