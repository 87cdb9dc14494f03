"""Incremental maintenance of the stored bar tables.

One planner serves every job: the stored series (with their high-water
marks) meet the wanted universe in a full outer join, and each stock gets an
action with a date range:

* ``delete``   stored but no longer wanted;
* ``backfill`` wanted but not stored, from the history start;
* ``restate``  stored and going ex (its whole history changes), from the start;
* ``append``   otherwise, from the day after its mark.

The plan has one row per stock, so it is checkpointed (cutting its lineage
to the table it was computed from, which is about to be rewritten) and
broadcast into the feed scan. Each job then makes one partition rewrite of
the stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import codes, times
from barsmith.operators import adjust, stores
from barsmith.operators import bars as bar_ops
from barsmith.operators import calendar as cal
from barsmith.session import bounded_broadcast, materialise
from barsmith.sources import tables

log = logging.getLogger(__name__)

STOCK_SERIES = ["symbol", "exchange"]


def series_marks(stored: DataFrame, keys: list[str] = tables.SERIES_KEY) -> DataFrame:
    """Latest stored bar time per series and the day a load resumes from."""
    return (stored.groupBy(*keys).agg(F.max("datetime").alias("last_datetime"))
            .withColumn("resume_date", F.date_add(times.day_of("last_datetime"), 1)))


def high_water_mark(stored: DataFrame) -> DataFrame:
    """Per-series marks plus one table-wide row with NULL series columns."""
    per = series_marks(stored)
    whole = stored.agg(F.max("datetime").alias("last_datetime")).select(
        *[F.lit(None).cast("string").alias(c) for c in tables.SERIES_KEY], "last_datetime",
        F.date_add(times.day_of("last_datetime"), 1).alias("resume_date"))
    return per.unionByName(whole)


def stored_symbols(stored: DataFrame, interval: str | None = "1m") -> DataFrame:
    """Distinct stored (symbol, exchange), optionally of one interval."""
    s = stored if interval is None else stored.where(F.col("interval") == interval)
    return s.select("symbol", "exchange").distinct()


def load_summary(rows: DataFrame) -> DataFrame:
    """Bar count and first and last time of each loaded series."""
    return rows.groupBy(*tables.SERIES_KEY).agg(
        F.count(F.lit(1)).alias("bars"), F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"))


def wanted_series(universe: DataFrame) -> DataFrame:
    """Wanted stocks as (symbol, exchange) with exchange SSE or SZSE."""
    u = universe.select(codes.universe_code("code").alias("code")).distinct()
    return u.select(codes.code_symbol("code").alias("symbol"),
                    F.coalesce(codes.code_suffix("code"), F.lit("")).alias("exchange")).distinct()


def universe_diff(stored_codes: DataFrame, wanted_codes: DataFrame) -> DataFrame:
    """kept (both), removed (stored only), added (wanted only), by code."""
    s = stored_codes.select("code").distinct().withColumn("_s", F.lit(True))
    w = wanted_codes.select("code").distinct().withColumn("_w", F.lit(True))
    j = s.join(w, "code", "full_outer")
    return j.select("code", F.when(F.col("_s") & F.col("_w"), "kept")
                    .when(F.col("_s"), "removed").otherwise("added").alias("status"))


def going_ex(stock_factors: DataFrame, day: F.Column) -> DataFrame:
    """Stocks whose record date is ``day``."""
    return (stock_factors.where(F.col("book_closure_date") == day)
            .select(codes.code_symbol("order_book_id").alias("symbol"),
                    codes.code_exchange("order_book_id").alias("exchange")).distinct())


def refresh_plan(stored: DataFrame, universe: DataFrame, stock_factors: DataFrame, calendar: DataFrame,
                 as_of: str, history_start: str) -> DataFrame:
    """Per stock: action and date range (see module docstring)."""
    spark = stored.sparkSession
    asof = F.lit(as_of).cast("date")
    prev = cal.previous_trading_day(spark.range(1).select(asof.alias("day")), calendar).select("prev_day").scalar()
    marks = (stored.groupBy(*STOCK_SERIES).agg(F.max(times.day_of("datetime")).alias("mark"))
             .withColumn("_stored", F.lit(True)))
    wanted = wanted_series(universe).withColumn("_wanted", F.lit(True))
    ex = going_ex(stock_factors, prev).withColumn("_ex", F.lit(True))
    j = marks.join(wanted, STOCK_SERIES, "full_outer").join(ex, STOCK_SERIES, "left")
    start = F.lit(history_start).cast("date")
    action = (F.when(F.col("_wanted").isNull(), "delete").when(F.col("_stored").isNull(), "backfill")
              .when(F.col("_ex").isNotNull(), "restate").otherwise("append"))
    j = j.withColumn("action", action)
    start_date = (F.when(F.col("action") == "delete", None)
                  .when(F.col("action") == "append", F.date_add("mark", 1)).otherwise(start))
    end_date = F.when(F.col("action") == "delete", None).otherwise(asof)
    return j.select(*STOCK_SERIES, "action", start_date.alias("start_date"), end_date.alias("end_date"))


def first_day(feed: DataFrame, ts_col: str = "datetime") -> str:
    """The earliest day of a feed, from which whole histories are loaded."""
    return str(feed.agg(F.min(F.col(ts_col)).cast("date")).first()[0] or "1970-01-01")


def feed_a_id(symbol: str = "symbol", exchange: str = "exchange") -> F.Column:
    suffix = F.when(F.col(exchange) == "SSE", ".XSHG").when(F.col(exchange) == "SZSE", ".XSHE")
    return F.concat(F.col(symbol), suffix)


def select_planned(feed: DataFrame, plan: DataFrame, id_col: str, id_expr: F.Column,
                   ts_col: str = "datetime") -> DataFrame:
    """Feed rows of planned loads within each stock's own day range.

    The plan has one row per stock and is broadcast; the day range is a
    residual condition on the equi join by id. The earliest start day of the
    plan also bounds the scan as a literal, which the parquet reader uses to
    skip row groups older than any load. A text time column (``yyyy-MM-dd ...``)
    is bounded by text comparison.
    """
    planned = plan.where(F.col("action") != "delete")
    lo = planned.agg(F.min("start_date")).first()[0]
    if lo is None:
        return feed.where(F.lit(False))
    if ts_col == "datetime":
        feed = feed.where(F.col(ts_col) >= F.lit(str(lo)).cast("timestamp_ntz"))
    else:
        feed = feed.where(F.col(ts_col) >= F.lit(str(lo)))
    loads = F.broadcast(planned.select(id_expr.alias("_id"), "start_date", "end_date"))
    day = times.day_of(ts_col) if ts_col == "datetime" else F.to_date(F.col(ts_col))
    cond = ((F.col(id_col) == F.col("_id")) & (day >= F.col("start_date")) & (day <= F.col("end_date")))
    return feed.join(loads, cond, "left_semi")


def _checkpointed(df: DataFrame) -> DataFrame:
    return materialise(df)


def _resuming(plan: DataFrame) -> DataFrame:
    """Stocks whose loaded rows all lie after their stored bars: appends resume
    the day after the high-water mark, and backfilled stocks have none stored."""
    return plan.where(F.col("action").isin("append", "backfill")).select(*STOCK_SERIES)


def refresh_vendor_bars(spark: SparkSession, table: str, feed_a: DataFrame, universe: DataFrame,
                        stock_factors: DataFrame, calendar: DataFrame, as_of: str,
                        history_start: str | None = None) -> DataFrame:
    """Daily run of the vendor-adjusted stock bar table; returns the load summary.

    Appends each kept stock's new days, restates stocks going ex from the
    feed, backfills added stocks and deletes dropped ones, in one rewrite.
    Whole histories start at the feed's first day unless ``history_start`` is given.
    """
    history_start = history_start or first_day(feed_a)
    stored = tables.read_bars(spark, table).where(F.col("interval") == "1m")
    plan = _checkpointed(refresh_plan(stored, universe, stock_factors, calendar, as_of, history_start))
    feed = select_planned(feed_a.where(codes.is_stock_feed_a("order_book_id")), plan, "order_book_id", feed_a_id())
    new = stores.with_open_interest(bar_ops.normalize_stock_bars(bar_ops.latest_feed_a(feed)))
    new, staging = tables.stage(new.dropDuplicates(schemas.BAR_KEY))
    drop = plan.where(F.col("action").isin("delete", "restate")).select(*STOCK_SERIES, F.lit("1m").alias("interval"))
    tables.rewrite_table(spark, table, new, drop, appendable=_resuming(plan), rows_staged=True)
    summary = _checkpointed(load_summary(new))
    for r in summary.collect():
        log.info("loaded %s.%s %s: %d bars %s..%s", r["symbol"], r["exchange"], r["interval"], r["bars"],
                 r["first_datetime"], r["last_datetime"])
    tables.drop_table(spark, staging)
    return summary


def refresh_raw_bars(spark: SparkSession, table: str, feed_a: DataFrame, universe: DataFrame,
                     stock_factors: DataFrame, history_start: str | None = None) -> None:
    """Maintain the unadjusted stock bar table with factors.

    Each kept series resumes after its own stored high-water mark; added
    stocks load from ``history_start``, by default the feed's first day; dropped ones are deleted. A bar's
    factor depends only on an event landing on that bar, so new rows get
    theirs from the new slice alone.
    """
    history_start = history_start or first_day(feed_a)
    marks = _checkpointed(spark.table(table).groupBy(*STOCK_SERIES).agg(F.max("datetime").alias("mark")))
    wanted = wanted_series(universe)
    plan = _checkpointed(
        wanted.join(marks, STOCK_SERIES, "left")
        .select(*STOCK_SERIES, feed_a_id().alias("_id"),
                F.coalesce("mark", F.lit(history_start).cast("date").cast("timestamp_ntz")
                           - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))).alias("_after")))
    feed = feed_a.where(codes.is_stock_feed_a("order_book_id"))
    # The mark is a bar start; a feed row is new when its start is after it.
    # The earliest mark also bounds the scan as a literal the reader can push.
    lo = plan.agg(F.min("_after")).first()[0]
    if lo is not None:
        feed = feed.where(F.col("datetime") > F.lit(str(lo)).cast("timestamp_ntz"))
    loads = F.broadcast(plan.select("_id", "_after"))
    feed = feed.join(loads, (F.col("order_book_id") == F.col("_id"))
                     & (times.bar_start("datetime") > F.col("_after")), "left_semi")
    latest = bar_ops.normalize_stock_bars(bar_ops.latest_feed_a(feed))
    opening = bar_ops.normalize_stock_bars(feed).select("symbol", "exchange", "datetime")
    with_f = adjust.with_factor_products(latest, stock_factors, opening_bars=opening)
    new = with_f.select(*[times.date_int("datetime").alias("date") if f.name == "date" else F.col(f.name)
                          for f in schemas.RAW_BARS.fields])
    dropped = marks.select(*STOCK_SERIES).join(wanted, STOCK_SERIES, "left_anti")
    dropped = _checkpointed(dropped.withColumn("interval", F.lit("1m")))
    tables.rewrite_table(spark, table, new, dropped, key=["symbol", "exchange", "datetime"],
                         series_key=tables.SERIES_KEY, appendable=plan.select(*STOCK_SERIES))


ADJUSTED_STORE2_COLUMNS = ["datetime", "date", "symbol", "open_price", "high_price", "low_price",
                           "close_price", "turnover", "volume"]
# The exchange is kept too, as two exchanges may use the same symbol.
ADJUSTED_STORE2 = schemas._struct(
    ("datetime", schemas.TS), ("date", schemas.I), ("symbol", schemas.S), ("exchange", schemas.S), ("open_price", schemas.D),
    ("high_price", schemas.D), ("low_price", schemas.D), ("close_price", schemas.D), ("turnover", schemas.D),
    ("volume", schemas.D))
# What both adjusted stores were last brought to: each series' last bar and pending factor.
ADJUSTED_STATE = schemas._struct(("symbol", schemas.S), ("exchange", schemas.S), ("mark", schemas.TS), ("ex_f", schemas.D))
SAME_FACTOR = 1e-12


def refresh_adjusted_bars(spark: SparkSession, table: str, store2: str, raw_table: str,
                          stock_factors: DataFrame, as_of: str) -> None:
    """Build or refresh forward-adjusted bars from the stored raw bar table.

    A small table beside the first store (``<table>_state``) holds, per series,
    the last bar that both stores have and the pending factor their prices
    carry: the product of announced events whose ex-date lies after that bar.
    It is written last. A series only appends its new bars, on the same pending
    factor, while both stores agree with that state, the pending factor is
    unchanged and no event landed on a new bar. Every other series is restated
    whole in both stores: new ones, those whose event landed, was announced or
    passed without a bar to land on, and those that an interrupted run left in
    one store only. Stocks no longer in the raw table are deleted.

    The raw table is read narrowly: the per-series marks and last bars are
    small checkpointed tables; restated stocks are matched on their bucket
    too, so dynamic pruning skips other buckets; appended rows are read only
    from the months on or after the earliest mark of the stocks appending.
    """
    state = f"{table}_state"
    tables.create_table(spark, state, ADJUSTED_STATE)
    last_bars = lambda name: _checkpointed(spark.table(name).groupBy(*STOCK_SERIES).agg(F.max("datetime").alias("mark")))
    marks, marks2, raw_last = last_bars(table), last_bars(store2), last_bars(raw_table)
    raw = spark.table(raw_table)
    bar_cols = ["symbol", "exchange", "datetime", "interval", "volume", "open_price", "high_price",
                "low_price", "close_price", "turnover", "ex_factor"]
    pending = adjust.pending_ex_factor(raw_last.withColumnRenamed("mark", "datetime"), stock_factors, as_of)
    wanted = _checkpointed(raw_last.join(pending, STOCK_SERIES, "left")
                           .select(*STOCK_SERIES, "mark", F.coalesce("ex_f", F.lit(1.0)).alias("ex_f")))
    landed = (raw.where(F.col("ex_factor") != 1.0).select(*STOCK_SERIES, "datetime")
              .join(marks, STOCK_SERIES).where(F.col("datetime") > F.col("mark")))
    in_step = (spark.table(state).withColumnRenamed("ex_f", "applied")
               .join(marks, [*STOCK_SERIES, "mark"], "left_semi").join(marks2, [*STOCK_SERIES, "mark"], "left_semi"))
    kept_marks = _checkpointed(
        in_step.join(wanted.drop("mark"), STOCK_SERIES)
        .where(F.abs(F.col("ex_f") / F.col("applied") - 1) < SAME_FACTOR)
        .join(landed, STOCK_SERIES, "left_anti").select(*STOCK_SERIES, "mark", "ex_f"))
    restate = _checkpointed(wanted.select(*STOCK_SERIES).join(kept_marks, STOCK_SERIES, "left_anti"))
    restate_keys = tables.layout(restate.withColumn("datetime", F.lit(None).cast("timestamp_ntz")),
                                 STOCK_SERIES, tables.table_buckets(spark, raw_table)).select(*STOCK_SERIES, "bucket")
    full = raw.join(F.broadcast(restate_keys), [*STOCK_SERIES, "bucket"], "left_semi").select(*bar_cols)
    restated_rows = _adjust_series(full, wanted.select(*STOCK_SERIES, "ex_f"))
    lo = kept_marks.agg(F.min("mark")).first()[0]
    tail = raw.where(F.lit(False)) if lo is None else raw.where(F.col("month") >= lo.year * 100 + lo.month)
    appended = (tail.select(*bar_cols).join(F.broadcast(kept_marks), STOCK_SERIES)
                .where(F.col("datetime") > F.col("mark")))
    appended = adjust.apply_factor(appended, 1.0 / F.col("ex_f")).drop("mark", "ex_f", "ex_factor")
    new = stores.with_open_interest(restated_rows.unionByName(appended))
    new, staging = tables.stage(new.dropDuplicates(schemas.BAR_KEY))
    dropped = marks.union(marks2).select(*STOCK_SERIES).distinct().join(raw_last, STOCK_SERIES, "left_anti")
    drop = _checkpointed(restate.unionByName(dropped).withColumn("interval", F.lit("1m")))
    kept = kept_marks.select(*STOCK_SERIES)
    tables.rewrite_table(spark, table, new, drop, appendable=kept, rows_staged=True)
    s2 = new.select(*[times.date_int("datetime").alias("date") if c == "date" else F.col(c)
                      for c in ADJUSTED_STORE2.fieldNames()])
    tables.rewrite_table(spark, store2, s2, drop.select(*STOCK_SERIES), key=[*STOCK_SERIES, "datetime"],
                         series_key=STOCK_SERIES, appendable=kept, rows_staged=True)
    tables.truncate_reload(wanted, state)
    tables.drop_table(spark, staging)


def _adjust_series(raw_rows: DataFrame, pending: DataFrame) -> DataFrame:
    """Forward-adjust raw rows (with their ``ex_factor``) of whole series, whose
    pending factors are given."""
    events = (raw_rows.where(F.col("ex_factor") != 1.0)
              .select(*STOCK_SERIES, F.col("datetime").alias("ex_datetime"), "ex_factor"))
    b, i = raw_rows.drop("ex_factor").alias("b"), bounded_broadcast(adjust.factor_intervals(events)).alias("i")
    cond = ((F.col("b.symbol") == F.col("i.symbol")) & (F.col("b.exchange") == F.col("i.exchange"))
            & (F.col("i.start").isNull() | (F.col("b.datetime") >= F.col("i.start")))
            & (F.col("i.end").isNull() | (F.col("b.datetime") < F.col("i.end"))))
    j = b.join(i, cond, "left").select(
        "b.*", F.coalesce("i.cum", F.lit(1.0)).alias("cum_factor"),
        F.coalesce("i.last_cum", F.lit(1.0)).alias("last_cum"))
    return adjust.forward_adjust(j, pending).select(*[c for c in schemas.BAR_COLUMNS if c != "open_interest"])


def refresh_feed_b_bars(spark: SparkSession, table: str, feed_b: DataFrame, universe: DataFrame,
                        stock_factors: DataFrame, calendar: DataFrame, as_of: str,
                        history_start: str | None = None) -> None:
    """Maintain feed B stock bars: merge auction bars, forward-fill, shift to bar start.

    Appended days are filled across the gap from the stored last bar of the
    series (already filled, so it carries every column's latest value). That bar
    is put before all others. The rows to fill are staged, as both phases of the
    fill read them.
    Restated, backfilled and deleted stocks follow the shared plan; whole
    histories start at the feed's first day unless ``history_start`` is given.
    """
    history_start = history_start or first_day(feed_b, "time")
    stored = tables.read_bars(spark, table).where(F.col("interval") == "1m")
    plan = _checkpointed(refresh_plan(stored, universe, stock_factors, calendar, as_of, history_start))
    b_id = F.concat("symbol", F.when(F.col("exchange") == "SSE", ".SH").when(F.col("exchange") == "SZSE", ".SZ"))
    feed = select_planned(feed_b, plan, "code", b_id, ts_col="time")
    once = bar_ops.by_series_day(bar_ops.normalize_feed_b_bars(feed)).dropDuplicates([*STOCK_SERIES, bar_ops.DAY, "datetime"])
    merged = bar_ops.merge_session_open(once)
    appends = plan.where(F.col("action") == "append").select(*STOCK_SERIES)
    # Each appending stock's last stored bar lies on its mark day, so only the
    # months from the earliest such day on are read.
    lo = plan.where(F.col("action") == "append").agg(F.min(F.date_sub("start_date", 1))).first()[0]
    tail = spark.table(table).where(F.col("interval") == "1m")
    tail = tail.where(F.lit(False)) if lo is None else tail.where(F.col("month") >= lo.year * 100 + lo.month)
    before_all = F.lit("1900-01-01").cast("timestamp_ntz")
    carry = (tail.select(*schemas.BAR_COLUMNS).join(F.broadcast(appends), STOCK_SERIES, "left_semi")
             .groupBy(*STOCK_SERIES).agg(F.max_by(F.struct(*bar_ops.FILL_COLUMNS), "datetime").alias("_c"))
             .select(*STOCK_SERIES, *[F.col("_c." + c).alias(c) for c in bar_ops.FILL_COLUMNS])
             .withColumn("datetime", before_all))
    seeded = merged.select(*STOCK_SERIES, "datetime", *bar_ops.FILL_COLUMNS).unionByName(carry)
    seeded, staging = tables.stage(seeded)
    filled = bar_ops.forward_fill(bar_ops.by_series_day(seeded))
    new = (filled.where(F.col("datetime") > before_all)
           .withColumn("datetime", times.bar_start("datetime")).withColumn("interval", F.lit("1m")))
    new = stores.with_open_interest(new)
    drop = plan.where(F.col("action").isin("delete", "restate")).select(*STOCK_SERIES, F.lit("1m").alias("interval"))
    tables.rewrite_table(spark, table, new, drop, appendable=_resuming(plan))
    tables.drop_table(spark, staging)


def refresh_futures_bars(spark: SparkSession, table: str, feed_a: DataFrame, products: DataFrame,
                         futures_factors: DataFrame, calendar: DataFrame, now: str) -> None:
    """Maintain continuous futures minute bars.

    The window starts after the table's high-water mark and ends per the 15:02 cutoff.
    Products whose vendor roll ex-date falls in the window are restated whole (the vendor
    rebuilt their history), and so are added ones. Every other product resumes after its own last
    stored bar, so evening and weekend bars that came after the last run are loaded. No bar
    later than the window is stored, restated or not: the mark never passes a day whose
    rolls weren't looked at. Products no longer configured are deleted.
    """
    stored = tables.read_bars(spark, table).where(F.col("interval") == "1m")
    marks = _checkpointed(stored.groupBy("symbol", "exchange").agg(F.max("datetime").alias("mark")))
    mark = marks.agg(F.max("mark").alias("m")).select(F.to_date("m").alias("mark"))
    start = F.date_sub(F.lit(first_day(feed_a)).cast("date"), 1)
    case = mark.select(F.coalesce("mark", start).alias("mark"),
                       F.lit(now).cast("timestamp_ntz").alias("now"))
    window = _checkpointed(cal.refresh_window(case, calendar)).first()
    ws, we = (F.lit(window[c]).cast("date") for c in ("start_date", "end_date"))
    prods = products.dropDuplicates(["product"]).select("product", "exchange")
    configured = prods.select(codes.continuous_symbol("product").alias("symbol"), "exchange", F.upper("product").alias("_u"))
    rolled = (futures_factors.where(F.col("ex_date").between(ws, we)).select(F.upper("underlying_symbol").alias("_u")).distinct()
              .join(configured, "_u").select("symbol", "exchange", "_u"))
    added = configured.join(marks, ["symbol", "exchange"], "left_anti")
    whole = _checkpointed(rolled.unionByName(added).distinct())
    # A bar that ends at midnight belongs to the day it started on.
    window_feed = feed_a.where(F.col("datetime") < F.date_add(we, 1).cast("timestamp_ntz"))
    of_whole = F.upper("order_book_id") == F.concat("_u", F.lit("888"))
    restated = stores.futures_bars(window_feed.join(F.broadcast(whole.select("_u")), of_whole, "left_semi"), products)
    resuming = marks.join(whole, ["symbol", "exchange"], "left_anti").join(configured.select("symbol", "exchange"), ["symbol", "exchange"])
    # The feed labels bars by their end, so those after a stored start may begin one minute later.
    lowest = F.lit(resuming.agg(F.min("mark")).first()[0]).cast("timestamp_ntz")
    resumed = (stores.futures_bars(window_feed.where(F.col("datetime") > lowest), products)
               .join(F.broadcast(resuming), ["symbol", "exchange"]).where(F.col("datetime") > F.col("mark")).drop("mark"))
    dropped = marks.select("symbol", "exchange").join(configured, ["symbol", "exchange"], "left_anti")
    drop = _checkpointed(dropped.unionByName(whole.select("symbol", "exchange")).withColumn("interval", F.lit("1m")))
    new, staging = tables.stage(resumed.unionByName(restated).dropDuplicates(schemas.BAR_KEY))
    # The new bars of resuming products lie after everything stored for them.
    tables.rewrite_table(spark, table, new, drop, appendable=resuming.select("symbol", "exchange"), rows_staged=True)
    tables.drop_table(spark, staging)


def change_products(spark: SparkSession, table: str, feed_a: DataFrame, daily: DataFrame, listings: DataFrame,
                    products: DataFrame, futures_factors: DataFrame, calendar: DataFrame, now: str) -> None:
    """Bring a table of continuous minute bars and contract daily bars to a changed product list.

    Added products get their whole history in both datasets, dropped ones lose both, and kept
    ones get what came after their last stored bars. A second run changes nothing.
    """
    refresh_futures_bars(spark, table, feed_a, products, futures_factors, calendar, now)
    resume_contract_daily(spark, table, daily, listings, products)


def resume_contract_daily(spark: SparkSession, table: str, daily: DataFrame, listings: DataFrame, products: DataFrame) -> None:
    """Add the daily bars after each contract's last stored one, and delete those of products no longer listed."""
    series = ["symbol", "exchange"]
    marks = _checkpointed(tables.read_bars(spark, table).where(F.col("interval") == "d").groupBy(*series).agg(F.max("datetime").alias("mark")))
    listed = products.select(F.upper("product").alias("_u"), "exchange").distinct()
    dropped = marks.withColumn("_u", F.upper(codes.contract_product("symbol"))).join(F.broadcast(listed), ["_u", "exchange"], "left_anti")
    rows = stores.contract_daily_bars(daily, listings, products)
    new = rows.join(F.broadcast(marks), series, "left").where("mark IS NULL OR datetime > mark").drop("mark")
    new, staging = tables.stage(new.dropDuplicates(schemas.BAR_KEY))
    tables.rewrite_table(spark, table, new, dropped.select(*series, F.lit("d").alias("interval")),
                         appendable=new.select(*series, "interval"), rows_staged=True)
    tables.drop_table(spark, staging)


def refresh_contract_daily(spark: SparkSession, table: str, daily: DataFrame, listings: DataFrame,
                           products: DataFrame, sdate: str | None = None, edate: str | None = None,
                           excluded: list[str] | None = None) -> None:
    """Load daily bars of listed contracts for a day or range; reloading replaces."""
    rows = stores.contract_daily_bars(daily, listings, products, sdate, edate, excluded)
    tables.rewrite_bars(spark, table, rows)


# The columns of the ledger that its narrow copy has.
NARROW_LEDGER = schemas._struct(
    ("order_book_id", schemas.S), ("ex_date", schemas.DT), ("book_closure_date", schemas.DT),
    ("ex_factor", schemas.D), ("ex_cum_factor", schemas.D))


def refresh_factor_ledger(spark: SparkSession, ledger: str, narrow: str, stock_factors: DataFrame,
                          dividends: DataFrame, splits: DataFrame, feed_a: DataFrame, as_of: str) -> DataFrame:
    """Append new events to the ledger by natural key and reload the narrow copy.

    Nothing is written when no event is new. Returns the appended rows.
    """
    from barsmith.operators import actions

    full = actions.factor_ledger(stock_factors, dividends, splits, feed_a, as_of)
    appended = tables.append_new_rows(full, ledger, ["order_book_id", "ex_date", "book_closure_date"])
    if appended.limit(1).count() > 0:
        tables.truncate_reload(spark.table(ledger).select(*spark.table(narrow).columns), narrow)
    return appended


def extend_calendar(spark: SparkSession, stores_: list[str], feed: DataFrame, today: str,
                    history_start: str = "2005-01-01") -> DataFrame:
    """Append feed days after the stored last day to each calendar store.

    Returns the appended rows (computed once, from the first store).
    """
    rows = cal.calendar_extension(spark.table(stores_[0]), feed, today, history_start)
    staged = materialise(rows)
    for name in stores_:
        staged.select(*spark.table(name).columns).write.insertInto(name)
    return staged

