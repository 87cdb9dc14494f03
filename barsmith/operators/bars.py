"""Bar-level operators: deduplication, normalisation into the common bar
schema, slicing, union, and feed B's session-open merge and forward fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import codes, times

# Feed A and feed B columns and the common bar schema column each becomes.
FEED_PRICE_COLUMNS = [("open", "open_price"), ("high", "high_price"),
                      ("low", "low_price"), ("close", "close_price")]


def dedupe_latest(feed: DataFrame, key: list[str], order_by: str = "received_at") -> DataFrame:
    """One row per ``key``, the latest delivery (largest ``order_by``) winning.

    The exchange hashes on the whole key, so a single busy instrument spreads
    over every partition. Rows tied on ``order_by`` are identical by contract,
    so the pick among them is immaterial.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_by).desc())
    return (feed.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def latest_feed_a(feed_a: DataFrame) -> DataFrame:
    return dedupe_latest(feed_a, ["order_book_id", "datetime"])


def normalize_stock_bars(feed_a: DataFrame, keep_id: bool = False,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """Feed A stock bars in the common schema, labelled by bar start.

    Only ``.XSHG``/``.XSHE`` ids are kept; repeats stay (no deduplication).
    ``extra`` feed columns are passed through unchanged.
    """
    cols = [codes.code_symbol("order_book_id").alias("symbol"),
            codes.code_exchange("order_book_id").alias("exchange"),
            times.bar_start("datetime").alias("datetime"),
            F.lit("1m").alias("interval"),
            F.col("volume"),
            *[F.col(src).alias(dst) for src, dst in FEED_PRICE_COLUMNS],
            F.col("total_turnover").alias("turnover")]
    if keep_id:
        cols.append(F.col("order_book_id"))
    cols.extend(F.col(c) for c in extra)
    return feed_a.where(codes.is_stock_feed_a("order_book_id")).select(*cols)


def continuous_products(products: DataFrame) -> DataFrame:
    """Distinct products with their upper-case code for case-insensitive matching."""
    return (products.select("product", "exchange").dropDuplicates(["product"])
            .withColumn("upper_product", F.upper("product")))


def normalize_futures_bars(feed_a: DataFrame, products: DataFrame) -> DataFrame:
    """Feed A continuous futures bars (``RB888``) in the common schema.

    The symbol takes the product's native case (``rb888``) and the exchange
    comes from the product dimension, a broadcast join because it holds one
    row per product. Unknown products are dropped; repeats stay.
    """
    feed = feed_a.where(F.col("order_book_id").rlike("^[A-Za-z]+888$"))
    feed = feed.withColumn("upper_product", F.upper(F.regexp_replace("order_book_id", "888$", "")))
    joined = feed.join(F.broadcast(continuous_products(products)), "upper_product")
    return joined.select(
        codes.continuous_symbol("product").alias("symbol"),
        F.col("exchange"),
        times.bar_start("datetime").alias("datetime"),
        F.lit("1m").alias("interval"),
        F.col("volume"),
        *[F.col(src).alias(dst) for src, dst in FEED_PRICE_COLUMNS],
        F.col("total_turnover").alias("turnover"),
        F.col("open_interest"))


def normalize_contract_daily(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Contract daily bars in the common schema: id as symbol, midnight, interval ``d``."""
    feed = daily.withColumn("upper_product", F.upper(codes.contract_product("order_book_id")))
    joined = feed.join(F.broadcast(continuous_products(products)), "upper_product")
    return joined.select(
        F.col("order_book_id").alias("symbol"),
        F.col("exchange"),
        times.midnight("date").alias("datetime"),
        F.lit("d").alias("interval"),
        F.col("volume"),
        *[F.col(src).alias(dst) for src, dst in FEED_PRICE_COLUMNS],
        F.col("total_turnover").alias("turnover"),
        F.col("open_interest"))


def normalize_feed_b_bars(feed_b: DataFrame) -> DataFrame:
    """Feed B minute bars in the common schema; auction bars kept, no time shift."""
    return feed_b.select(
        codes.code_symbol("code").alias("symbol"),
        codes.code_exchange("code").alias("exchange"),
        times.parse_wall_time("time").alias("datetime"),
        F.lit("1m").alias("interval"),
        F.col("volume"),
        *[F.col(src).alias(dst) for src, dst in FEED_PRICE_COLUMNS],
        F.col("amount").alias("turnover"))


def select_bars(bars: DataFrame, symbols: DataFrame | None = None, interval: str | None = None,
                sdate: str | None = None, edate: str | None = None) -> DataFrame:
    """Slice bars by a symbol list, an interval and a closed range of whole days.

    The day range becomes a timestamp range so it pushes into the scan.
    """
    out = bars
    if interval is not None:
        out = out.where(F.col("interval") == interval)
    if sdate is not None:
        out = out.where(F.col("datetime") >= F.lit(sdate).cast("date").cast("timestamp_ntz"))
    if edate is not None:
        out = out.where(F.col("datetime") < F.date_add(F.lit(edate).cast("date"), 1).cast("timestamp_ntz"))
    if symbols is not None:
        out = out.join(F.broadcast(symbols.select("symbol").distinct()), "symbol", "left_semi")
    return out


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all by column name; a column missing from a batch is NULL."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


# Day of a bar, kept as a column by the series-day operators below so that
# one hash partitioning by (series, day) serves all of them.
DAY = "_day"


def with_day(bars: DataFrame) -> DataFrame:
    """``bars`` with the day column, added only if absent."""
    return bars if DAY in bars.columns else bars.withColumn(DAY, F.to_date("datetime"))


def by_series_day(bars: DataFrame, series: tuple[str, ...] = ("symbol", "exchange")) -> DataFrame:
    """Bars hash-partitioned by (series, day), with the day column.

    Deduplication on (series, day, datetime), the session-open merge and the
    within-day part of the forward fill all run on this partitioning, so the
    whole feed B chain shuffles its rows once. A series-day holds one day's
    bars, so even the busiest series spreads over as many tasks as it has days.
    """
    return with_day(bars).repartition(*series, DAY)


def merge_session_open(bars: DataFrame, series: tuple[str, ...] = ("symbol", "exchange")) -> DataFrame:
    """Fold feed B's 09:30 and 13:00 bars into the next minute and drop them.

    The bar exactly one minute earlier is the previous bar of the same
    series-day in time order (bars unique per series and datetime), read with
    ``lag`` over a (series, day) window. At 09:31 the auction's open replaces
    the open and widens high and low, and its volume and turnover are added;
    at 13:01 only the prices merge. A day column present in the input is kept.
    """
    b = with_day(bars)
    w = Window.partitionBy(*series, DAY).orderBy("datetime")
    prev_time = F.lag("datetime").over(w)
    follows_auction = ((prev_time == times.minus_minutes("datetime", 1))
                       & times.hhmm(prev_time).isin("09:30", "13:00"))
    tagged = b.select("*", *[F.when(follows_auction, F.lag(c).over(w)).alias(a) for c, a in
                             [("open_price", "_a_open"), ("volume", "_a_volume"), ("turnover", "_a_turnover")]])
    merged = tagged.where(~times.hhmm("datetime").isin("09:30", "13:00"))
    is_merge = times.hhmm("datetime").isin("09:31", "13:01") & F.col("_a_open").isNotNull()
    adds = times.hhmm("datetime") == "09:31"

    def add(c: str, a: str):
        return F.when(adds & F.col(a).isNotNull(), F.coalesce(F.col(c), F.lit(0.0)) + F.col(a)).otherwise(F.col(c))

    replaced = {
        "volume": add("volume", "_a_volume"),
        "open_price": F.when(is_merge, F.col("_a_open")).otherwise(F.col("open_price")),
        "high_price": F.when(is_merge, F.greatest("high_price", "_a_open")).otherwise(F.col("high_price")),
        "low_price": F.when(is_merge, F.least("low_price", "_a_open")).otherwise(F.col("low_price")),
        "turnover": add("turnover", "_a_turnover"),
    }
    return merged.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in bars.columns])


FILL_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "volume", "turnover"]


def carry_forward(bars: DataFrame, columns: list[str], series: tuple[str, ...] = ("symbol", "exchange"),
                  include_current: bool = True, prefix: str = "") -> DataFrame:
    """For each column, the latest non-null value of the same series at or
    before each row (strictly before when ``include_current`` is False).

    Two phases, so no task ever holds a whole series: a running window inside
    each (series, day), which spreads a busy series over its days; and a carry
    of each day's last values across days, computed on the per-day table (one
    row per series-day) and joined back on (series, day), the partitioning the
    first phase already has. A day column present in the input is used (and
    kept), so input already partitioned by (series, day) is not shuffled again.
    """
    day = DAY
    b = with_day(bars)
    frame = (Window.partitionBy(*series, day).orderBy("datetime")
             .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1))
    within = b.select("*", *[F.last(c, ignorenulls=True).over(frame).alias(f"_in_{c}") for c in columns])
    day_last = b.groupBy(*series, day).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("datetime"))).alias(f"_dl_{c}") for c in columns])
    earlier = Window.partitionBy(*series).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    carry = day_last.select(*series, day, *[F.last(f"_dl_{c}", ignorenulls=True).over(earlier).alias(f"_cy_{c}")
                                            for c in columns])
    joined = within.join(carry, [*series, day], "left")
    return joined.select(*bars.columns, *[F.coalesce(f"_in_{c}", f"_cy_{c}").alias(prefix + c) for c in columns])


def forward_fill(bars: DataFrame, columns: list[str] = FILL_COLUMNS,
                 series: tuple[str, ...] = ("symbol", "exchange")) -> DataFrame:
    """Fill NULLs with the latest earlier non-null value of the same series, across days.

    Non-null values are unchanged; leading NULLs stay NULL.
    """
    filled = carry_forward(bars, columns, series, prefix="_f_")
    return filled.select(*[F.col(f"_f_{c}").alias(c) if c in columns else F.col(c) for c in bars.columns])


def sequence_bars(bars: DataFrame, series: tuple[str, ...] = ("symbol", "exchange"),
                  name: str = "seq") -> DataFrame:
    """Each bar's 1-based position within its series in time order.

    Spark keeps no row order between stages, so order is exposed as a column.
    Two phases, so no task holds a whole series: positions inside each
    (series, day), plus each day's offset, the number of the series' bars on
    earlier days, taken over the per-day counts (one row per series-day) and
    joined back. Bars should be unique per (series, datetime); ties get an
    arbitrary order.
    """
    day = DAY
    b = with_day(bars)
    within = b.withColumn("_pos", F.row_number().over(Window.partitionBy(*series, day).orderBy("datetime")))
    earlier = Window.partitionBy(*series).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (b.groupBy(*series, day).agg(F.count(F.lit(1)).alias("_n"))
               .select(*series, day, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")))
    return (within.join(offsets, [*series, day])
            .select(*bars.columns, (F.col("_off") + F.col("_pos")).cast("long").alias(name)))
