"""Futures contract operators: the product dimension, daily contract bars
matched to products, listing filters, per-day leaders and the seeds of the
roll ledger.

Products and listings are bounded dimensions (one row per product, one per
contract), so they are broadcast. Per-day work groups by (product, date),
whose size is the number of contracts listed that day: a few dozen at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import codes


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per product (exact text), with its upper-case code and continuous symbol."""
    return (products.dropDuplicates(["product"])
            .select("product", "exchange", "multiplier", "price_tick", "session_class", "roll_threshold",
                    F.upper("product").alias("upper_product"),
                    codes.continuous_symbol("product").alias("continuous")))


def continuous_symbols(products: DataFrame) -> DataFrame:
    """Each product's id forms: upper code, vendor continuous id, stored symbol and full id."""
    p = products.dropDuplicates(["product"])
    return p.select("product", F.upper("product").alias("upper"),
                    codes.continuous_vendor_id("product").alias("vendor_id"),
                    codes.continuous_symbol("product").alias("symbol"),
                    codes.continuous_vt_symbol("product", "exchange").alias("vt_symbol"))


def contract_parts(contracts: DataFrame, col: str = "order_book_id") -> DataFrame:
    """Product (digits removed) and YYYYMM expiry of each distinct contract id."""
    return (contracts.select(col).distinct()
            .select(col, codes.contract_product(col).alias("product"),
                    codes.contract_expiry(col).alias("expiry")))


def _product_keys(products: DataFrame) -> DataFrame:
    return (product_dimension(products)
            .select("product", "exchange", "roll_threshold", "upper_product"))


def match_products(daily: DataFrame, products: DataFrame, col: str = "order_book_id") -> DataFrame:
    """Attach product (as listed), exchange and roll threshold to contract rows
    whose letters match a product case-insensitively; others are dropped."""
    keyed = daily.withColumn("upper_product", F.upper(codes.contract_product(col)))
    return keyed.join(F.broadcast(_product_keys(products)), "upper_product").drop("upper_product")


def contract_bars(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Daily contract bars, one per (order_book_id, date), matched to products.

    Repeated deliveries of a contract-day are identical, so any one is kept.
    """
    once = daily.dropDuplicates(["order_book_id", "date"])
    return match_products(once, products)


def listed_filter(daily: DataFrame, listings: DataFrame) -> DataFrame:
    """Contract rows whose contract was listed on their date (closed range,
    open-ended while still listed). Listings are one row per contract and are
    broadcast into a semi join."""
    lst = F.broadcast(listings.select(F.col("contract").alias("_c"), "listed_date", "delisted_date").alias("l"))
    cond = ((F.col("order_book_id") == F.col("l._c")) & (F.col("l.listed_date") <= F.col("date"))
            & (F.col("l.delisted_date").isNull() | (F.col("date") <= F.col("l.delisted_date"))))
    return daily.join(lst, cond, "left_semi")


def listed_contract_bars(daily: DataFrame, listings: DataFrame, products: DataFrame,
                         excluded: list[str] | None = None) -> DataFrame:
    """Daily bars of contracts listed that day, for configured products minus
    ``excluded`` (matched case-insensitively); repeats kept."""
    rows = match_products(listed_filter(daily, listings), products)
    if excluded:
        rows = rows.where(~F.upper("product").isin([e.upper() for e in excluded]))
    return rows


def top_volume_contract(bars: DataFrame) -> DataFrame:
    """Highest-volume contract per (product, date); ties go to the smallest id."""
    best = F.min_by(F.struct("order_book_id", "volume"), F.struct(-F.col("volume"), F.col("order_book_id")))
    return (bars.groupBy("product", "date").agg(best.alias("_b"))
            .select("product", "date", F.col("_b.order_book_id").alias("contract"), F.col("_b.volume").alias("volume")))


def nearest_expiry(bars: DataFrame) -> DataFrame:
    """Contract with the smallest YYMM expiry per (product, date); ids without
    four trailing digits are ignored; ties go to the smallest id."""
    e = bars.withColumn("expiry", codes.contract_expiry("order_book_id")).where(F.col("expiry").isNotNull())
    best = F.min(F.struct("expiry", "order_book_id"))
    return (e.groupBy("product", "date").agg(best.alias("_b"))
            .select("product", "date", F.col("_b.order_book_id").alias("contract"), F.col("_b.expiry").alias("expiry")))


def seed_by_liquidity(bars: DataFrame) -> DataFrame:
    """Each product's first day on which one contract leads both volume and
    open interest (ties at the maximum count as leading), with that contract
    (smallest id if several)."""
    day_max = bars.groupBy("product", "date").agg(F.max("volume").alias("_mv"), F.max("open_interest").alias("_mo"))
    leaders = (bars.join(day_max, ["product", "date"])
               .where((F.col("volume") == F.col("_mv")) & (F.col("open_interest") == F.col("_mo"))))
    first = leaders.groupBy("product").agg(F.min(F.struct("date", "order_book_id")).alias("_f"))
    return first.select("product", F.col("_f.date").alias("date"), F.col("_f.order_book_id").alias("contract"))


def seed_rolls(futures_factors: DataFrame, products: DataFrame, sdate: str) -> DataFrame:
    """One starting ledger row per product from the vendor's roll factors up to ``sdate``.

    Per product: the latest ex-date, the latest non-null ratio and spread
    factors, the latest ratio row's cumulative factor and the dominant contract
    of the latest row.
    """
    ff = futures_factors.where(F.col("ex_date") <= F.lit(sdate).cast("date"))
    ff = match_products(ff, products, "underlying_symbol")
    is_ratio = F.col("adjust_method") == "ratio"
    is_spread = F.col("adjust_method") == "spread"
    latest_ratio = F.max_by("ex_factor", F.when(is_ratio & F.col("ex_factor").isNotNull(), F.col("ex_date")))
    latest_spread = F.max_by("ex_factor", F.when(is_spread & F.col("ex_factor").isNotNull(), F.col("ex_date")))
    latest_cum = F.max_by("ex_cum_factor", F.when(is_ratio, F.col("ex_date")))
    agg = ff.groupBy("product", "exchange").agg(
        F.max("ex_date").alias("ex_date"),
        latest_ratio.alias("ex_factor"),
        latest_spread.alias("spread"),
        latest_cum.alias("ex_cum_factor"),
        F.max_by("dominant", F.struct("ex_date", "dominant")).alias("to_contract"))
    return agg.select(
        codes.continuous_vt_symbol("product", "exchange").alias("order_book_id"),
        "ex_date", F.col("ex_date").alias("book_closure_date"), "ex_factor",
        F.col("ex_factor").alias("ex_factor_theory"), "spread", "ex_cum_factor", "to_contract")
