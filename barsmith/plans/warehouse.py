"""One run that brings every stored table up to date, however many days were missed.

The warehouse is a set of tables, each kept by its own refresh. A run gives all of them what the
feeds had delivered by the end of one day, reports how many rows each table gained and how
many stored rows changed, and audits the last day that it stored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators import futures, quality, rolls
from barsmith.plans import refresh
from barsmith.sources import tables

#: The datasets that a run reports on.
DATASETS = ["refresh_raw_bars", "refresh_vendor_bars", "refresh_adjusted_bars", "refresh_feed_b_bars",
            "refresh_futures_bars", "refresh_contract_daily", "refresh_factor_ledger", "roll_history"]
# Tables that go with them: a second store of adjusted prices, the narrow ledger, and the last audit.
PRICES, NARROW, FINDINGS = "adjusted_prices", "narrow_ledger", "findings"


def create_warehouse(spark: SparkSession) -> dict[str, str]:
    """Create all tables, empty, and return the name of each dataset's table."""
    names = {dataset: tables.new_table_name(spark, dataset) for dataset in [*DATASETS, PRICES, NARROW, FINDINGS]}
    tables.create_series_table(spark, names["refresh_raw_bars"], schemas.RAW_BARS, tables.BAR_PARTITIONS)
    tables.create_series_table(spark, names[PRICES], refresh.ADJUSTED_STORE2, ["month", "bucket"])
    for dataset in DATASETS[1:6]:
        tables.create_bars_table(spark, names[dataset])
    for dataset, schema in (("refresh_factor_ledger", schemas.EX_FACTORS), ("roll_history", schemas.ROLLS),
                            (NARROW, refresh.NARROW_LEDGER), (FINDINGS, schemas.FINDINGS)):
        tables.create_table(spark, names[dataset], schema)
    return names


def delivered(landed: dict[str, DataFrame], day: str) -> dict[str, DataFrame]:
    """The landed tables with bars dated up to ``day`` only, by the feeds' own times. Of an event
    that was delivered with several factors, the smallest counts."""
    end = str(date.fromisoformat(day) + timedelta(1))
    event = ["order_book_id", "ex_date", "book_closure_date"]
    smallest = F.min_by(F.struct("*"), F.struct(F.isnull("ex_factor"), "ex_factor", "ex_cum_factor"))
    return landed | {
        "feed_a_minute": landed["feed_a_minute"].where(F.col("datetime") < F.lit(end).cast("timestamp_ntz")),
        "feed_b_minute": landed["feed_b_minute"].where(F.col("time") < end),
        "contract_daily": landed["contract_daily"].where(F.col("date") < F.lit(end).cast("date")),
        "stock_factors": landed["stock_factors"].groupBy(*event).agg(smallest.alias("e")).select("e.*"),
    }


def update(spark: SparkSession, names: dict[str, str], landed: dict[str, DataFrame], day: str) -> DataFrame:
    """Bring the tables of ``create_warehouse`` up to ``day``.

    ``landed`` holds the landed tables by name. Returns one row per dataset: ``total`` rows now,
    keys ``added``, and stored keys whose other columns ``changed``. A second run for the same day
    adds and changes nothing, and a run after missed days leaves what daily runs would have.
    """
    t = delivered(landed, day)
    fa, universe, factors, calendar, products = (t[n] for n in ("feed_a_minute", "universe_codes", "stock_factors", "trade_days", "products"))
    with tables.counted_changes() as counts:
        refresh.refresh_raw_bars(spark, names["refresh_raw_bars"], fa, universe, factors)
        refresh.refresh_adjusted_bars(spark, names["refresh_adjusted_bars"], names[PRICES], names["refresh_raw_bars"], factors, day)
        refresh.refresh_vendor_bars(spark, names["refresh_vendor_bars"], fa, universe, factors, calendar, day)
        refresh.refresh_feed_b_bars(spark, names["refresh_feed_b_bars"], t["feed_b_minute"], universe, factors, calendar, day)
        refresh.refresh_futures_bars(spark, names["refresh_futures_bars"], fa, products, t["futures_factors"], calendar, f"{day} 23:59:59")
        refresh.resume_contract_daily(spark, names["refresh_contract_daily"], t["contract_daily"], t["contract_listings"], products)
        refresh.refresh_factor_ledger(spark, names["refresh_factor_ledger"], names[NARROW], factors, t["dividends"], t["splits"], fa, day)
        ledger = names["roll_history"]
        events = rolls.continue_ledger(futures.contract_bars(t["contract_daily"], products), calendar, spark.table(ledger), "0001-01-01")
        tables.append_new_rows(events, ledger, ["order_book_id", "book_closure_date"])
    audit_last_day(spark, names, universe)
    rows = [(d, spark.table(names[d]).count(), counts[names[d]]["added"], counts[names[d]]["changed"]) for d in DATASETS]
    return spark.createDataFrame(rows, "dataset string, total long, added long, changed long")


def audit_last_day(spark: SparkSession, names: dict[str, str], universe: DataFrame) -> None:
    """Keep the faults of the last day that the stock bar tables hold, in place of the last audit's."""
    last = spark.table(names["refresh_vendor_bars"]).agg(F.to_date(F.max("datetime"))).first()[0]
    if last is not None:
        one, other = (tables.scan_bars(spark, names[d], "1m", str(last), str(last)) for d in ("refresh_vendor_bars", "refresh_feed_b_bars"))
        tables.truncate_reload(quality.audit_stored_day(one, other, universe, str(last)), names[FINDINGS])
