"""Stored tables that are refreshed in steps equal those built at once."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.jobs import contracts, quality
from barsmith.jobs import tables as jobs
from barsmith.jobs.calendar import lookahead_date
from barsmith.operators import quality as checks
from barsmith.operators import returns, rolls, stores
from barsmith.plans import refresh, repair, warehouse
from barsmith.sources import tables


def landed(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bars_table(spark, label):
    name = tables.new_table_name(spark, label)
    tables.create_bars_table(spark, name)
    return name


def test_futures_refreshed_in_steps_equal_a_full_build(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    products, factors, calendar = (landed(spark, folder, n) for n in ("products", "futures_factors", "trade_days"))
    one = landed(spark, folder, "feed_a_minute").where("order_book_id = 'AA888'")
    feed = one.unionByName(one.withColumn("order_book_id", F.lit("AB888")))  # a second product, made up of the first one's bars
    last = feed.agg(F.max("datetime")).first()[0]
    days = [r[0] for r in calendar.where(F.col("datetime") <= F.lit(last)).orderBy(F.desc("date")).select(F.date_format("datetime", "yyyy-MM-dd")).take(4)]
    steps = bars_table(spark, "steps")
    fewer = products.where("upper(product) <> 'AB'")
    for day, known in ((days[3], fewer), (days[2], fewer), (days[0], products)):
        # What has arrived by then; evening bars come only after the run.
        arrived = feed.where(F.col("datetime") <= F.lit(f"{day} 16:00:00").cast("timestamp_ntz"))
        refresh.refresh_futures_bars(spark, steps, arrived, known, factors, calendar, f"{day} 16:00:00")
    whole = bars_table(spark, "whole")
    refresh.refresh_futures_bars(spark, whole, arrived, products, factors, calendar, f"{days[0]} 16:00:00")
    one, other = tables.read_bars(spark, steps), tables.read_bars(spark, whole)
    assert one.count() == other.count() > 0
    assert one.exceptAll(other).count() == 0


def test_vendor_history_starts_with_the_feed(spark, sf001):
    feed = landed(spark, sf001, "feed_a_minute").where("order_book_id like '%.XSH%'")
    feed = feed.withColumn("datetime", F.expr("datetime - interval 18 years"))  # the same bars, made to start in 2005
    table = bars_table(spark, "vendor")
    universe, factors, calendar = (landed(spark, sf001, n) for n in ("universe_codes", "stock_factors", "trade_days"))
    refresh.refresh_vendor_bars(spark, table, feed, universe, factors, calendar, "2024-12-31")
    assert tables.read_bars(spark, table).agg(F.year(F.min("datetime"))).first()[0] == 2005


def test_seeds_are_the_incumbents_of_later_rolls(spark, sf001):
    ledger = tables.new_table_name(spark, "seeded")
    tables.create_table(spark, ledger, schemas.ROLLS)
    factors, products = landed(spark, sf001, "futures_factors"), landed(spark, sf001, "products")
    seeds = jobs.seed_ledger(ledger, factors, products, "2024-12-10")
    stored = spark.table(ledger)
    assert stored.count() == seeds.count() > 0
    jobs.seed_ledger(ledger, factors, products, "2024-12-10")
    assert spark.table(ledger).count() == seeds.count()
    day = "2024-12-20"
    events = rolls.roll_step(jobs.fjobs._contract_bars(spark, sf001), landed(spark, sf001, "trade_days"), spark.table(ledger), day)
    wrong = events.join(seeds.select("order_book_id", F.col("to_contract").alias("seed")), "order_book_id").where("from_contract <> seed")
    assert wrong.count() == 0


def test_nothing_is_written_without_new_rows(spark):
    name = tables.new_table_name(spark, "ledger")
    tables.create_table(spark, name, schemas.ROLLS)
    row = spark.createDataFrame([("A888.X",)], "order_book_id string")
    rows = row.select("order_book_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.ROLLS.fields[1:]])
    assert tables.append_new_rows(rows, name, ["order_book_id", "ex_date"]).count() == 1
    files = spark.table(name).inputFiles()
    assert tables.append_new_rows(rows, name, ["order_book_id", "ex_date"]).count() == 0
    spark.catalog.refreshTable(name)
    assert spark.table(name).inputFiles() == files


class AdjustedStores:
    """Raw bars and both adjusted stores, fed with a few made-up bars a day."""

    def __init__(self, spark):
        self.spark, self.bars, self.events = spark, [], []
        self.raw, self.one, self.two = (tables.new_table_name(spark, n) for n in ("raw", "one", "two"))
        tables.create_series_table(spark, self.raw, schemas.RAW_BARS, tables.BAR_PARTITIONS)
        tables.create_bars_table(spark, self.one)
        tables.create_series_table(spark, self.two, refresh.ADJUSTED_STORE2, ["month", "bucket"])

    def trade(self, stock, day, price):
        for minute in (31, 32):
            at = datetime(2024, 3, day, 9, minute)
            self.bars.append((stock, at, price, price, price, price, 100.0, 1000.0, None, at))

    def frames(self, stocks):
        feed = self.spark.createDataFrame(self.bars, schemas.FEEDS["feed_a_minute"])
        universe = self.spark.createDataFrame([(s,) for s in stocks], "code string")
        factors = self.spark.createDataFrame(self.events, "order_book_id string, book_closure_date date, ex_date date, ex_factor double")
        return feed, universe, factors

    def refresh(self, day, stocks=("000001.SZSE", "000001.SSE")):
        feed, universe, factors = self.frames(stocks)
        refresh.refresh_raw_bars(self.spark, self.raw, feed, universe, factors)
        refresh.refresh_adjusted_bars(self.spark, self.one, self.two, self.raw, factors, f"2024-03-{day:02}")

    def check(self, day, stocks=("000001.SZSE", "000001.SSE")):
        whole = stores.adjusted_bars(*self.frames(stocks), f"2024-03-{day:02}")
        columns = ["symbol", "exchange", "datetime", "close_price"]
        expected = sorted(map(tuple, whole.select(columns).collect()))
        assert sorted(map(tuple, self.spark.table(self.one).select(columns).collect())) == expected
        assert sorted(map(tuple, self.spark.table(self.two).select(columns).collect())) == expected
        return [row[-1] for row in expected if row[1] == "SZSE"]


def test_adjusted_prices_follow_an_event_without_a_bar(spark):
    kept = AdjustedStores(spark)
    kept.trade("000001.XSHE", 4, 10.0)
    kept.trade("000001.XSHG", 4, 30.0)  # another stock with the same symbol
    kept.events.append(("000001.XSHE", date(2024, 3, 5), date(2024, 3, 7), 2.0))
    kept.refresh(4)
    assert kept.check(4) == [10.0, 10.0]
    kept.trade("000001.XSHE", 5, 12.0)
    kept.refresh(5)
    assert kept.check(5) == [5.0, 5.0, 6.0, 6.0]
    old = set(spark.table(kept.one).inputFiles())
    kept.trade("000001.XSHE", 6, 14.0)
    kept.refresh(6)
    assert kept.check(6) == [5.0, 5.0, 6.0, 6.0, 7.0, 7.0]
    spark.catalog.refreshTable(kept.one)
    assert old < set(spark.table(kept.one).inputFiles())  # an unchanged pending event only appends
    kept.trade("000001.XSHE", 8, 14.0)  # suspended on the ex-date
    kept.refresh(8)
    assert kept.check(8) == [10.0, 10.0, 12.0, 12.0, 14.0, 14.0, 14.0, 14.0]
    kept.refresh(8, ["000001.SZSE"])
    kept.check(8, ["000001.SZSE"])


def test_a_stop_between_both_adjusted_stores_is_repaired(spark, monkeypatch):
    kept = AdjustedStores(spark)
    kept.trade("000001.XSHE", 4, 10.0)
    kept.trade("000001.XSHG", 4, 30.0)
    kept.refresh(4)
    kept.trade("000001.XSHE", 5, 12.0)
    kept.events.append(("000001.XSHG", date(2024, 3, 5), date(2024, 3, 7), 2.0))
    write = tables.rewrite_table

    def stop_at_second(session, name, *args, **kwargs):
        if name == kept.two:
            raise RuntimeError("stopped")
        write(session, name, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(tables, "rewrite_table", stop_at_second)
        with pytest.raises(RuntimeError, match="stopped"):
            kept.refresh(5)
    kept.refresh(5)
    kept.check(5)


def test_created_tables_hold_the_landed_rows(spark, sf001):
    rows = {r["table"]: r["rows"] for r in jobs.create_tables(spark, sf001).collect()}
    wanted = {"bars": quality.vendor_store(spark, sf001), "calendar": landed(spark, sf001, "trade_days"),
              "rolls": jobs.roll_history(spark, sf001)}
    assert {label: rows[label] for label in wanted} == {label: df.count() for label, df in wanted.items()}
    assert min(rows["raw_bars"], rows["ex_factors"], rows["bars"], rows["rolls"]) > 0


def test_lookahead_covers_the_years_of_the_calendar(spark, tmp_path):
    days = spark.sql("SELECT d AS date, CAST(to_date(CAST(d AS STRING), 'yyyyMMdd') AS TIMESTAMP_NTZ) AS datetime "
                     "FROM VALUES (20190603), (20200302) AS t(d)")
    days.write.parquet(f"{tmp_path}/trade_days.parquet")
    found = {str(r["day"]): str(r["ahead"]) for r in lookahead_date(spark, str(tmp_path)).collect()}
    assert len(found) == 731 and (min(found), max(found)) == ("2019-01-01", "2020-12-31")
    assert found["2020-02-29"] == "2021-02-28"


def test_morning_runs_miss_no_restated_product(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    products, calendar = (landed(spark, folder, n) for n in ("products", "trade_days"))
    one = landed(spark, folder, "feed_a_minute").where("order_book_id = 'AA888'")
    last = one.agg(F.max("datetime")).first()[0]
    days = [r[0] for r in calendar.where(F.col("datetime") <= F.lit(last)).orderBy(F.desc("date")).select(F.date_format("datetime", "yyyy-MM-dd")).take(5)]
    rolled = {"AA888": days[2], "AB888": days[1]}  # invented: two products roll on successive days
    factors = spark.createDataFrame([(i[:2], date.fromisoformat(d), None, None, 1.0, "ratio", "x") for i, d in rolled.items()],
                                    schemas.FEEDS["futures_factors"])

    def feed(clock):
        """What has arrived by then; from its roll day on the vendor delivers a product's whole history doubled."""
        return one.where(F.col("datetime") <= F.lit(clock).cast("timestamp_ntz")).crossJoin(
            spark.createDataFrame([(i, 2.0 if d <= clock[:10] else 1.0) for i, d in rolled.items()], "id string, f double")).select(
            F.col("id").alias("order_book_id"), "datetime", *[(F.col(c) * F.col("f")).alias(c) for c in ("open", "high", "low", "close")],
            "volume", "total_turnover", "open_interest", "received_at")

    steps, whole = bars_table(spark, "mornings"), bars_table(spark, "whole")
    for clock in (f"{days[3]} 16:00:00", f"{days[2]} 10:00:00", f"{days[1]} 10:00:00", f"{days[0]} 10:00:00", f"{days[0]} 16:00:00"):
        refresh.refresh_futures_bars(spark, steps, feed(clock), products, factors, calendar, clock)
    refresh.refresh_futures_bars(spark, whole, feed(clock), products, factors, calendar, clock)
    left, right = tables.read_bars(spark, steps), tables.read_bars(spark, whole)
    assert left.count() == right.count() > 0 and left.exceptAll(right).count() == 0


def test_changed_products_equal_a_build_for_the_new_list(spark, sf001):
    feed, daily, listings, products, factors, calendar = (
        landed(spark, sf001, n) for n in ("feed_a_minute", "contract_daily", "contract_listings", "products", "futures_factors", "trade_days"))
    names = sorted({r[0] for r in products.select("product").collect()}, key=str.upper)
    old, new = products.where(F.col("product").isin(names[1::2])), products.where(F.col("product").isin(names[:-1]))
    last = daily.agg(F.max("date")).first()[0]
    steps, whole = bars_table(spark, "changed"), bars_table(spark, "whole")
    run = lambda table, end, listed: refresh.change_products(
        spark, table, feed.where(F.to_date("datetime") <= F.lit(end)), daily.where(F.col("date") <= F.lit(end)), listings, listed, factors, calendar, f"{end} 16:00:00")
    run(steps, calendar.where(F.to_date("datetime") < F.lit(last)).agg(F.to_date(F.max("datetime"))).first()[0], old)
    for _ in range(2):
        run(steps, last, new)
    run(whole, last, new)
    left, right = tables.read_bars(spark, steps), tables.read_bars(spark, whole)
    assert {r[0] for r in right.select("interval").distinct().collect()} >= {"d"}
    assert left.count() == right.count() > 0 and left.exceptAll(right).count() == 0


def test_repair_reloads_damaged_days_only(spark, sf001):
    truth = stores.vendor_bars(landed(spark, sf001, "feed_a_minute"), landed(spark, sf001, "universe_codes"))
    first = truth.orderBy("symbol", "datetime").first()
    series, day = (F.col("symbol") == first["symbol"]), first["datetime"].date()
    on_day = series & (F.to_date("datetime") == F.lit(day))
    # Invented damage: a lost bar, a changed one, a copy and a bar of another time.
    times = [r[0] for r in truth.where(on_day).orderBy("datetime").select("datetime").take(4)]
    stored = truth.where(~(series & (F.col("datetime") == F.lit(times[0]))))
    stored = stored.withColumn("volume", F.when(series & (F.col("datetime") == F.lit(times[1])), -1.0).otherwise(F.col("volume")))
    copies = truth.where(series & F.col("datetime").isin(times[2:4]))
    late = F.when(F.col("datetime") == F.lit(times[3]), F.col("datetime") + F.expr("interval 9 hours")).otherwise(F.col("datetime"))
    name = bars_table(spark, "damaged")
    tables.append_bars(spark, name, stored.unionByName(copies.withColumn("datetime", late)))
    assert [tuple(r) for r in repair.repair_bars(spark, name, truth).collect()] == [
        (first["symbol"], first["exchange"], int(day.strftime("%Y%m%d")), 1, 2, 1)]
    assert repair.repair_bars(spark, name, truth).count() == 0
    assert tables.read_bars(spark, name).exceptAll(truth).count() == 0 == truth.exceptAll(tables.read_bars(spark, name)).count()


def test_audit_finds_faults_of_the_stored_day(spark, sf001):
    universe = landed(spark, sf001, "universe_codes")
    truth = stores.vendor_bars(landed(spark, sf001, "feed_a_minute"), universe)
    day = str(truth.agg(F.to_date(F.max("datetime"))).first()[0])
    at = F.date_format("datetime", "HH:mm")
    lost = F.count_if(at.between("10:00", "10:09")).alias("lost")
    full, bars, lost = truth.where(F.to_date("datetime") == F.lit(day)).groupBy("symbol").agg(F.count("*").alias("n"), lost).orderBy(F.desc("n"), "symbol").first()
    name = bars_table(spark, "audited")
    tables.append_bars(spark, name, truth.where(~((F.col("symbol") == full) & at.between("10:00", "10:09"))))
    scan = tables.scan_bars(spark, name, "1m", day, day)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and f">= {day[:4]}{day[5:7]})" in plan
    found = {(r["check_name"], r["symbol"]): r["observed"] for r in checks.audit_stored_day(scan, scan, universe, day).collect()}
    assert lost and found["bar_count", full] == bars - lost and not any(kind == "price_gap" for kind, _ in found)


def test_seeded_ledger_can_stop_and_go_on(spark, sf001):
    start = str(landed(spark, sf001, "futures_factors").agg(F.min("ex_date")).first()[0])
    steps, whole = jobs._ledger_table(spark), jobs._ledger_table(spark)
    for until in ("2023-06-30", "2024-02-01", "2024-02-02", None, None):
        contracts.extend_roll_ledger(spark, sf001, steps, start, until)
    ledger = contracts.extend_roll_ledger(spark, sf001, whole, start)
    rows = sorted(map(repr, ledger.collect()))
    assert sorted(map(repr, spark.table(steps).collect())) == rows and len(rows) > len(set(r[0] for r in ledger.select("order_book_id").collect()))
    seeded = ledger.where("reason = 'seed'").select("order_book_id")
    assert seeded.count() > 0 == ledger.where("reason = 'initial'").join(seeded, "order_book_id", "left_semi").count()


def test_correlations_match_a_plain_calculation(spark):
    draw = np.random.default_rng(2)
    closes = pd.DataFrame(draw.uniform(1, 2, (60, 7)), columns=list("abcdefg"), index=pd.date_range("2024-01-01", periods=60).date)
    closes["c"] = 5.0
    closes.loc[closes.index[3:45], "d"] = 0.0
    closes.loc[closes.index[10:20], "e"] = np.nan
    rows = [(i, day, None if np.isnan(v) else float(v)) for i in closes for day, v in closes[i].items()]
    found = {(r["id_1"], r["id_2"]): (r["days"], r["correlation"]) for r in returns.correlations(returns.daily_returns(spark.createDataFrame(rows, "id string, date date, close double"))).collect()}
    change = {i: closes[i][closes[i] > 0].pct_change(fill_method=None).dropna() for i in closes}
    expected = {}
    for a in closes:
        for b in closes:
            both = change[a].index.intersection(change[b].index)
            if a < b and len(both) >= 20:
                expected[a, b] = len(both), None if "c" in (a, b) else pytest.approx(np.corrcoef(change[a][both], change[b][both])[0, 1], abs=1e-12)
    assert found == expected and ("a", "d") not in found


def test_warehouse_updated_in_steps_equals_one_build(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    inputs = ["feed_a_minute", "feed_b_minute", "universe_codes", "stock_factors", "dividends", "splits",
              "contract_daily", "contract_listings", "products", "futures_factors", "trade_days"]
    given = {name: landed(spark, folder, name) for name in inputs}
    # A universe made up for the test, with the stock that goes ex after the first stop.
    given["universe_codes"] = spark.createDataFrame([("600000.SSE",), ("000001.SZSE",)], "code string")
    first, last = "2023-06-27", "2024-12-31"
    steps, whole = warehouse.create_warehouse(spark), warehouse.create_warehouse(spark)
    report = lambda names, day: {r["dataset"]: r for r in warehouse.update(spark, names, given, day).collect()}
    before = report(steps, first)
    stored = spark.table(steps["refresh_adjusted_bars"]).where("symbol = '600000'").count()
    after, again, built = report(steps, last), report(steps, last), report(whole, last)
    assert list(after) == warehouse.DATASETS and all(r["added"] == r["changed"] == 0 for r in again.values())
    assert {d: r["changed"] for d, r in after.items() if r["changed"]} == {"refresh_adjusted_bars": stored}
    for dataset in warehouse.DATASETS:
        one, other = (spark.table(names[dataset]).drop("create_date") for names in (steps, whole))
        keys = [f.name for f in one.schema if f.dataType.typeName() != "double"]
        assert after[dataset]["total"] == before[dataset]["total"] + after[dataset]["added"] == built[dataset]["total"] > 0
        assert one.select(keys).exceptAll(other.select(keys)).isEmpty()
        unique = [k for k in ("symbol", "exchange", "datetime", "order_book_id", "ex_date", "book_closure_date") if k in keys]
        assert tables.changed_rows(one, other, unique).isEmpty(), dataset


def test_changes_are_told_from_noise(spark):
    name = bars_table(spark, "counted")
    # Made-up bars: one stays but for rounding, one changes, one loses a price, one is new.
    bar = lambda minute, price: ("600000", "SSE", datetime(2024, 1, 2, 9, minute), "1m", 1.0, price, 1.0, 1.0, 1.0, 1.0, 0.0)
    rows = lambda *bars: spark.createDataFrame(bars, spark.table(name).select(*schemas.BAR_COLUMNS).schema)
    tables.upsert_bars(spark, name, rows(bar(30, 3.0), bar(31, 3.0), bar(32, 3.0)))
    with tables.counted_changes() as counts:
        tables.upsert_bars(spark, name, rows(bar(30, 3.0 + 1e-12), bar(31, 3.1), bar(32, None), bar(33, 3.0)))
    assert counts[name] == {"added": 1, "changed": 2}


def test_files_of_a_stored_table_do_not_grow_with_the_tasks_that_write(spark):
    name = bars_table(spark, "few_files")
    # Made-up bars of four months, spread over many tasks.
    bars = spark.range(400).repartition(16).select(
        F.lit("600000").alias("symbol"), F.lit("SSE").alias("exchange"), F.lit("1m").alias("interval"),
        F.expr("timestamp_ntz '2024-01-01 09:30:00' + make_interval(0, id % 4, 0, 0, 0, id div 4)").alias("datetime"),
        *[F.lit(1.0).alias(c) for c in schemas.BAR_COLUMNS if c not in schemas.BAR_KEY])
    files = lambda: spark.table(name).select(F.input_file_name()).distinct().count()
    tables.append_bars(spark, name, bars)
    assert files() == 4 and spark.table(name).count() == 400
    tables.upsert_bars(spark, name, bars.withColumn("volume", F.lit(2.0)))
    assert files() == 4 and spark.table(name).where("volume = 2").count() == 400


def test_feed_b_is_read_once_for_a_refresh(spark, sf001, monkeypatch):
    files = []
    write = tables.rewrite_table
    monkeypatch.setattr(tables, "rewrite_table", lambda spark, name, new, *rest, **named: (files.extend(new.inputFiles()), write(spark, name, new, *rest, **named)))
    name = bars_table(spark, "feed_b")
    feed, universe, factors, days = (landed(spark, sf001, t) for t in ("feed_b_minute", "universe_codes", "stock_factors", "trade_days"))
    refresh.refresh_feed_b_bars(spark, name, feed, universe, factors, days, "2024-12-31")
    # Both phases of the fill read the staged rows.
    assert files and not any("feed_b_minute" in file for file in files)
    assert tables.read_bars(spark, name).exceptAll(stores.feed_b_bars(feed, universe)).isEmpty()
