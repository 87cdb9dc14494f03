"""Versions of bars, landed daily bars and backtests, against plain code on small rows made up for the tests."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.jobs import contracts, futures
from barsmith.operators import backtest, versions
from barsmith.sources import feeds, tables
from barsmith.streaming import rolls

T, D = dt.datetime, dt.date


def _delivery(close, received, bar=1, volume=1.0):
    return ("600001.XSHG", T(2024, 3, 1, 9, 30 + bar), 1.0, 1.0, 1.0, close, volume, 1.0, None, T(2024, 3, 2, received))


def _versions(table):
    return sorted((r["datetime"].minute - 30, r["version"], r["close"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour)
                  for r in table.collect())


def test_late_delivery_splits_a_version(spark):
    name = tables.new_table_name(spark, "versions_case")
    versions.create_version_table(spark, name)
    add = lambda *rows: versions.add_deliveries(spark, name, spark.createDataFrame(list(rows), schemas.FEEDS["feed_a_minute"]))
    add(_delivery(5.0, 1), _delivery(5.0, 3), _delivery(5.0, 3), _delivery(None, 2, bar=2))
    assert _versions(spark.table(name)) == [(1, 1, 5.0, 1, None), (2, 1, None, 2, None)]
    add(_delivery(6.0, 2), _delivery(None, 4, bar=2), _delivery(7.0, 1, bar=3))
    want = [(1, 1, 5.0, 1, 2), (1, 2, 6.0, 2, 3), (1, 3, 5.0, 3, None), (2, 1, None, 2, None), (3, 1, 7.0, 1, None)]
    assert _versions(spark.table(name)) == want
    add(_delivery(6.0, 2), _delivery(7.0, 1, bar=3))
    assert _versions(spark.table(name)) == want
    assert _versions(versions.bars_known_at(spark.table(name), "2024-03-02 02:30:00")) == [want[1], want[3], want[4]]


def test_landed_days_are_read_once_in_order(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        daily = feeds.read_table(spark, f"{data_dir}/{scale}", "contract_daily").dropDuplicates(["order_book_id", "date"])
        got = contracts.stream_contract_daily(spark, f"{data_dir}/{scale}").cache()
        assert got.select(*daily.columns).exceptAll(daily).isEmpty() and got.count() == daily.count()
        files = got.groupBy("product", "date").agg(F.min("file_no").alias("low"), F.max("file_no").alias("high")).orderBy("product", "date").collect()
        assert all(f["low"] == f["high"] for f in files) and len({f["low"] for f in files}) > 1
        assert all(a["product"] != b["product"] or a["low"] <= b["low"] for a, b in zip(files, files[1:]))


def test_roll_stream_takes_days_spread_over_files(spark, sf001, tmp_path):
    daily, name = feeds.read_table(spark, sf001, "contract_daily"), tables.new_table_name(spark, "rolls")
    tables.create_table(spark, name, schemas.ROLLS)
    daily.repartition(5).write.parquet(f"{tmp_path}/landed")
    rolls.run_roll_stream(spark, f"{tmp_path}/landed", name, f"{tmp_path}/checkpoint",
                          feeds.read_table(spark, sf001, "products"), feeds.read_table(spark, sf001, "trade_days"))
    want = futures.roll_ledger(spark, sf001)
    assert sorted(map(repr, spark.table(name).select(*want.columns).collect())) == sorted(map(repr, want.collect()))


def _plain_crossover(closes, fast, slow):
    equity = peak = 1.0
    trades, drawdown, held = 0, 0.0, False
    for i in range(slow, len(closes)):
        mean = lambda n: sum(closes[i - n:i]) / n
        wanted = mean(fast) > mean(slow) * (1 + 1e-9)
        trades += wanted and not held
        held = wanted
        equity *= closes[i] / closes[i - 1] if held else 1
        peak = max(peak, equity)
        drawdown = max(drawdown, 1 - equity / peak)
    return len(closes), trades, equity, drawdown


def test_crossover_equals_a_plain_loop(spark):
    chance = random.Random(5)
    series = {"short": [1.0] * 6, "flat": [0.1] * 40, "long": [100.0], "other": [3.0]}
    for name in ("long", "other"):
        for _ in range(150):
            series[name].append(series[name][-1] * math.exp(chance.gauss(0, 0.05)))
    rows = [(name, T(2024, 1, 1) + dt.timedelta(hours=i), c) for name, closes in series.items() for i, c in enumerate(closes)]
    rows += [("long", T(2025, 1, 1), None), ("long", T(2023, 1, 1), 0.0), ("none", T(2024, 1, 1), None)]
    closes = spark.createDataFrame(rows, "id string, datetime timestamp_ntz, close double")
    fast, slow = (2, 3), (6, 9)
    want = {(name, f, s): _plain_crossover(c, f, s) for name, c in series.items() for f in fast for s in slow if len(c) > s}
    for scale in (1.0, 7.0):
        got = backtest.crossover(closes.withColumn("close", F.col("close") * scale), fast, slow, size=20).collect()
        assert {(r["id"], r["fast"], r["slow"]) for r in got} == set(want)
        for r in got:
            found, plain = (r["bars"], r["trades"], r["equity"], r["max_drawdown"]), want[r["id"], r["fast"], r["slow"]]
            assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(found, plain)), (r, plain)


def _partitions_read(df):
    """The partition folders whose files the plan of a DataFrame reads."""
    return {tuple(part for part in file.split("/") if "=" in part) for file in df.inputFiles()}


def test_only_touched_partitions_are_read(spark):
    name = tables.new_table_name(spark, "pruned_case")
    tables.create_bars_table(spark, name, buckets=4)
    bars = [(f"60000{i}", "SSE", T(2024, month, 1), "1m", *[1.0] * 7) for i in range(8) for month in (1, 2, 3)]
    tables.append_bars(spark, name, spark.createDataFrame(bars, schemas.BARS))
    stored, parts = spark.table(name), tables.BAR_PARTITIONS
    batch = tables.bars_layout(spark.createDataFrame([b for b in bars if b[0] == "600003" and b[2].month == 2], schemas.BARS), 4)
    bucket = batch.first()["bucket"]
    folder = lambda month: ("interval=1m", f"month={month}", f"bucket={bucket}")
    assert len(_partitions_read(stored)) > 3
    assert _partitions_read(tables.within_partitions(stored, batch, parts)) == {folder(202402)}
    series = batch.select(*tables.SERIES_KEY)
    held = tables.partitions_of_series(stored, series, tables.SERIES_KEY, parts, 4)
    assert _partitions_read(held) == {folder(month) for month in (202401, 202402, 202403)}
    assert {tuple(r) for r in held.collect()} == {("1m", 202400 + month, bucket) for month in (1, 2, 3)}
    tables.delete_symbols(spark, name, series)
    assert spark.table(name).count() == 21 and spark.table(name).where("symbol = '600003'").isEmpty()
