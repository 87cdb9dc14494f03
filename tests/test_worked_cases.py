"""Boundary cases worked out by hand, on small rows built here."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import codes
from barsmith.operators import actions, adjust, bars, calendar, futures, quality, rolls, stores
from barsmith.sources import tables

D = dt.date
T = dt.datetime


def test_translate_code_padded(spark):
    df = spark.createDataFrame([("000001.SZSE   ",), (" 600000.SSE ",), ("ABC.XX",)], "code string")
    out = {r[0]: (r[1], r[2]) for r in df.select(
        codes.universe_code("code"), codes.translate_code("code", codes.FEED_A_SUFFIX),
        codes.translate_code("code", codes.FEED_B_SUFFIX)).collect()}
    assert out["000001.SZSE"] == ("000001.XSHE", "000001.SZ")
    assert out["600000.SSE"] == ("600000.XSHG", "600000.SH")
    assert out["ABC.XX"] == ("ABC.XX", "ABC.XX")


def test_split_code_unknown_suffix(spark):
    df = spark.createDataFrame([("600000.SH",), ("000001.XSHE",), ("AB888",), ("X.Y.Z",)], "code string")
    out = {r[0]: (r[1], r[2]) for r in df.select("code", codes.code_symbol("code"), codes.code_exchange("code")).collect()}
    assert out == {"600000.SH": ("600000", "SSE"), "000001.XSHE": ("000001", "SZSE"),
                   "AB888": ("AB888", ""), "X.Y.Z": ("X", "")}


def test_contract_expiry_needs_four_digits(spark):
    df = spark.createDataFrame([("RB2405",), ("RB888",), ("M505",)], "c string")
    out = dict(df.select("c", codes.contract_expiry("c")).collect())
    assert out == {"RB2405": 202405, "RB888": None, "M505": None}


def _bars(spark, rows):
    return spark.createDataFrame(rows, "symbol string, exchange string, datetime timestamp_ntz, "
                                       "open_price double, high_price double, low_price double, close_price double")


def test_forward_adjust_worked_example(spark):
    days = [T(2024, 1, 2, 9, 30), T(2024, 1, 3, 9, 30), T(2024, 1, 4, 9, 30), T(2024, 1, 5, 9, 30)]
    closes = [10.0, 10.0, 5.0, 4.0]
    b = _bars(spark, [("600000", "SSE", t, c, c, c, c) for t, c in zip(days, closes)])
    factors = spark.createDataFrame(
        [("600000.XSHG", D(2024, 1, 4), D(2024, 1, 3), D(2024, 1, 1), None, 2.0, 2.0),
         ("600000.XSHG", D(2024, 1, 5), D(2024, 1, 4), D(2024, 1, 1), None, 1.25, 2.5)],
        schemas.FEEDS["stock_factors"])
    with_p = adjust.with_factor_products(b, factors)
    out = {r["datetime"]: r for r in adjust.forward_adjust(with_p).collect()}
    assert [round(out[t]["factor"], 12) for t in days] == [0.4, 0.4, 0.8, 1.0]
    assert all(round(out[t]["close_price"], 12) == 4.0 for t in days)
    halved = {r["datetime"]: r for r in adjust.forward_adjust(with_p, 2.0).collect()}
    assert all(round(halved[t]["close_price"], 12) == 2.0 for t in days)


def test_event_without_opening_bar_is_lost(spark):
    b = _bars(spark, [("600000", "SSE", T(2024, 1, 4, 9, 31), 5.0, 5.0, 5.0, 5.0)])
    factors = spark.createDataFrame(
        [("600000.XSHG", D(2024, 1, 4), D(2024, 1, 3), D(2024, 1, 1), None, 2.0, 2.0)],
        schemas.FEEDS["stock_factors"])
    row = adjust.with_factor_products(b, factors).first()
    assert (row["ex_factor"], row["cum_factor"], row["last_cum"]) == (1.0, 1.0, 1.0)


@pytest.mark.parametrize("close,cash,lot,frm,to,ref,factor,spread", [
    (10.0, 5.0, 10, 1.0, 1.0, 9.5, 10 / 9.5, 0.5),
    (10.0, 0.0, 10, 1.0, 2.0, 5.0, 2.0, 5.0),
    (20.0, 5.0, 10, 10.0, 15.0, 13.0, 20 / 13, 7.0),
    (20.25, 0.0, 10, 1.0, 2.0, 10.12, 20.25 / 10.12, 20.25 - 10.12),
])
def test_theoretical_factor(spark, close, cash, lot, frm, to, ref, factor, spread):
    df = spark.createDataFrame([(close, cash, lot, frm, to)], "c double, cash double, lot int, f double, t double")
    p, fac, spr = actions.theoretical_ex_factor(F.col("c"), F.col("cash"), F.col("lot"), F.col("f"), F.col("t"))
    r = df.select(p, fac, spr).first()
    assert r[0] == pytest.approx(ref) and r[1] == pytest.approx(factor) and r[2] == pytest.approx(spread)


def test_corporate_actions_defaults_and_summed_cash(spark):
    events = spark.createDataFrame([("A.XSHG", D(2024, 5, 6), D(2024, 4, 30)), ("B.XSHG", D(2024, 5, 6), D(2024, 4, 30))],
                                   "order_book_id string, ex_date date, book_closure_date date")
    divs = spark.createDataFrame([("A.XSHG", D(2024, 5, 6), None, 3.0, 10), ("A.XSHG", D(2024, 5, 6), D(2024, 5, 1), 2.0, 10)],
                                 schemas.FEEDS["dividends"])
    splits = spark.createDataFrame([], schemas.FEEDS["splits"])
    out = {r["order_book_id"]: r for r in actions.join_corporate_actions(events, divs, splits).collect()}
    assert out["A.XSHG"]["cash"] == 5.0 and out["A.XSHG"]["record_date"] == D(2024, 5, 1)
    b = out["B.XSHG"]
    assert (b["cash"], b["round_lot"], b["split_coefficient_from"], b["split_coefficient_to"], b["record_date"]) == \
        (0.0, 10, 1.0, 1.0, D(2024, 4, 30))


def test_merge_session_open(spark):
    rows = [("600000", "SSE", T(2024, 1, 2, 9, 30), 100.0, 10.5, 10.9, 10.4, 10.6, 1000.0),
            ("600000", "SSE", T(2024, 1, 2, 9, 31), 50.0, 10.1, 10.3, 10.0, 10.2, 500.0),
            ("600000", "SSE", T(2024, 1, 2, 13, 0), 100.0, 10.5, 10.9, 10.4, 10.6, 1000.0),
            ("600000", "SSE", T(2024, 1, 2, 13, 1), 50.0, 10.1, 10.3, 10.0, 10.2, 500.0)]
    df = spark.createDataFrame(rows, "symbol string, exchange string, datetime timestamp_ntz, volume double, "
                                     "open_price double, high_price double, low_price double, close_price double, "
                                     "turnover double")
    out = {r["datetime"].time(): r for r in bars.merge_session_open(df).collect()}
    assert set(out) == {dt.time(9, 31), dt.time(13, 1)}
    a, p = out[dt.time(9, 31)], out[dt.time(13, 1)]
    assert (a["open_price"], a["high_price"], a["low_price"], a["close_price"], a["volume"]) == (10.5, 10.5, 10.0, 10.2, 150.0)
    assert (p["open_price"], p["high_price"], p["low_price"], p["close_price"], p["volume"]) == (10.5, 10.5, 10.0, 10.2, 50.0)


def test_forward_fill_across_days_keeps_leading_nulls(spark):
    rows = [("A", "SSE", T(2024, 1, 2, 9, 31), None, None), ("A", "SSE", T(2024, 1, 2, 9, 32), 1.0, None),
            ("A", "SSE", T(2024, 1, 3, 9, 31), None, 2.0)]
    df = spark.createDataFrame(rows, "symbol string, exchange string, datetime timestamp_ntz, close_price double, volume double")
    out = [(r["close_price"], r["volume"]) for r in
           bars.forward_fill(df, ["close_price", "volume"]).orderBy("datetime").collect()]
    assert out == [(None, None), (1.0, None), (1.0, 2.0)]


def test_next_and_previous_trading_day_across_year_end(spark):
    cal = spark.createDataFrame([(20231228, T(2023, 12, 28)), (20231229, T(2023, 12, 29)), (20240102, T(2024, 1, 2))],
                                schemas.CALENDAR)
    q = spark.createDataFrame([(D(2023, 12, 29),), (D(2023, 12, 31),), (D(2024, 1, 2),), (D(2023, 1, 1),)], "day date")
    nxt = dict(calendar.next_trading_day(q, cal).collect())
    prv = dict(calendar.previous_trading_day(q, cal).collect())
    assert nxt == {D(2023, 12, 29): D(2024, 1, 2), D(2023, 12, 31): D(2024, 1, 2), D(2024, 1, 2): None,
                   D(2023, 1, 1): D(2023, 12, 28)}
    assert prv == {D(2023, 12, 29): D(2023, 12, 28), D(2023, 12, 31): D(2023, 12, 29), D(2024, 1, 2): D(2023, 12, 29),
                   D(2023, 1, 1): None}


def test_refresh_window_cutoff(spark):
    days = [D(2024, 1, 8) + dt.timedelta(days=i) for i in range(5)]
    cal = spark.createDataFrame([(int(d.strftime("%Y%m%d")), T(d.year, d.month, d.day)) for d in days], schemas.CALENDAR)
    cases = spark.createDataFrame([(D(2024, 1, 8), T(2024, 1, 10, 15, 2)), (D(2024, 1, 8), T(2024, 1, 10, 15, 3)),
                                   (D(2024, 1, 10), T(2024, 1, 10, 15, 3))], "mark date, now timestamp_ntz")
    out = {(r["mark"], r["now"]): (r["start_date"], r["end_date"]) for r in calendar.refresh_window(cases, cal).collect()}
    assert out[(D(2024, 1, 8), T(2024, 1, 10, 15, 2))] == (D(2024, 1, 9), D(2024, 1, 9))
    assert out[(D(2024, 1, 8), T(2024, 1, 10, 15, 3))] == (D(2024, 1, 9), D(2024, 1, 10))
    assert out[(D(2024, 1, 10), T(2024, 1, 10, 15, 3))] == (None, None)


def test_bar_count_flags_both_sides(spark):
    rows = []
    for day, n in [(2, 239), (3, 240), (4, 241)]:
        for i in range(n):
            rows.append(("A", "SSE", T(2024, 1, day, 9, 30) + dt.timedelta(minutes=i), 1.0, 1.0, 1.0, 1.0))
    out = {r["date"]: r["observed"] for r in quality.check_bar_count(_bars(spark, rows)).collect()}
    assert out == {20240102: 239.0, 20240104: 241.0}


def test_price_gap_cancelling_and_one_sided(spark):
    key = "symbol string, exchange string, datetime timestamp_ntz, interval string, open_price double, high_price double, low_price double, close_price double"
    left = spark.createDataFrame([("A", "SSE", T(2024, 1, 2, 9, 30), "1m", 1.0, 2.0, 0.5, 1.5),
                                  ("A", "SSE", T(2024, 1, 2, 9, 31), "1m", 1.0, 2.0, 0.5, 1.5),
                                  ("A", "SSE", T(2024, 1, 2, 9, 32), "1m", 1.0, 2.0, 0.5, 1.5)], key)
    right = spark.createDataFrame([("A", "SSE", T(2024, 1, 2, 9, 30), "1m", 1.0, 2.25, 0.25, 1.5),
                                   ("A", "SSE", T(2024, 1, 2, 9, 31), "1m", 1.0, 2.0, 0.5, 1.48)], key)
    flagged = quality.check_price_gap(left, right).collect()
    assert [(r["datetime"], round(r["observed"], 6)) for r in flagged] == [(T(2024, 1, 2, 9, 31), 0.02)]
    lines = {(r["datetime"], r["field"]) for r in quality.reconcile_bars(
        left.withColumn("volume", F.lit(1.0)).withColumn("turnover", F.lit(1.0)).withColumn("open_interest", F.lit(0.0)),
        right.withColumn("volume", F.lit(1.0)).withColumn("turnover", F.lit(1.0)).withColumn("open_interest", F.lit(0.0))).collect()}
    assert (T(2024, 1, 2, 9, 30), "high_price") in lines and (T(2024, 1, 2, 9, 30), "low_price") in lines
    assert (T(2024, 1, 2, 9, 32), "row") in lines


def _roll_bars(spark, day, rows, threshold=0.5):
    data = [("rb", "SHFE", threshold, "RB", day, c, v, oi, cl) for c, v, oi, cl in rows]
    return spark.createDataFrame(data, "product string, exchange string, roll_threshold double, upper_product string, "
                                       "date date, order_book_id string, volume double, open_interest double, close double")


def _decide(day, rows, m=0.5, last=D(2024, 3, 1), incumbent="RB2405", on_missing="emit"):
    import pandas as pd
    state = rolls.RollState(incumbent, last)
    df = pd.DataFrame(rows, columns=["order_book_id", "volume", "open_interest", "close"])
    return rolls.decide_day(df, state, day, day + dt.timedelta(days=3), m, "rb888.SHFE", on_missing=on_missing)


BARS_0322 = [("RB2405", 1000.0, 2000.0, 3600.0), ("RB2409", 500.0, 1000.0, 3750.0), ("RB2410", 900.0, 1900.0, 3800.0)]


def test_roll_rule_liquidity_picks_nearest_expiry():
    ev = _decide(D(2024, 3, 22), BARS_0322)
    assert ev["to_contract"] == "RB2409" and ev["reason"] == "liquidity"
    assert ev["ex_factor"] == pytest.approx(0.96) and ev["spread"] == pytest.approx(-150.0)
    assert ev["remarks"] == "20240322 switch RB2405 to RB2409"


def test_roll_rule_cooldown_threshold_and_missing():
    assert _decide(D(2024, 3, 21), BARS_0322) is None
    assert _decide(D(2024, 3, 22), BARS_0322, m=0.8)["to_contract"] == "RB2410"
    assert _decide(D(2024, 3, 22), BARS_0322, m=1.0) is None
    missing = _decide(D(2024, 3, 22), BARS_0322[1:])
    assert (missing["to_contract"], missing["reason"], missing["ex_factor"]) == ("RB2410", "missing", None)
    assert _decide(D(2024, 3, 22), BARS_0322[1:], on_missing="hold") is None


def test_roll_step_in_spark_matches_rule(spark):
    day = D(2024, 3, 22)
    bars_df = _roll_bars(spark, day, BARS_0322)
    cal = spark.createDataFrame([(20240322, T(2024, 3, 22)), (20240325, T(2024, 3, 25))], schemas.CALENDAR)
    ledger = spark.createDataFrame([("rb888.SHFE", D(2024, 3, 1), D(2024, 3, 4), D(2024, 3, 1), None, None, None,
                                     "20240301 switch None to RB2405", None, "RB2405", "initial")], schemas.ROLLS)
    ev = rolls.roll_step(bars_df, cal, ledger, "2024-03-22").collect()
    assert len(ev) == 1 and ev[0]["to_contract"] == "RB2409" and ev[0]["ex_date"] == D(2024, 3, 25)
    assert ev[0]["ex_factor"] == pytest.approx(0.96)


def test_top_volume_tie_breaks_on_smallest_id(spark):
    b = _roll_bars(spark, D(2024, 3, 22), [("RB2409", 5.0, 1.0, 1.0), ("RB2405", 5.0, 1.0, 1.0)])
    assert futures.top_volume_contract(b).first()["contract"] == "RB2405"


def test_delete_last_symbol_of_partition_drops_it(spark):
    name = tables.new_table_name(spark, "test_delete")
    tables.create_bars_table(spark, name)
    rows = spark.createDataFrame([("A", "SSE", T(2024, 1, 2, 9, 30), "1m", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0)],
                                 schemas.BARS)
    tables.upsert_bars(spark, name, rows)
    parts_before = spark.sql(f"SHOW PARTITIONS {name}").count()
    tables.delete_symbols(spark, name, rows.select("symbol", "exchange", "interval"))
    assert spark.table(name).count() == 0 and parts_before == 1
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 0


def test_upsert_twice_equals_once_and_replaces_by_key(spark):
    name = tables.new_table_name(spark, "test_upsert")
    tables.create_bars_table(spark, name)
    first = spark.createDataFrame([("A", "SSE", T(2024, 1, 2, 9, 30), "1m", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0),
                                   ("B", "SZSE", T(2024, 2, 2, 9, 30), "1m", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0)],
                                  schemas.BARS)
    tables.upsert_bars(spark, name, first)
    batch = first.where("symbol = 'A'").withColumn("close_price", F.lit(9.0))
    tables.upsert_bars(spark, name, batch)
    tables.upsert_bars(spark, name, batch)
    got = {r["symbol"]: r["close_price"] for r in tables.read_bars(spark, name).collect()}
    assert got == {"A": 9.0, "B": 1.0}


def test_sequence_bars_across_days_and_series(spark):
    rows = [("A", "SSE", T(2024, 1, 3, 9, 31)), ("A", "SSE", T(2024, 1, 2, 14, 59)),
            ("A", "SSE", T(2024, 1, 2, 9, 30)), ("A", "SSE", T(2024, 1, 5, 9, 30)),
            ("B", "SZSE", T(2024, 1, 3, 9, 30)), ("A", "SZSE", T(2024, 1, 1, 9, 30))]
    df = spark.createDataFrame(rows, "symbol string, exchange string, datetime timestamp_ntz")
    out = {(r[0], r[1], r[2]): r[3] for r in bars.sequence_bars(df).collect()}
    assert out == {("A", "SSE", T(2024, 1, 2, 9, 30)): 1, ("A", "SSE", T(2024, 1, 2, 14, 59)): 2,
                   ("A", "SSE", T(2024, 1, 3, 9, 31)): 3, ("A", "SSE", T(2024, 1, 5, 9, 30)): 4,
                   ("B", "SZSE", T(2024, 1, 3, 9, 30)): 1, ("A", "SZSE", T(2024, 1, 1, 9, 30)): 1}


def test_roll_remarks_format_and_parse(spark):
    df = spark.createDataFrame([(D(2024, 3, 5), None, "AB2405"), (D(2024, 4, 1), "AB2405", "AB2409")],
                               "d date, old string, new string")
    made = df.select(codes.roll_remark("d", "old", "new").alias("r"),
                     codes.roll_remark(None, "old", "new").alias("seed"))
    out = made.select("r", codes.remark_date("r"), codes.remark_from("r"), codes.remark_to("r"),
                      codes.remark_date("seed"), codes.remark_from("seed")).collect()
    assert sorted(tuple(r) for r in out) == [
        ("20240305 switch None to AB2405", D(2024, 3, 5), None, "AB2405", None, None),
        ("20240401 switch AB2405 to AB2409", D(2024, 4, 1), "AB2405", "AB2409", None, "AB2405")]


def test_roll_factors_missing_closes(spark):
    ledger = spark.createDataFrame(
        [("ab888.X", D(2024, 1, 2), None, "AB2405"), ("ab888.X", D(2024, 2, 1), "AB2405", "AB2409"),
         ("ab888.X", D(2024, 3, 1), "AB2409", "AB2501"), ("ab888.X", D(2024, 4, 1), "AB2501", "AB2505")],
        "order_book_id string, book_closure_date date, from_contract string, to_contract string")
    b = spark.createDataFrame(
        [("AB2405", D(2024, 1, 2), 10.0), ("AB2405", D(2024, 2, 1), 12.0), ("AB2409", D(2024, 2, 1), 8.0),
         ("AB2501", D(2024, 3, 1), 7.0), ("AB2501", D(2024, 4, 1), 6.0), ("AB2505", D(2024, 4, 1), 0.0)],
        "order_book_id string, date date, close double")
    out = {r["book_closure_date"]: (r["ex_factor"], r["spread"]) for r in rolls.roll_factors(ledger, b).collect()}
    assert out == {D(2024, 1, 2): (None, None), D(2024, 2, 1): (1.5, 4.0),
                   D(2024, 3, 1): (None, None), D(2024, 4, 1): (None, 6.0)}


def test_scan_bars_prunes_partitions_and_matches_filter(spark):
    name = tables.new_table_name(spark, "scan_case")
    tables.create_bars_table(spark, name, buckets=3)
    assert tables.table_buckets(spark, name) == 3
    rows = [(s, e, T(2024, m, d, 9, 30), "1m", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0)
            for s, e in [("600001", "SSE"), ("600002", "SSE"), ("000001", "SZSE")]
            for m, d in [(2, 29), (3, 1), (3, 31), (4, 1)]]
    rows.append(("600001", "SSE", T(2024, 3, 5), "d", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0))
    tables.append_bars(spark, name, spark.createDataFrame(rows, schemas.BARS))
    series = spark.createDataFrame([("600001", "SSE"), ("000001", "SZSE"), ("999999", "SSE")],
                                   "symbol string, exchange string")
    got = tables.scan_bars(spark, name, "1m", "2024-03-01", "2024-03-31", series)
    assert sorted((r["symbol"], r["datetime"]) for r in got.collect()) == [
        ("000001", T(2024, 3, 1, 9, 30)), ("000001", T(2024, 3, 31, 9, 30)),
        ("600001", T(2024, 3, 1, 9, 30)), ("600001", T(2024, 3, 31, 9, 30))]
    assert spark.table(name).agg(F.max("bucket")).first()[0] < 3
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan.split("PartitionFilters")[1].split("]")[0]


def test_factor_drift_flags_revisions_and_unverifiable_events(spark):
    # Made-up events: the second delivery of 600000's factor is deliberately off,
    # and 000001 has no bar on its record date.
    factors = spark.createDataFrame(
        [("600000.XSHG", D(2024, 1, 5), D(2024, 1, 4), D(2024, 1, 1), None, 1.052632, 1.052632),
         ("600000.XSHG", D(2024, 1, 5), D(2024, 1, 4), D(2024, 1, 1), None, 1.07, 1.07),
         ("000001.XSHE", D(2024, 1, 5), D(2024, 1, 4), D(2024, 1, 1), None, 1.01, 1.01)],
        schemas.FEEDS["stock_factors"])
    dividends = spark.createDataFrame([("600000.XSHG", D(2024, 1, 5), D(2024, 1, 4), 5.0, 10)],
                                      schemas.FEEDS["dividends"])
    splits = spark.createDataFrame([], schemas.FEEDS["splits"])
    feed = spark.createDataFrame(
        [("600000.XSHG", T(2024, 1, 4, 15, 0), 9.0, 10.0, 9.0, 10.0, 1.0, 1.0, None, T(2024, 1, 4, 16)),
         ("600000.XSHG", T(2024, 1, 4, 14, 59), 9.0, 9.0, 9.0, 9.0, 1.0, 1.0, None, T(2024, 1, 4, 16)),
         ("000001.XSHE", T(2024, 1, 3, 15, 0), 9.0, 9.0, 9.0, 9.0, 1.0, 1.0, None, T(2024, 1, 3, 16))],
        schemas.FEEDS["feed_a_minute"])
    out = sorted((r["check_name"], r["symbol"], r["observed"], r["expected"] and round(r["expected"], 9))
                 for r in quality.check_factor_drift(factors, dividends, splits, feed).collect())
    assert out == [("factor_drift", "600000", 1.07, round(10.0 / 9.5, 9)),
                   ("factor_unverified", "000001", 1.01, None)]


def test_check_ticks_counts_copies_once(spark):
    # Made-up prints: trade 1 is delivered twice in the 09:30 minute, trades 2 and 3 share 09:31.
    ticks = spark.createDataFrame(
        [("600000.XSHG", T(2024, 1, 2, 9, 30, 5), 10.0, 100, 1), ("600000.XSHG", T(2024, 1, 2, 9, 30, 5), 10.0, 100, 1),
         ("600000.XSHG", T(2024, 1, 2, 9, 31, 1), 10.0, 100, 2), ("600000.XSHG", T(2024, 1, 2, 9, 31, 2), 0.0, 100, 3),
         ("600000.XSHG", T(2024, 1, 2, 12, 0), 10.0, 100, 4), ("600000.XSHG", T(2024, 1, 2, 12, 0), 10.0, 100, 4)],
        schemas.FEEDS["ticks"])
    cal = spark.createDataFrame([(20240102, T(2024, 1, 2))], schemas.FEEDS["trade_days"])
    out = quality.check_ticks(ticks, cal, expected=2)
    few = {r["datetime"]: r["observed"] for r in out.where(F.col("check_name") == "few_ticks").collect()}
    assert few[T(2024, 1, 2, 9, 30)] == 1.0 and T(2024, 1, 2, 9, 31) not in few and len(few) == 239
    others = sorted((r["check_name"], r["datetime"]) for r in out.where(F.col("check_name") != "few_ticks").collect())
    assert others == [("bad_price", T(2024, 1, 2, 9, 31, 2)), ("off_session", T(2024, 1, 2, 12, 0))]


def test_appendable_rows_leave_stored_files_untouched(spark):
    name = tables.new_table_name(spark, "append_case")
    tables.create_bars_table(spark, name, buckets=2)
    bar = lambda s, t, c: (s, "SSE", t, "1m", 1.0, c, c, c, c, 1.0, 0.0)
    first = [bar("600001", T(2024, 3, d, 9, 30), 1.0) for d in (1, 4, 5)] + \
            [bar("600002", T(2024, 3, d, 9, 30), 2.0) for d in (1, 4, 5)]
    tables.append_bars(spark, name, spark.createDataFrame(first, schemas.BARS))
    before = {r[0] for r in spark.table(name).select(F.input_file_name()).distinct().collect()}
    batch = spark.createDataFrame([bar("600001", T(2024, 3, 6, 9, 30), 3.0), bar("600002", T(2024, 3, 6, 9, 30), 4.0),
                                   bar("600003", T(2024, 3, 6, 9, 30), 5.0)], schemas.BARS)
    appendable = spark.createDataFrame([("600001", "SSE"), ("600003", "SSE")], "symbol string, exchange string")
    replaced = spark.createDataFrame([("600002", "SSE", "1m")], "symbol string, exchange string, interval string")
    tables.rewrite_table(spark, name, batch, replaced, appendable=appendable)
    got = sorted((r["symbol"], r["datetime"].day, r["close_price"]) for r in tables.read_bars(spark, name).collect())
    assert got == [("600001", 1, 1.0), ("600001", 4, 1.0), ("600001", 5, 1.0), ("600001", 6, 3.0),
                   ("600002", 6, 4.0), ("600003", 6, 5.0)]
    after = {r[0] for r in spark.table(name).where(F.col("symbol") == "600001")
             .select(F.input_file_name()).distinct().collect()}
    stored_001 = {f for f in before if f in after}
    assert stored_001, "the stored rows of an appendable series keep their files"


def test_overseas_roll_needs_full_match_and_takes_effect_same_day(spark):
    products = spark.createDataFrame([("rb", "SHFE", 10, 1.0, 1, 0.5, [(540, 615)])], schemas.FEEDS["products"])
    day = lambda c, d, v, oi, close: (c, d, close, close, close, close, None, v, oi, v * close)
    daily = spark.createDataFrame(
        [day("RB2405", D(2024, 1, 2), 100.0, 100.0, 10.0), day("RB2409", D(2024, 1, 2), 50.0, 50.0, 11.0),
         day("RB2405", D(2024, 1, 25), 100.0, 100.0, 10.0), day("RB2409", D(2024, 1, 25), 99.0, 150.0, 11.0),
         day("RB2405", D(2024, 1, 26), 100.0, 100.0, 10.0), day("RB2409", D(2024, 1, 26), 100.0, 100.0, 12.5)],
        schemas.FEEDS["contract_daily"])
    cal = spark.createDataFrame([(int(d.strftime("%Y%m%d")), T(d.year, d.month, d.day)) for d in
                                 [D(2024, 1, 2), D(2024, 1, 25), D(2024, 1, 26), D(2024, 1, 29)]],
                                schemas.FEEDS["trade_days"])
    bars = futures.contract_bars(daily, products)
    got = sorted((r["book_closure_date"], r["ex_date"], r["to_contract"], r["reason"], r["ex_factor"], r["spread"])
                 for r in rolls.roll_history(bars, cal, same_day=True, threshold=1.0).collect())
    assert got == [(D(2024, 1, 2), D(2024, 1, 2), "RB2405", "initial", None, None),
                   (D(2024, 1, 26), D(2024, 1, 26), "RB2409", "liquidity", 0.8, -2.5)]
    domestic = sorted((r["book_closure_date"], r["ex_date"], r["to_contract"])
                      for r in rolls.roll_history(bars, cal).collect())
    assert domestic == [(D(2024, 1, 2), D(2024, 1, 25), "RB2405"), (D(2024, 1, 25), D(2024, 1, 26), "RB2409")]


def test_session_counts_assign_night_bars_to_next_trading_day(spark):
    products = spark.createDataFrame([("rb", "SHFE", 10, 1.0, 1, 0.5, [(540, 615), (1260, 1380)])],
                                     schemas.FEEDS["products"])
    cal = spark.createDataFrame([(int(d.strftime("%Y%m%d")), T(d.year, d.month, d.day)) for d in
                                 [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 5), D(2024, 1, 8)]],
                                schemas.FEEDS["trade_days"])
    at = lambda d, m: T(d.year, d.month, d.day) + dt.timedelta(minutes=m)
    times_ = ([at(D(2024, 1, 3), m) for m in range(540, 615)] + [at(D(2024, 1, 2), m) for m in range(1260, 1380)]
              + [at(D(2024, 1, 4), m) for m in range(540, 615)] + [at(D(2024, 1, 6), 30)])
    b = spark.createDataFrame([("rb888", "SHFE", t, "1m", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for t in times_],
                              schemas.BARS)
    got = sorted((r["date"], r["observed"], r["expected"])
                 for r in quality.check_session_counts(b, products, cal).collect())
    assert got == [(20240104, 75.0, 195.0), (20240108, 1.0, 195.0)]


def test_create_table_keeps_an_existing_table(spark):
    name = tables.new_table_name(spark, "keep_case")
    tables.create_table(spark, name, schemas.CALENDAR)
    spark.createDataFrame([(20240102, T(2024, 1, 2))], schemas.CALENDAR).write.insertInto(name)
    tables.create_table(spark, name, schemas.FINDINGS)
    assert spark.table(name).columns == ["date", "datetime"] and spark.table(name).count() == 1


def test_tick_bars_drop_repeats_without_a_table_of_all_trades(spark):
    rows = [("600000.XSHG", T(2024, 1, 2, 9, 30, s), p, q, i)
            for s, p, q, i in [(5, 10.0, 100, 1), (5, 10.0, 100, 1), (7, 12.0, 200, 3), (7, 11.0, 100, 2), (9, 0.0, 900, 4)]]
    ticks = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, price double, qty long, trade_id long")
    days = spark.createDataFrame([(20240102, T(2024, 1, 2))], schemas.FEEDS["trade_days"])
    bars = stores.tick_bars(ticks, days, quality.SESSION_MINUTES)
    got = bars.select("volume", "open_price", "high_price", "low_price", "close_price", "turnover", "trades").collect()
    assert [tuple(r) for r in got] == [(400.0, 10.0, 12.0, 10.0, 12.0, 4500.0, 3)]
    # A hash table of single trades would grow with the busiest task; a sort can spill.
    assert not re.search(r"Aggregate\(keys=\[[^]]*trade_id", bars._jdf.queryExecution().executedPlan().toString())
