"""Laws that tie independent implementations together."""

import math

import pytest
from pyspark.sql import functions as F

from barsmith.jobs import futures as fjobs
from barsmith.jobs import stocks
from barsmith.jobs import tables as tjobs
from barsmith.operators import rolls, stores
from barsmith.sources import feeds


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r)
                   for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_roll_step_every_day_reproduces_replay(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    bars = fjobs._contract_bars(spark, root)
    cal = feeds.read_table(spark, root, "trade_days")
    ledger = rolls.roll_history(bars, cal).cache()
    assert _rows(rolls.roll_step(bars, cal, ledger, None)) == _rows(ledger)


def test_refresh_builds_equal_full_builds(spark, sf001):
    t = lambda n: feeds.read_table(spark, sf001, n)
    fa, u, sf = t("feed_a_minute"), t("universe_codes"), t("stock_factors")
    asof = str(fa.agg(F.max(F.to_date("datetime"))).first()[0])
    built = tjobs.refresh_raw_bars(spark, sf001)
    assert _rows(built) == _rows(stores.raw_bars(fa, u, sf), built.columns)
    built = tjobs.refresh_adjusted_bars(spark, sf001)
    assert _rows(built) == _rows(stores.adjusted_bars(fa, u, sf, asof), built.columns)
    built = tjobs.refresh_feed_b_bars(spark, sf001)
    assert _rows(built) == _rows(stores.feed_b_bars(t("feed_b_minute"), u), built.columns)
    built = tjobs.refresh_futures_bars(spark, sf001)
    assert _rows(built) == _rows(stores.futures_bars(fa, t("products")), built.columns)


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    before = _rows(stocks.forward_adjust(spark, sf001))
    keys = _rows(stocks.date_keys(spark, sf001))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _rows(stocks.forward_adjust(spark, sf001)) == before
        assert _rows(stocks.date_keys(spark, sf001)) == keys
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = _rows(stocks.forward_fill(spark, sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _rows(stocks.forward_fill(spark, sf001)) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_adjusted_latest_bar_keeps_raw_price(spark, sf001):
    adj = stocks.forward_adjust(spark, sf001)
    last = adj.groupBy("symbol", "exchange").agg(F.max_by("factor", "datetime").alias("f"))
    assert all(r["f"] == 1.0 for r in last.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recomputed_roll_factors_equal_ledger(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    ledger = fjobs.roll_ledger(spark, root).cache()
    recomputed = fjobs.roll_factor(spark, root)
    cols = ["order_book_id", "book_closure_date", "ex_factor", "spread"]
    assert _rows(recomputed, cols) == _rows(ledger, cols)
    assert _rows(recomputed.select("order_book_id", "book_closure_date", F.col("old_close").alias("close"))) == \
        _rows(ledger, ["order_book_id", "book_closure_date", "close"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_remarks_parse_back_to_ledger_contracts(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    parsed = fjobs.roll_remarks(spark, root)
    replay = parsed.where(F.col("source") == "replay")
    cols = ["order_book_id", "book_closure_date", "from_contract", "to_contract"]
    assert _rows(replay, cols) == _rows(fjobs.roll_ledger(spark, root), cols)
    assert replay.where(F.col("remark_date") != F.col("book_closure_date")).count() == 0
    seeds = parsed.where(F.col("source") == "seed")
    assert seeds.where(F.col("remark_date").isNotNull() | F.col("from_contract").isNotNull()).count() == 0


def test_audit_report_is_both_audits(spark, sf001):
    from barsmith.jobs import quality as qjobs
    report = qjobs.audit_report(spark, sf001)
    daily = report.where(F.col("scope") == "daily").drop("scope")
    history = report.where(F.col("scope") == "history").drop("scope")
    assert _rows(daily) == _rows(qjobs.audit_daily(spark, sf001))
    assert _rows(history) == _rows(qjobs.audit_history(spark, sf001))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_refreshes_equal_full_builds(spark, data_dir, scale):
    from barsmith import schemas
    from barsmith.plans import refresh
    from barsmith.sources import tables
    t = lambda n: feeds.read_table(spark, f"{data_dir}/{scale}", n)
    fa, fb, u, sf, cal = t("feed_a_minute"), t("feed_b_minute"), t("universe_codes"), t("stock_factors"), t("trade_days")
    last = str(fa.agg(F.max(F.to_date("datetime"))).first()[0])
    cut = "2024-06-14"
    early_a = fa.where(F.to_date("datetime") <= F.lit(cut).cast("date"))
    early_b = fb.where(F.to_date("time") <= F.lit(cut).cast("date"))

    raw = tables.new_table_name(spark, "raw_daily")
    tables.create_series_table(spark, raw, schemas.RAW_BARS, tables.BAR_PARTITIONS)
    s1, s2 = tables.new_table_name(spark, "adj_daily"), tables.new_table_name(spark, "adj2_daily")
    tables.create_bars_table(spark, s1)
    tables.create_series_table(spark, s2, refresh.ADJUSTED_STORE2, ["month", "bucket"])
    refresh.refresh_raw_bars(spark, raw, early_a, u, sf)
    refresh.refresh_adjusted_bars(spark, s1, s2, raw, sf, cut)
    refresh.refresh_raw_bars(spark, raw, fa, u, sf)
    refresh.refresh_adjusted_bars(spark, s1, s2, raw, sf, last)
    built = tables.read_bars(spark, s1)
    assert _rows(built) == _rows(stores.adjusted_bars(fa, u, sf, last), built.columns)

    b = tables.new_table_name(spark, "feed_b_daily")
    tables.create_bars_table(spark, b)
    refresh.refresh_feed_b_bars(spark, b, early_b, u, sf, cal, cut)
    refresh.refresh_feed_b_bars(spark, b, fb, u, sf, cal, last)
    built = tables.read_bars(spark, b)
    assert _rows(built) == _rows(stores.feed_b_bars(fb, u), built.columns)


def _brute_dominant(bars, ledger, cooldown=20):
    """Per (product, date) of the bars: latest-record-date roll in effect, and eligibility."""
    out = {}
    for (p, e), g in bars.groupby(["product", "exchange"]):
        rolls = ledger[ledger["order_book_id"] == f"{p}888.{e}"]
        for d in sorted(set(g["date"])):
            r = rolls[rolls["ex_date"] <= d]
            if r.empty:
                out[(p, d)] = (None, None, True)
            else:
                top = r.sort_values("book_closure_date").iloc[-1]
                rd = top["book_closure_date"]
                out[(p, d)] = (top["to_contract"], rd, (d - rd).days > cooldown)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_roll_views_against_brute_force(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    ledger = fjobs.roll_ledger(spark, root).toPandas()
    bars = fjobs._contract_bars(spark, root).select(
        "product", "exchange", "roll_threshold", "order_book_id", "date", "close", "volume", "open_interest").toPandas()
    dom = _brute_dominant(bars, ledger)
    got = {(r["product"], r["date"]): (r["contract"], r["last_record_date"], r["eligible"])
           for r in fjobs.dominant_as_of(spark, root).collect()}
    assert got == dom

    def ratio(a, b):
        return None if b == 0 else a / b

    want = []
    for (p, d), (inc, _, _) in dom.items():
        day = bars[(bars["product"] == p) & (bars["date"] == d)]
        mine = day[day["order_book_id"] == inc]
        if inc is None or mine.empty:
            continue
        i = mine.iloc[0]
        m = float(i["roll_threshold"])
        for _, c in day.iterrows():
            if (c["order_book_id"] > inc and c["volume"] >= m * i["volume"]
                    and c["open_interest"] >= m * i["open_interest"]):
                want.append((p, d, inc, c["order_book_id"], ratio(c["volume"], i["volume"]),
                             ratio(c["open_interest"], i["open_interest"])))
    got = fjobs.roll_candidates(spark, root)
    assert _rows(got) == sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in want), key=repr)

    want = []
    for (p, e), g in bars.groupby(["product", "exchange"]):
        rolls = (ledger[ledger["order_book_id"] == f"{p}888.{e}"]
                 .sort_values(["ex_date", "book_closure_date"]).reset_index(drop=True))
        for k, r in rolls.iterrows():
            nxt = rolls["ex_date"].iloc[k + 1] if k + 1 < len(rolls) else None
            later = rolls.iloc[k + 1:]
            f = 1.0
            for x in later["ex_factor"]:
                f *= 1.0 if x is None or x != x else x
            s = sum(0.0 if x is None or x != x else x for x in later["spread"])
            held = g[(g["order_book_id"] == r["to_contract"]) & (g["date"] >= r["ex_date"])]
            if nxt is not None:
                held = held[held["date"] < nxt]
            for _, b in held.iterrows():
                want.append((p, b["date"], b["order_book_id"], b["close"], b["close"] / f, b["close"] - s))
    got = fjobs.continuous_series(spark, root)
    assert _rows(got) == sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in want), key=repr)


def test_second_store_holds_the_adjusted_bars_in_its_columns(spark, sf001):
    from barsmith.functions import times
    from barsmith.plans import refresh
    first = tjobs.refresh_adjusted_bars(spark, sf001)
    projected = first.select(*[times.date_int("datetime").alias("date") if c == "date" else F.col(c)
                               for c in refresh.ADJUSTED_STORE2_COLUMNS])
    assert _rows(tjobs.dual_write(spark, sf001)) == _rows(projected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_day_partitioned_store_equals_store(spark, data_dir, scale):
    from barsmith.operators import bars as bar_ops
    t = lambda n: feeds.read_table(spark, f"{data_dir}/{scale}", n)
    by_day = stores.vendor_bars_by_day(t("feed_a_minute"), t("universe_codes"))
    assert _rows(by_day.drop(bar_ops.DAY)) == _rows(stores.vendor_bars(t("feed_a_minute"), t("universe_codes")))
