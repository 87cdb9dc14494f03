"""Futures dominant-contract rolls.

For each product, on each trading day with bars, the first matching rule wins:

1. no bar of the product that day: nothing;
2. no incumbent yet: event ``initial``, the highest-volume contract;
3. the day is at most ``cooldown`` calendar days after the last record date:
   nothing (this applies after every kind of event);
4. the incumbent has no bar: event ``missing``, the highest-volume contract;
5. contracts with ids after the incumbent's whose volume and open interest are
   both at least ``m`` times the incumbent's: event ``liquidity``, the one with
   the nearest expiry; factor = old close / new close, spread = old - new.

The decision is path dependent (the incumbent and cooldown come from earlier
decisions), so no window expresses the replay. It runs as a date-ordered fold
per product in ``applyInPandas``. A group is one product's daily contract bars,
bounded by trading days times contracts listed per day, whatever the data
volume; products spread across tasks. A single day's decision against a stored
ledger (``roll_step``) is pure Spark joins.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import date as Date

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import codes
from barsmith.operators import calendar as cal

# The fold runs in Python workers; shipping this module's functions by value
# means executors need only pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COOLDOWN_DAYS = 20

FOLD_INPUT = ["product", "label", "m", "date", "next_day", "order_book_id", "volume", "open_interest", "close"]
FOLD_OUTPUT = schemas.ROLLS


@dataclass
class RollState:
    incumbent: str | None = None
    last_record_date: Date | None = None


def _expiry(contract: str) -> int | None:
    tail = contract[-4:]
    return 200000 + int(tail) if len(tail) == 4 and tail.isdigit() else None


def _ratio(a, b):
    if a is None or b is None or pd.isna(a) or pd.isna(b) or b == 0:
        return None
    return float(a) / float(b)


def decide_day(day: pd.DataFrame, state: RollState, d: Date, next_day: Date | None, m: float,
               label: str, cooldown: int = COOLDOWN_DAYS, same_day: bool = False,
               on_missing: str = "emit") -> dict | None:
    """One product's decision on trading day ``d`` from its bars that day.

    Returns the ledger row of an event, or None. ``state`` is updated in place.
    """
    if day.empty:
        return None
    def top():
        return day.sort_values(["volume", "order_book_id"], ascending=[False, True]).iloc[0]["order_book_id"]

    old, close, factor, spread, reason, new = state.incumbent, None, None, None, None, None
    if state.incumbent is None:
        new, reason = top(), "initial"
    elif (d - state.last_record_date).days <= cooldown:
        return None
    else:
        mine = day[day["order_book_id"] == state.incumbent]
        if mine.empty:
            if on_missing != "emit":
                return None
            new, reason = top(), "missing"
        else:
            inc = mine.iloc[0]
            cand = day[(day["order_book_id"] > state.incumbent)
                       & (day["volume"] >= m * inc["volume"])
                       & (day["open_interest"] >= m * inc["open_interest"])]
            if cand.empty:
                return None
            keyed = sorted(((_expiry(c), c) for c in cand["order_book_id"]),
                           key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0, t[1]))
            new, reason = keyed[0][1], "liquidity"
            new_close = cand[cand["order_book_id"] == new].iloc[0]["close"]
            close = None if pd.isna(inc["close"]) else float(inc["close"])
            factor = _ratio(close, new_close)
            spread = None if close is None or pd.isna(new_close) else close - float(new_close)
    state.incumbent, state.last_record_date = new, d
    return {
        "order_book_id": label, "book_closure_date": d, "ex_date": d if same_day else next_day,
        "create_date": d, "ex_factor": factor, "spread": spread, "close": close,
        "remarks": f"{d.strftime('%Y%m%d')} switch {old if old is not None else 'None'} to {new}",
        "from_contract": old, "to_contract": new, "reason": reason,
    }


def as_date(v) -> Date | None:
    if v is None or (not isinstance(v, Date) and pd.isna(v)):
        return None
    return v.date() if hasattr(v, "date") and not type(v) is Date else v


def make_fold(cooldown: int = COOLDOWN_DAYS, same_day: bool = False, threshold: float | None = None,
              on_missing: str = "emit"):
    """The per-product replay for ``applyInPandas``."""

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["date", "order_book_id"])
        state = RollState()
        label = pdf["label"].iloc[0]
        m = float(threshold if threshold is not None else pdf["m"].iloc[0])
        out = []
        for d, day in pdf.groupby("date", sort=True):
            ev = decide_day(day, state, as_date(d), as_date(day["next_day"].iloc[0]), m, label,
                            cooldown, same_day, on_missing)
            if ev is not None:
                out.append(ev)
        return pd.DataFrame(out, columns=[f.name for f in FOLD_OUTPUT.fields])

    return fold


def fold_input(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Contract bars on trading days with each day's successor attached.

    ``bars`` is the output of ``futures.contract_bars`` (one per contract-day,
    with product, exchange and roll threshold).
    """
    nb = F.broadcast(cal.neighbours(calendar).withColumnRenamed("day", "date"))
    return bars.join(nb, "date").select(
        "product", codes.continuous_vt_symbol("product", "exchange").alias("label"),
        F.col("roll_threshold").alias("m"), "date", "next_day", "order_book_id", "volume",
        "open_interest", "close", "roll_threshold")


def roll_history(bars: DataFrame, calendar: DataFrame, cooldown: int = COOLDOWN_DAYS,
                 same_day: bool = False, threshold: float | None = None,
                 on_missing: str = "emit") -> DataFrame:
    """Replay the daily decision over all trading days of every product."""
    return (fold_input(bars, calendar).groupBy("product")
            .applyInPandas(make_fold(cooldown, same_day, threshold, on_missing), FOLD_OUTPUT))


def make_resumed_fold(cooldown: int = COOLDOWN_DAYS):
    """As ``make_fold``, but starting from each product's ``incumbent`` and ``last_record_date``."""

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["date", "order_book_id"])
        first = pdf.iloc[0]
        known = isinstance(first["incumbent"], str)
        state = RollState(first["incumbent"], as_date(first["last_record_date"])) if known else RollState()
        events = []
        for d, day in pdf.groupby("date", sort=True):
            events.append(decide_day(day, state, as_date(d), as_date(day["next_day"].iloc[0]), float(first["m"]), first["label"], cooldown))
        return pd.DataFrame([e for e in events if e], columns=[f.name for f in FOLD_OUTPUT.fields])

    return fold


def continue_ledger(bars: DataFrame, calendar: DataFrame, ledger: DataFrame, after: str, until: str | None = None) -> DataFrame:
    """The events that a stored ledger lacks, of all trading days later than ``after`` up to ``until``.

    Each product goes on from its latest stored row. The days since then brought no event, or it
    would be stored, so judging them again changes nothing: the ledger alone says where to go on.
    """
    state = ledger.groupBy(F.col("order_book_id").alias("label")).agg(
        F.max_by(F.struct("to_contract", "book_closure_date"), "book_closure_date").alias("last"))
    state = state.select("label", F.col("last.to_contract").alias("incumbent"), F.col("last.book_closure_date").alias("last_record_date"))
    days = fold_input(bars, calendar).where(F.col("date") > F.lit(after).cast("date"))
    if until is not None:
        days = days.where(F.col("date") <= F.lit(until).cast("date"))
    # One row per product.
    open_days = days.join(F.broadcast(state), "label", "left").where("last_record_date IS NULL OR date > last_record_date")
    return open_days.groupBy("product").applyInPandas(make_resumed_fold(), FOLD_OUTPUT)


def roll_intervals(rolls: DataFrame) -> DataFrame:
    """Per ledger product, each roll's validity: from its ex-date until the
    next roll's ex-date (exclusive)."""
    w = Window.partitionBy("order_book_id").orderBy("ex_date", "book_closure_date")
    return rolls.select("order_book_id", "ex_date", "book_closure_date", "to_contract", "ex_factor", "spread",
                        F.lead("ex_date").over(w).alias("next_ex_date"))


def dominant_as_of(days: DataFrame, rolls: DataFrame, cooldown: int = COOLDOWN_DAYS) -> DataFrame:
    """For each (product, label, date): the dominant contract as of that day
    and whether the cooldown has passed.

    An as-of join: each day falls in exactly one validity interval of its
    product's rolls (ordered by ex-date, as record dates are), found by an
    equi join on the product plus a range condition. The roll table holds a
    few rows per product per month and is broadcast.
    """
    iv = F.broadcast(roll_intervals(rolls).alias("r"))
    q = days.alias("q")
    cond = ((F.col("q.label") == F.col("r.order_book_id")) & (F.col("q.date") >= F.col("r.ex_date"))
            & (F.col("r.next_ex_date").isNull() | (F.col("q.date") < F.col("r.next_ex_date"))))
    j = q.join(iv, cond, "left")
    lrd = F.col("r.book_closure_date")
    return j.select("q.*", F.col("r.to_contract").alias("contract"), lrd.alias("last_record_date"),
                    (lrd.isNull() | (F.datediff(F.col("q.date"), lrd) > cooldown)).alias("eligible"))


def roll_candidates(bars: DataFrame, incumbents: DataFrame) -> DataFrame:
    """Contracts that could replace the incumbent on each (product, date).

    ``incumbents`` holds product, date and contract. A candidate has a bar
    that day, an id after the incumbent's, and volume and open interest both at
    least the product's threshold times the incumbent's (which must have a bar).
    The join is on (product, date): a group is one product's contracts of a day.
    """
    inc = (incumbents.select("product", "date", F.col("contract").alias("incumbent"))
           .join(bars.select("product", "date", F.col("order_book_id").alias("incumbent"),
                             F.col("volume").alias("inc_volume"), F.col("open_interest").alias("inc_oi"),
                             F.col("close").alias("inc_close")),
                 ["product", "date", "incumbent"]))
    j = bars.join(inc, ["product", "date"])
    m = F.col("roll_threshold")
    return (j.where((F.col("order_book_id") > F.col("incumbent"))
                    & (F.col("volume") >= m * F.col("inc_volume"))
                    & (F.col("open_interest") >= m * F.col("inc_oi")))
            .select("product", "date", "incumbent", F.col("order_book_id").alias("candidate"),
                    F.try_divide("volume", "inc_volume").alias("volume_ratio"),
                    F.try_divide("open_interest", "inc_oi").alias("oi_ratio"),
                    "close", "inc_close"))


def roll_step(bars: DataFrame, calendar: DataFrame, ledger: DataFrame, d: str | None,
              cooldown: int = COOLDOWN_DAYS) -> DataFrame:
    """The decisions of trading day ``d`` for every product against a stored ledger.

    All Spark: the state is an as-of join on the ledger's rolls already in
    effect (ex-date on or before the day), the top-volume contract and the
    candidates are aggregates over each (product, day), and the five rules
    become one CASE. With ``d`` None every trading day is decided against the
    same ledger, which checks a replayed ledger against itself.
    """
    from barsmith.operators import futures as fut

    day_bars = bars if d is None else bars.where(F.col("date") == F.lit(d).cast("date"))
    today = fold_input(day_bars, calendar)
    prior = ledger if d is None else ledger.where(F.col("book_closure_date") < F.lit(d).cast("date"))
    heads = today.select("product", "label", "date", "next_day").distinct()
    state = dominant_as_of(heads, prior, cooldown)
    key = ["product", "date"]
    top = fut.top_volume_contract(today).select(*key, F.col("contract").alias("top"))
    cands = roll_candidates(today, state.where(F.col("contract").isNotNull()).select(*key, "contract"))
    best = (cands.withColumn("_e", codes.contract_expiry("candidate"))
            .groupBy(*key).agg(F.min(F.struct(F.col("_e").isNull(), "_e", "candidate", "close",
                                              "inc_close")).alias("_b")))
    inc_bar = today.select(*key, F.col("order_book_id").alias("contract"), F.lit(True).alias("_has_inc"))
    s = (state.join(top, key).join(best, key, "left")
         .join(inc_bar, key + ["contract"], "left"))
    reason = (F.when(F.col("contract").isNull(), "initial").when(~F.col("eligible"), None)
              .when(F.col("_has_inc").isNull(), "missing").when(F.col("_b").isNotNull(), "liquidity"))
    out = s.withColumn("reason", reason).where(F.col("reason").isNotNull())
    liquid = F.col("reason") == "liquidity"
    new = F.when(liquid, F.col("_b.candidate")).otherwise(F.col("top"))
    old_close = F.when(liquid, F.col("_b.inc_close"))
    new_close = F.when(liquid, F.col("_b.close"))
    return out.select(
        F.col("label").alias("order_book_id"), F.col("date").alias("book_closure_date"),
        F.col("next_day").alias("ex_date"), F.col("date").alias("create_date"),
        F.when(new_close != 0, F.try_divide(old_close, new_close)).alias("ex_factor"),
        (old_close - new_close).alias("spread"),
        old_close.alias("close"),
        codes.roll_remark("date", "contract", new).alias("remarks"),
        F.col("contract").alias("from_contract"), new.alias("to_contract"), "reason")


def continuous_series(bars: DataFrame, rolls: DataFrame) -> DataFrame:
    """Stitch each product's dominant-contract closes into one series.

    The dominant contract runs from a roll's ex-date to the day before the next
    roll's. ``ratio_close`` divides by the product of the factors of all later
    rolls (NULL as 1); ``spread_close`` subtracts the sum of their spreads (NULL
    as 0). The suffix product and sum are windows over the small roll table;
    the bars meet the intervals in a broadcast equi-plus-range join.
    """
    w = Window.partitionBy("order_book_id").orderBy("ex_date", "book_closure_date")
    later = w.rowsBetween(1, Window.unboundedFollowing)
    iv = roll_intervals(rolls).select(
        "order_book_id", "ex_date", "next_ex_date", "to_contract",
        F.coalesce(F.product(F.coalesce("ex_factor", F.lit(1.0))).over(later), F.lit(1.0)).alias("later_ratio"),
        F.coalesce(F.sum(F.coalesce("spread", F.lit(0.0))).over(later), F.lit(0.0)).alias("later_spread"))
    b = bars.withColumn("label", codes.continuous_vt_symbol("product", "exchange")).alias("b")
    i = F.broadcast(iv.alias("i"))
    cond = ((F.col("b.label") == F.col("i.order_book_id")) & (F.col("b.order_book_id") == F.col("i.to_contract"))
            & (F.col("b.date") >= F.col("i.ex_date"))
            & (F.col("i.next_ex_date").isNull() | (F.col("b.date") < F.col("i.next_ex_date"))))
    j = b.join(i, cond)
    return j.select(F.col("b.product").alias("product"), F.col("b.date").alias("date"),
                    F.col("b.order_book_id").alias("contract"), F.col("b.close").alias("close"),
                    (F.col("b.close") / F.col("i.later_ratio")).alias("ratio_close"),
                    (F.col("b.close") - F.col("i.later_spread")).alias("spread_close"))


def roll_factors(ledger: DataFrame, bars: DataFrame) -> DataFrame:
    """Each roll's factor and spread recomputed from the contract closes on its record date.

    factor = old close / new close and spread = old close - new close, both
    NULL when either close is missing (an initial roll has no old contract, a
    roll away from a contract without a bar has no old close) and the factor
    NULL for a zero new close. ``bars`` holds one row per (order_book_id, date);
    both lookups are equi joins on (contract, day), so they shuffle on that key
    and no product or day gathers in one task.
    """
    closes = bars.select("order_book_id", "date", "close")
    old = closes.select(F.col("order_book_id").alias("from_contract"), F.col("date").alias("book_closure_date"),
                        F.col("close").alias("old_close"))
    new = closes.select(F.col("order_book_id").alias("to_contract"), F.col("date").alias("book_closure_date"),
                        F.col("close").alias("new_close"))
    j = (ledger.select("order_book_id", "book_closure_date", "from_contract", "to_contract")
         .join(old, ["from_contract", "book_closure_date"], "left")
         .join(new, ["to_contract", "book_closure_date"], "left"))
    return j.select(
        "order_book_id", "book_closure_date", "from_contract", "to_contract", "old_close", "new_close",
        F.when(F.col("new_close") != 0, F.try_divide("old_close", "new_close")).alias("ex_factor"),
        (F.col("old_close") - F.col("new_close")).alias("spread"))


def compare_dominants(days: DataFrame, vendor: DataFrame, bars: DataFrame) -> DataFrame:
    """Spells of successive days on which the own ledger and the vendor track different contracts.

    ``days`` has the own ``contract`` of every product and date, ``vendor`` the vendor's
    ``dominant`` from each ``ex_date`` of a product on, and ``bars`` one close per contract and
    date. ``close_ratio`` is the mean of own close / vendor close, without days on which either
    is missing or not above 0: about 1 where the difference does no harm.
    """
    by_date = Window.partitionBy("product").orderBy("date")
    changes = vendor.groupBy("product", "ex_date").agg(F.max("dominant").alias("vendor_contract"))
    changes = changes.withColumn("until", F.lead("ex_date").over(Window.partitionBy("product").orderBy("ex_date")))
    placed = days.select("product", "date", F.col("contract").alias("own_contract"), F.row_number().over(by_date).alias("place"))
    # A few rows per product and month.
    both = placed.join(F.broadcast(changes), "product").where(
        (F.col("date") >= F.col("ex_date")) & (F.col("until").isNull() | (F.col("date") < F.col("until")))
        & (F.col("own_contract") != F.col("vendor_contract")))
    pair = ["product", "own_contract", "vendor_contract"]
    # Successive days of one pair are as far apart in the product's dates as in the pair's.
    spells = both.withColumn("spell", F.col("place") - F.row_number().over(Window.partitionBy(*pair).orderBy("date")))
    for side in ("own", "vendor"):
        closes = bars.where("close > 0").select(F.col("order_book_id").alias(f"{side}_contract"), "date", F.col("close").alias(f"{side}_close"))
        spells = spells.join(closes, [f"{side}_contract", "date"], "left")
    return spells.groupBy(*pair, "spell").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"),
        F.avg(F.col("own_close") / F.col("vendor_close")).alias("close_ratio")).select(
        "product", "start_date", "end_date", "days", "own_contract", "vendor_contract", "close_ratio")
