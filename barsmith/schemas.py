"""Declared schemas of the landed feeds and of the stored tables.

Every read declares its schema, so a feed that changes shape fails loudly and
numeric symbols such as ``000009`` never turn into integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
DT, TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SESSION = _struct(("start_minute", I), ("end_minute", I))

FEEDS: dict[str, T.StructType] = {
    "ticks": _struct(("symbol", S), ("ts", TS), ("price", D), ("qty", L), ("trade_id", L)),
    "feed_a_minute": _struct(
        ("order_book_id", S), ("datetime", TS), ("open", D), ("high", D), ("low", D),
        ("close", D), ("volume", D), ("total_turnover", D), ("open_interest", D),
        ("received_at", TS)),
    "feed_b_minute": _struct(
        ("code", S), ("time", S), ("open", D), ("high", D), ("low", D), ("close", D),
        ("volume", D), ("amount", D)),
    "contract_daily": _struct(
        ("order_book_id", S), ("date", DT), ("open", D), ("high", D), ("low", D),
        ("close", D), ("settlement", D), ("volume", D), ("open_interest", D),
        ("total_turnover", D)),
    "contract_minute": _struct(
        ("order_book_id", S), ("datetime", TS), ("open", D), ("high", D), ("low", D),
        ("close", D), ("volume", D), ("total_turnover", D), ("open_interest", D)),
    "contract_listings": _struct(
        ("product", S), ("contract", S), ("listed_date", DT), ("delisted_date", DT)),
    "futures_factors": _struct(
        ("underlying_symbol", S), ("ex_date", DT), ("ex_end_date", DT), ("ex_factor", D),
        ("ex_cum_factor", D), ("adjust_method", S), ("dominant", S)),
    "products": T.StructType([
        T.StructField("product", S), T.StructField("exchange", S),
        T.StructField("multiplier", I), T.StructField("price_tick", D),
        T.StructField("session_class", I), T.StructField("roll_threshold", D),
        T.StructField("sessions", T.ArrayType(SESSION))]),
    "trade_days": _struct(("date", I), ("datetime", TS)),
    "stock_factors": _struct(
        ("order_book_id", S), ("ex_date", DT), ("book_closure_date", DT),
        ("announcement_date", DT), ("ex_end_date", DT), ("ex_factor", D),
        ("ex_cum_factor", D)),
    "dividends": _struct(
        ("order_book_id", S), ("ex_dividend_date", DT), ("book_closure_date", DT),
        ("dividend_cash_before_tax", D), ("round_lot", I)),
    "splits": _struct(
        ("order_book_id", S), ("ex_dividend_date", DT), ("book_closure_date", DT),
        ("split_coefficient_from", D), ("split_coefficient_to", D)),
    "universe_codes": _struct(("code", S)),
}

# The common bar schema shared by every stored bar dataset; its key is
# (symbol, exchange, datetime, interval).
BARS = _struct(
    ("symbol", S), ("exchange", S), ("datetime", TS), ("interval", S), ("volume", D),
    ("open_price", D), ("high_price", D), ("low_price", D), ("close_price", D),
    ("turnover", D), ("open_interest", D))
BAR_KEY = ["symbol", "exchange", "datetime", "interval"]
BAR_COLUMNS = [f.name for f in BARS.fields]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]

# Unadjusted stock bars with the corporate-action factor of each bar.
RAW_BARS = _struct(
    ("datetime", TS), ("date", I), ("symbol", S), ("exchange", S), ("interval", S),
    ("open_price", D), ("high_price", D), ("low_price", D), ("close_price", D),
    ("turnover", D), ("volume", D), ("ex_factor", D))

CALENDAR = _struct(("date", I), ("datetime", TS))

# Audit output: one row per violation.
FINDINGS = _struct(
    ("check_name", S), ("symbol", S), ("exchange", S), ("date", I), ("datetime", TS),
    ("observed", D), ("expected", D))
FINDING_COLUMNS = [f.name for f in FINDINGS.fields]

# The stock corporate-action ledger.
EX_FACTORS = _struct(
    ("ex_date", DT), ("order_book_id", S), ("book_closure_date", DT),
    ("ex_cum_factor", D), ("ex_end_date", DT), ("ex_factor", D), ("ex_factor_theory", D),
    ("create_date", DT), ("cash", D), ("round_lot", I), ("split_coefficient_from", D),
    ("split_coefficient_to", D), ("spread", D), ("close", D), ("remarks", S))

# The futures roll ledger.
ROLLS = _struct(
    ("order_book_id", S), ("book_closure_date", DT), ("ex_date", DT), ("create_date", DT),
    ("ex_factor", D), ("spread", D), ("close", D), ("remarks", S), ("from_contract", S),
    ("to_contract", S), ("reason", S))
ROLL_COLUMNS = [f.name for f in ROLLS.fields]
