"""Column expressions for instrument codes: stock codes in each vendor's form,
futures contract ids, and continuous-series symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange suffixes of the vendors' stock codes and the exchange each means:
# feed A uses XSHG/XSHE, feed B uses SH/SZ, the universe list uses SSE/SZSE.
SUFFIX_TO_EXCHANGE = {"XSHG": "SSE", "SH": "SSE", "XSHE": "SZSE", "SZ": "SZSE"}
FEED_A_SUFFIX = {"SSE": "XSHG", "SZSE": "XSHE"}
FEED_B_SUFFIX = {"SSE": "SH", "SZSE": "SZ"}

CONTINUOUS_SUFFIX = "888"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == F.lit(k), F.lit(v)) if expr is None
                else expr.when(key == F.lit(k), F.lit(v)))
    return expr


def code_symbol(code: Column | str) -> Column:
    """Text before the first dot; the whole code when it has none."""
    return F.substring_index(_col(code), ".", 1)


def code_suffix(code: Column | str) -> Column:
    """Text after the first dot; NULL when the code has no dot."""
    c = _col(code)
    pos = F.instr(c, ".")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c)))


def code_exchange(code: Column | str) -> Column:
    """SSE or SZSE from a vendor suffix (XSHG, XSHE, SH, SZ); '' for anything else."""
    return F.coalesce(_lookup(SUFFIX_TO_EXCHANGE, code_suffix(code)), F.lit(""))


def is_stock_feed_a(code: Column | str) -> Column:
    c = _col(code)
    return c.endswith(".XSHG") | c.endswith(".XSHE")


def universe_code(code: Column | str) -> Column:
    """A wanted code with surrounding spaces removed."""
    return F.trim(_col(code))


def translate_code(code: Column | str, suffixes: dict[str, str]) -> Column:
    """Rewrite a universe code (``600000.SSE``) into a feed's form; unknown suffixes pass."""
    c = universe_code(code)
    mapped = _lookup(suffixes, code_suffix(c))
    return F.when(mapped.isNotNull(), F.concat(code_symbol(c), F.lit("."), mapped)).otherwise(c)


def contract_product(contract: Column | str) -> Column:
    """Product code of a futures contract id: the id with its digits removed."""
    return F.regexp_replace(_col(contract), "[0-9]", "")


def contract_expiry(contract: Column | str) -> Column:
    """Expiry as YYYYMM from the id's last four characters (YYMM of the 2000s).

    NULL unless those four characters are digits.
    """
    tail = F.substring(_col(contract), -4, 4)
    return F.when(tail.rlike("^[0-9]{4}$"), F.lit(200000) + tail.cast("int")).otherwise(F.lit(None).cast("int"))


def continuous_symbol(product: Column | str) -> Column:
    """Stored continuous-series symbol, such as ``rb888``, in the product's native case."""
    return F.concat(_col(product), F.lit(CONTINUOUS_SUFFIX))


def continuous_vendor_id(product: Column | str) -> Column:
    """The vendor's continuous id, such as ``RB888``."""
    return F.concat(F.upper(_col(product)), F.lit(CONTINUOUS_SUFFIX))


def continuous_vt_symbol(product: Column | str, exchange: Column | str) -> Column:
    """Continuous series id with its exchange, such as ``rb888.SHFE``."""
    return F.concat(continuous_symbol(product), F.lit("."), _col(exchange))


# A roll ledger's remarks read "<yyyyMMdd> switch <old> to <new>"; "None" stands
# for no earlier contract, and seeded rows omit the date.
REMARK_PATTERN = r"^(?:([0-9]{8}) )?switch (\S+) to (\S+)$"


def roll_remark(day: Column | str | None, old: Column | str, new: Column | str) -> Column:
    """The remark of a roll from ``old`` (NULL prints None) to ``new`` on ``day``."""
    body = F.concat(F.lit("switch "), F.coalesce(_col(old), F.lit("None")), F.lit(" to "), _col(new))
    if day is None:
        return body
    return F.concat(F.date_format(_col(day), "yyyyMMdd"), F.lit(" "), body)


def remark_date(remarks: Column | str) -> Column:
    """The decision day of a remark; NULL when it carries none."""
    text = F.regexp_extract(_col(remarks), REMARK_PATTERN, 1)
    return F.when(text != "", F.to_date(text, "yyyyMMdd"))


def remark_from(remarks: Column | str) -> Column:
    """The contract rolled away from; NULL for None or an unreadable remark."""
    text = F.regexp_extract(_col(remarks), REMARK_PATTERN, 2)
    return F.when((text != "") & (text != "None"), text)


def remark_to(remarks: Column | str) -> Column:
    """The contract rolled to: the remark's last word."""
    return F.substring_index(_col(remarks), " ", -1)
