"""Column expressions for bar times and day keys.

All times are exchange wall-clock ``TIMESTAMP_NTZ``; day keys are integer
``yyyyMMdd`` in stored tables and ``DATE`` for arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_ZONE = "Asia/Shanghai"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minus_minutes(ts: Column | str, minutes: int = 1) -> Column:
    return _col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def bar_start(ts: Column | str) -> Column:
    """Feeds label a minute bar by its end; stored bars are labelled by its start."""
    return minus_minutes(ts, 1)


def to_utc_wall(ts: Column | str, zone: str = EXCHANGE_ZONE) -> Column:
    """Read an exchange wall time in ``zone`` and express it as UTC wall time."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))


def date_int(ts_or_date: Column | str) -> Column:
    """``yyyyMMdd`` as an int, computed arithmetically (no string formatting)."""
    c = _col(ts_or_date)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def int_to_date(key: Column | str) -> Column:
    c = _col(key)
    return F.make_date((c / 10000).cast("int"), ((c / 100).cast("int") % 100), c % 100)


def day_of(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def at_time(day: Column | str, hour: int, minute: int = 0) -> Column:
    """The ``TIMESTAMP_NTZ`` of a wall-clock time on a given date."""
    return _col(day).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour), F.lit(minute))


def midnight(day: Column | str) -> Column:
    return _col(day).cast("timestamp_ntz")


def hhmm(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "HH:mm")


def iso_date(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "yyyy-MM-dd")


def minute_of_day(ts: Column | str) -> Column:
    c = _col(ts)
    return F.hour(c) * 60 + F.minute(c)


def same_day_next_year(day: Column | str) -> Column:
    """Bounds event reads one year ahead; 29 February maps to 28 February."""
    return F.add_months(_col(day), 12)


def parse_wall_time(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.to_timestamp_ntz(_col(text), F.lit(fmt))
