"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(as_of: Column | str, born: Column | str) -> Column:
    """Completed years between ``born`` and ``as_of``.

    The year difference, less one while the birthday (month and day) has not
    been reached. Comparing (month, day) pairs makes someone born on
    29 February reach a birthday on 1 March in other years.
    """
    a, b = _col(as_of), _col(born)
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))
    )
    return F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (zone-free for TIMESTAMP_NTZ)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond fraction, as a double."""
    return micros_between(start, end).cast("double") / F.lit(1e6)


def add_micros(ts: Column | str, micros: Column | int) -> Column:
    m = micros if isinstance(micros, Column) else F.lit(micros)
    return F.timestamp_add("MICROSECOND", m, _col(ts))


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month").cast("date")
