"""Time arithmetic on wall-clock ``TIMESTAMP_NTZ`` values.

Everything goes through microseconds since 1970-01-01 00:00:00, put together from the parts of the interval since then.
``timestampdiff`` and ``date_trunc`` are avoided: they convert through the session zone and its daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time."""
    since = (F.col(ts) if isinstance(ts, str) else ts) - F.expr(_EPOCH)
    day, hour, minute, second = (F.extract(F.lit(part), since) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return ((day.cast("long") * 24 + hour) * 60 + minute) * MICROS_PER_MINUTE + (second * MICROS_PER_SECOND).cast("long")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one wall-clock time to another."""
    return epoch_micros(end) - epoch_micros(start)


def from_epoch_micros(micros: Column) -> Column:
    """The wall-clock time ``micros`` microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def minutes_between(start: Column, end: Column) -> Column:
    """Elapsed minutes from ``start`` to ``end`` as a fractional double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def floor_div(a: Column, b: Column | int) -> Column:
    """Integer division rounding towards negative infinity, for times before an origin."""
    b = F.lit(b) if isinstance(b, int) else b
    return F.floor(a / b).cast("long")


def midnight(ts: Column) -> Column:
    """Midnight of the calendar date of a wall-clock time, as ``TIMESTAMP_NTZ``."""
    return F.to_date(ts).cast("timestamp_ntz")


def fixed_bin_start(ts: Column, width_micros: int, origin: Column | None = None) -> Column:
    """Start of the left-closed bin of ``width_micros`` holding ``ts``.

    Bins are ``origin + k * width``. Without an origin they are aligned to midnight, which is right
    whenever the width divides a day; otherwise pass a per-row origin such as the site's first midnight.
    """
    t = epoch_micros(ts)
    if origin is None:
        return from_epoch_micros(floor_div(t, width_micros) * F.lit(width_micros))
    o = epoch_micros(origin)
    return from_epoch_micros(o + floor_div(t - o, width_micros) * F.lit(width_micros))


def week_ending_sunday(ts: Column) -> Column:
    """Label of the Monday-to-Sunday week holding ``ts``: that Sunday at 00:00:00."""
    return F.next_day(F.date_sub(F.to_date(ts), 1), "Sun").cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First day of the month holding ``ts``, at 00:00:00."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def month_end(ts: Column) -> Column:
    """Last day of the month holding ``ts``, at 00:00:00."""
    return F.last_day(F.to_date(ts)).cast("timestamp_ntz")
