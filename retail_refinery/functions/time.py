"""Time arithmetic on zone-less timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as an exact decimal; null if either side is null."""
    return (_col(end) - _col(start)).cast("decimal(24,6)")


def elapsed_days_floor(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, floored: an hour early is -1, two hours late
    across midnight is 0. Null if either side is null."""
    return F.floor(elapsed_seconds(start, end) / F.lit(SECONDS_PER_DAY)).cast("long")


def month_text(ts: Column | str) -> Column:
    """Calendar month of a zone-less timestamp as ``YYYY-MM``."""
    ts = _col(ts)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def hour_start(ts: Column | str) -> Column:
    """The full hour that a zone-less timestamp lies in."""
    ts = _col(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))
