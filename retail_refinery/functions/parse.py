"""Strict, tolerant parsing of raw text into typed values.

Both parsers accept only a documented text shape and return null for anything else, so junk
never raises, whatever the session's ANSI setting, and never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, optionally followed by a time after a space or 'T', with optional fractional seconds.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

# Decimal number with optional sign, decimal point and exponent (so 1.5e2 parses, 1d and 12,90 do not).
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``: null unless the text has the accepted shape and names a
    real calendar time (so ``2022-02-30 10:00:00`` and ``0000-00-00 00:00:00`` are null)."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number the amount parser accepts; null for null text."""
    return _col(c).rlike(DECIMAL_TEXT_PATTERN)


def parse_amount(c: Column | str) -> Column:
    """Decimal text to double; any other text (``12,90``, ``1d``, ``abc``, tokens) is null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), c.try_cast("double"))
