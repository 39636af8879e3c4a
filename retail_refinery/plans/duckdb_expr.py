"""DuckDB spellings of the package's parsing rules, for writing check queries in plain SQL.

Each report that can be stated exactly also carries a DuckDB query over the raw tables
(registered as views under their table names); the tests run both engines and compare.
These helpers keep the rules identical to the Spark expressions in
:mod:`retail_refinery.functions`.
"""

from __future__ import annotations

from retail_refinery.functions.parse import DECIMAL_TEXT_PATTERN, TIMESTAMP_TEXT_PATTERN
from retail_refinery.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_TS = TIMESTAMP_TEXT_PATTERN.removeprefix("^").removesuffix(r"\z")
_DEC = DECIMAL_TEXT_PATTERN.removeprefix("^").removesuffix(r"\z")


def txt(c: str) -> str:
    """Text with missing values as NULL."""
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def missing(c: str) -> str:
    """TRUE when the text is null or a missing-value token."""
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def ts(c: str) -> str:
    """Strictly parsed timestamp or NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '{_TS}') THEN TRY_CAST({c} AS TIMESTAMP) END)"


def amt(c: str) -> str:
    """Strictly parsed decimal number as DOUBLE or NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '{_DEC}') THEN TRY_CAST({c} AS DOUBLE) END)"


def xsum(expr: str, empty: str = "0.0") -> str:
    """Exact decimal sum returned as DOUBLE, ``empty`` when nothing is summed."""
    total = f"CAST(SUM(TRY_CAST({expr} AS DECIMAL(28,6))) AS DOUBLE)"
    return total if empty is None else f"COALESCE({total}, {empty})"


def xmean(expr: str) -> str:
    """Mean from an exact decimal sum, as DOUBLE."""
    return f"(CAST(SUM(TRY_CAST({expr} AS DECIMAL(28,6))) AS DOUBLE) / NULLIF(COUNT({expr}), 0))"


def days_floor(start: str, end: str) -> str:
    """Whole days from start to end, floored, as BIGINT."""
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000.0) AS BIGINT)"


def month(c: str) -> str:
    """YYYY-MM of a timestamp."""
    return f"strftime({c}, '%Y-%m')"
