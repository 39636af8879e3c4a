"""Column expressions shared by all jobs."""

from retail_refinery.functions.text import (
    MISSING_TOKENS,
    is_missing,
    is_present,
    nullify_missing,
    normalise_region,
    normalise_status,
)
from retail_refinery.functions.parse import (
    DECIMAL_TEXT_PATTERN,
    TIMESTAMP_TEXT_PATTERN,
    is_decimal_text,
    parse_amount,
    parse_timestamp,
)
from retail_refinery.functions.time import (
    elapsed_days_floor,
    elapsed_seconds,
    month_text,
)
from retail_refinery.functions.money import EXACT_MONEY_TYPE, exact_mean, exact_sum

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "is_present",
    "nullify_missing",
    "normalise_region",
    "normalise_status",
    "DECIMAL_TEXT_PATTERN",
    "TIMESTAMP_TEXT_PATTERN",
    "is_decimal_text",
    "parse_amount",
    "parse_timestamp",
    "elapsed_days_floor",
    "elapsed_seconds",
    "month_text",
    "EXACT_MONEY_TYPE",
    "exact_mean",
    "exact_sum",
]
