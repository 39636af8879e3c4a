"""Cell-level cleaning: missing text, type coercion, invalid values and defaults.

Every function keeps the row count and column order of its input and only rewrites the named
columns, so they compose with ``DataFrame.transform`` and fuse into one narrow projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retail_refinery.functions.parse import parse_amount, parse_timestamp
from retail_refinery.functions.text import nullify_missing


def _rewrite(df: DataFrame, exprs: Mapping[str, F.Column]) -> DataFrame:
    return df.withColumns(dict(exprs)) if exprs else df


def nullify_missing_text(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Null the missing-value tokens in the given text columns (all text columns by default)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return _rewrite(df, {c: nullify_missing(F.col(c)) for c in cols})


def coerce_timestamps(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse text columns to zone-less timestamps; unparseable text becomes null."""
    return _rewrite(df, {c: parse_timestamp(F.col(c)) for c in cols})


def coerce_numerics(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse text columns to doubles; unparseable text becomes null."""
    return _rewrite(df, {c: parse_amount(F.col(c)) for c in cols})


def nullify_non_positive(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Set values ``<= 0`` to null, keeping the row."""
    return _rewrite(df, {c: F.when(F.col(c) > 0, F.col(c)) for c in cols})


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls column by column with the given constants."""
    return _rewrite(df, {c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})
