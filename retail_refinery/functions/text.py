"""Missing-value handling and text normalisation for raw export columns."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Text that the raw exports use for "no value": the empty string plus the default
# missing-value tokens of common CSV readers. Matching is exact: case and spaces matter.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is null or exactly one of the missing-value tokens; never null."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_present(c: Column | str) -> Column:
    """True when the text holds a value; written on the raw column so that a filter on it
    (``IS NOT NULL`` and ``NOT IN`` the tokens) is pushed into the Parquet scan."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*MISSING_TOKENS)


def nullify_missing(c: Column | str) -> Column:
    """The text itself, or null when it is missing."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def normalise_status(c: Column | str) -> Column:
    """Order status compared across exports: missing is null, else trimmed and lower-cased."""
    return F.lower(F.trim(nullify_missing(c)))


def normalise_region(c: Column | str) -> Column:
    """Customer region code: missing is null, else trimmed and upper-cased."""
    return F.upper(F.trim(nullify_missing(c)))


def _decomposed(texts: pd.Series) -> pd.Series:
    """Canonical decomposition: letters and their accents as characters of their own."""
    return texts.astype("object").str.normalize("NFD")


def plain_name(c: Column | str) -> Column:
    """A name without accents, in lower case, with single inner spaces and none around it."""
    # Spark has no function for the decomposition; all other steps stay in the JVM.
    letters = F.regexp_replace(F.pandas_udf(_decomposed, StringType())(_col(c)), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.lower(letters), r"(?U)\s+", " "))
