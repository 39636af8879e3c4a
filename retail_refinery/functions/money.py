"""Order-independent money aggregation.

Double sums depend on the order rows are added in, so the same data summed under another
partitioning gives different last digits. Money is therefore summed as a decimal with six
places and only converted to double at the end. What such a decimal can't hold (further places,
or an amount of 1e22 and more) is summed beside it as a double. Infinite values are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_MONEY_TYPE = "decimal(28,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partial_sum(c: Column | str) -> Column:
    """Aggregate for sums that are added up in steps: the exact sum, and the double sum of what
    the exact type leaves over. :func:`merged_sum` and :func:`total_of` finish it."""
    value = _col(c).cast("double")
    value = F.when(F.abs(value) < float("inf"), value)
    exact = value.try_cast(EXACT_MONEY_TYPE)
    rest = value - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.struct(F.sum(exact).alias("exact"), F.sum(rest).alias("rest"))


def merged_parts(parts: str) -> Column:
    """Aggregate that adds partial sums up to one partial sum."""
    return F.struct(F.sum(f"{parts}.exact").alias("exact"), F.sum(f"{parts}.rest").alias("rest"))


def total_of(parts: Column | str, empty: float | None = 0.0) -> Column:
    """The double that a partial sum stands for, or ``empty`` when nothing was summed."""
    parts = _col(parts)
    total = F.coalesce(parts["exact"].cast("double"), F.lit(0.0)) + parts["rest"]
    return total if empty is None else F.coalesce(total, F.lit(float(empty)))


def merged_sum(parts: str) -> Column:
    """Aggregate that adds partial sums up to a double; 0.0 when nothing was summed."""
    return total_of(merged_parts(parts))


def exact_sum(c: Column | str, empty: float | None = 0.0) -> Column:
    """Sum of a double column as exact decimal arithmetic, returned as double.

    Nulls are skipped; ``empty`` is returned when no value is summed (0.0 by default, or
    ``None`` to keep SQL's null)."""
    return total_of(partial_sum(c), empty)


def exact_mean(c: Column | str) -> Column:
    """Mean of a numeric column: an exact decimal sum, converted to double once and divided by
    the count, so the result does not depend on partitioning; null when empty."""
    c = _col(c)
    finite = F.when(F.abs(c.cast("double")) < float("inf"), c)
    return F.try_divide(total_of(partial_sum(c), None), F.count(finite).cast("double"))
