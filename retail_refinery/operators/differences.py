"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_values(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per value that differs between two tables of the same columns: ``key``,
    ``column_name``, ``change`` (``changed``), ``old_value`` and ``new_value`` as text. A key that
    only one table has is one row, named after the key column, and ``added`` or ``removed``.

    Rows sharing a key must be identical and count once; null equals only null. Both tables are
    dealt by key once, and whole rows are compared before single values are."""
    values = [c for c in new.columns if c != key]
    packed = lambda df, name: df.dropDuplicates([key]).select(key, F.struct(*values).alias(name))
    rows = packed(old, "old").join(packed(new, "new"), key, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    in_old, in_new = F.col("old").isNotNull(), F.col("new").isNotNull()
    text = lambda side, c: F.col(f"{side}.{c}").cast("string")
    entry = lambda name, before, after: F.struct(F.lit(name).alias("column_name"), before.alias("old_value"), after.alias("new_value"))
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), entry(c, text("old", c), text("new", c))) for c in values])
    )
    whole = F.array(entry(key, F.when(in_old, F.col(key).cast("string")), F.when(in_new, F.col(key).cast("string"))))
    change = F.when(~in_old, "added").when(~in_new, "removed").otherwise("changed")
    found = rows.select(key, change.alias("change"), F.inline(F.when(in_old & in_new, differing).otherwise(whole)))
    return found.select(key, "column_name", "change", "old_value", "new_value")
