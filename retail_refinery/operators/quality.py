"""Referential-integrity and data-quality checks.

Checks report; they never change data. A check returns a small report DataFrame and
:func:`require` turns a report into a pass or an exception, so a job can stop before it
writes anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Parts in which orphan keys are counted and put in order.
SUMMARY_PARTS = 1024


class GateFailed(RuntimeError):
    """Raised when a data-quality gate fails; nothing has been written."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        super().__init__("data-quality gate failed: " + "; ".join(str(f) for f in failures))


def _distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).alias("key")).distinct()


def orphan_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Distinct child key values (column ``key``) that no parent row has.

    Set semantics: each value once, and a null child key is an orphan unless the parent
    column has a null too. Both sides are reduced to distinct keys before the anti join."""
    parent_key = parent_key or child_key
    c = _distinct_keys(child, child_key)
    p = _distinct_keys(parent, parent_key)
    return c.join(p, c["key"].eqNullSafe(p["key"]), "left_anti")


def orphan_key_rows(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Orphan child key values (``key``) with ``rows``, the child rows carrying each.

    Child rows are counted per key first (map-side partial aggregation, so a hot key is a
    single row by the time it meets the parent keys)."""
    parent_key = parent_key or child_key
    c = child.groupBy(F.col(child_key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    p = _distinct_keys(parent, parent_key)
    return c.join(p, c["key"].eqNullSafe(p["key"]), "left_anti")


def orphan_summary(orphans: DataFrame, examples: int = 10) -> DataFrame:
    """One row: ``orphan_keys`` (count) and ``examples``, the smallest non-null orphan keys in
    text order joined by ',' (empty when none).

    The keys are read once: each of ``SUMMARY_PARTS`` parts gives its count and its own smallest
    keys, so only these meet in one task."""
    part = Window.partitionBy("part")
    first = (
        orphans.select("key", F.pmod(F.xxhash64("key"), F.lit(SUMMARY_PARTS)).alias("part"))
        .select("key", F.count(F.lit(1)).over(part).alias("n"), F.row_number().over(part.orderBy(F.asc_nulls_last("key"))).alias("place"))
        .where(F.col("place") <= examples)
    )
    return first.agg(
        F.coalesce(F.sum(F.when(F.col("place") == 1, F.col("n"))), F.lit(0)).alias("orphan_keys"),
        F.concat_ws(",", F.slice(F.array_sort(F.collect_list("key")), 1, examples)).alias("examples"),
    )


def check_unique(df: DataFrame, cols: Sequence[str], name: str | None = None) -> DataFrame:
    """One report row: ``violations`` = rows minus distinct key tuples (nulls compare equal,
    so one null key passes and two fail), ``passed`` when there are none."""
    key = F.struct(*[F.col(c) for c in cols])
    violations = (F.count(F.lit(1)) - F.count_distinct(key)).cast("long")
    return df.agg(
        F.lit(name or "unique(" + ",".join(cols) + ")").alias("check_name"),
        violations.alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def non_negative_violations(c: str) -> F.Column:
    """Rows where ``c`` is not a value ``>= 0``; a null counts as a violation."""
    return F.count_if(~F.coalesce(F.col(c) >= 0, F.lit(False))).cast("long")


def check_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One report row per column: ``violations`` (rows whose value is null or negative) and
    ``passed``. An empty table passes."""
    wide = df.agg(*[non_negative_violations(c).alias(f"v{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(F.lit(c).alias("check_column"), F.col(f"v{i}").alias("violations")) for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*structs))).withColumn("passed", F.col("violations") == 0)


def require(*reports: DataFrame) -> list[dict]:
    """Evaluate report DataFrames (a handful of rows each) and raise :class:`GateFailed` if any
    row did not pass. Returns the report rows."""
    rows = [r.asDict() for report in reports for r in report.collect()]
    failures = [r for r in rows if not r.get("passed")]
    if failures:
        raise GateFailed(failures)
    return rows
