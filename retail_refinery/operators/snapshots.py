"""Change-feed handling: latest state per key, upserts and state transitions.

A feed holds snapshots of entities (here orders), each with a sequence id and a snapshot
time. Snapshots can arrive late (after newer ones) and be delivered twice (same sequence id,
identical row). The latest state of a key is its snapshot with the greatest (time, id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str],
    count_distinct: str | None = None,
    count_name: str = "snapshots",
    greatest: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` tuple, columns unchanged.

    Implemented as a ``max`` over a struct that leads with the ordering columns, which
    aggregates map-side, so a hot key reaches the shuffle as one row per task. Identical
    redelivered rows collapse naturally. With ``count_distinct``, its distinct values per key
    are counted into ``count_name``. Columns named in ``greatest`` take their greatest value among
    all rows of the key instead."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c not in order_by and c not in greatest]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in others])
    aggs = [F.max(packed).alias("latest"), *[F.max(c).alias(c) for c in greatest]]
    if count_distinct:
        aggs.append(F.count_distinct(count_distinct).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys or c in greatest else F.col("latest")[c].alias(c) for c in df.columns]
    if count_distinct:
        cols.append(F.col(count_name))
    return out.select(*cols)


def merge_latest(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    version: str,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Upsert: one row per key of either side. A key present in ``updates`` takes its row with
    the greatest ``version``; other keys keep their ``target`` row (its ``version`` null).

    Target rows sharing a key must be identical. The result is deterministic and re-applying
    the same updates changes nothing, because the greatest version always wins. Keys of ``target``
    retain its columns named in ``kept``, which ``updates`` lacks; they are null for new keys."""
    cols = target.columns
    if version not in cols:
        target = target.withColumn(version, F.lit(None).cast(updates.schema[version].dataType))
        cols = [*cols, version]
    merged = target.select(*cols).unionByName(updates.select(*[c for c in cols if c not in kept]), allowMissingColumns=True)
    # Nulls sort first in max(struct), so any update beats the stored row.
    return latest_per_key(merged, key, [version], greatest=kept).select(*cols)


def status_changes(
    feed: DataFrame,
    key: str = "order_id",
    order_by: Sequence[str] = ("exported_at", "export_id"),
    status: str = "order_status",
) -> DataFrame:
    """The snapshots whose status text differs from the one before, and every key's first.

    Columns: ``key``, ``order_by``, ``from_status`` (null for the first), ``to_status``,
    ``position`` (1-based place among the key's distinct snapshots) and ``snapshots`` (how many
    the key has). The first of ``order_by`` is a time. Snapshots are put in order per key and
    calendar day, so that a key with a huge share of the feed is many tasks; the last status of
    earlier days comes from a table with one row per key and day. A redelivered copy sorts next to
    its original, so it is no change and takes no place of its own."""
    order_by = list(order_by)
    of_day = Window.partitionBy(key, "_day").orderBy(*order_by)
    rows = feed.select(key, *order_by, F.col(status).alias("to_status"), F.to_date(order_by[0]).alias("_day")).withColumns(
        {
            "_place": F.dense_rank().over(of_day),
            "_first": F.row_number().over(of_day) == 1,
            "_previous": F.lag("to_status").over(of_day),
        }
    )
    days = Window.partitionBy(key).orderBy("_day")
    per_day = rows.groupBy(key, "_day").agg(F.max("_place").alias("_n"), F.max_by("to_status", F.struct(*order_by)).alias("_last"))
    per_day = per_day.select(
        key,
        "_day",
        F.lag("_last").over(days).alias("_before"),
        F.coalesce(F.sum("_n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.sum("_n").over(Window.partitionBy(key)).alias("snapshots"),
    )
    before = F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_previous"))
    return (
        rows.join(per_day, [key, "_day"])
        .withColumn("from_status", before)
        .where((F.col("_first") & (F.col("_earlier") == 0)) | ~F.col("from_status").eqNullSafe(F.col("to_status")))
        .select(key, *order_by, "from_status", "to_status", (F.col("_earlier") + F.col("_place")).alias("position"), "snapshots")
    )


def status_transitions(
    feed: DataFrame,
    key: str = "order_id",
    order_by: Sequence[str] = ("exported_at", "export_id"),
    status: str = "order_status",
) -> DataFrame:
    """Per (``from_status``, ``to_status``): ``transitions``, consecutive snapshot pairs of one
    key whose status text differs, and ``orders``, distinct keys with at least one."""
    changes = status_changes(feed, key, order_by, status).where("from_status is not null")
    return changes.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(key).alias("orders"),
    )
