"""Exact, interpolated quantiles per group without gathering a group in one task.

Spark's ``percentile`` aggregate is exact but merges every distinct value of a group in one
final task. Here equal values are counted first. The range of each group's values is then cut into
equal bins, whose counts tell which bins hold a wanted position; those are cut again, and only
the values in the last bins are put in order. Bins depend on the values alone, never on how rows
are spread over partitions.

A quantile interpolates linearly between the two values next to position p × (n − 1), as in the
usual definition (1, 2, 3, 4 gives 1.75, 2.5, 3.25 for the quartiles).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bins that a range of values is cut into, and how often the wanted bins are cut.
BINS, CUTS = 1024, 2


def _holds_position(start: Column, count: Column, probs: Sequence[float]) -> Column:
    """Whether ``count`` values from place ``start`` on include one next to a wanted position."""
    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    return reduce(or_, [(f(x) >= start) & (f(x) < start + count) for x in places for f in (F.floor, F.ceil)])


def _within(values: DataFrame, bins: DataFrame) -> DataFrame:
    return values.join(bins, "group").where("value between low and high")


def _cut(values: DataFrame, bins: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Cut each bin and keep the parts that hold a wanted position."""
    # Ranges without width, or with infinite ends, fall into one part.
    along = F.try_divide(F.col("value") - F.col("low"), F.col("high") - F.col("low"))
    part = F.floor(F.nanvl(F.coalesce(along, F.lit(0.0)), F.lit(1.0)) * BINS)
    parts = (
        _within(values, bins)
        .groupBy("group", "n", "low", "start", part.alias("part"))
        .agg(F.sum("count").alias("count"), F.min("value").alias("least"), F.max("value").alias("most"))
    )
    before = Window.partitionBy("group", "low").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("start", F.col("start") + F.coalesce(F.sum("count").over(before), F.lit(0)))
        .where(_holds_position(F.col("start"), F.col("count"), probs))
        .select("group", "n", F.col("least").alias("low"), F.col("most").alias("high"), "start")
    )


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], name: str = "q") -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and ``name``, an array with the exact
    quantile for each of ``probs``. A group without values has no row."""
    # Groups travel as one struct: structs with null fields equal each other, so a null key is a
    # group of its own through every join.
    values = (
        df.select(F.struct(*keys).alias("group"), F.col(value).cast("double").alias("value"))
        .where("value is not null")
        .groupBy("group", "value")
        .agg(F.count("*").alias("count"))
    )
    bins = values.groupBy("group").agg(
        F.sum("count").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"), F.lit(0).cast("long").alias("start")
    )
    for _ in range(CUTS):
        bins = _cut(values, bins, probs)
    before = Window.partitionBy("group", "low").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        _within(values, bins)
        .withColumn("start", F.col("start") + F.coalesce(F.sum("count").over(before), F.lit(0)))
        .where(_holds_position(F.col("start"), F.col("count"), probs))
        .groupBy("group")
        .agg(F.first("n").alias("n"), F.collect_list(F.struct("start", "count", "value")).alias("found"))
    )

    def at(place: Column) -> Column:
        return F.filter("found", lambda x: (x["start"] <= place) & (place < x["start"] + x["count"]))[0]["value"]

    def quantile(p: float) -> Column:
        place = F.lit(float(p)) * (F.col("n") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        return F.when(low == high, low).otherwise(low + (high - low) * (place - F.floor(place)))

    return found.select(*[F.col("group")[k].alias(k) for k in keys], "n", F.array(*[quantile(p) for p in probs]).alias(name))
