"""Ranks and running totals over a whole table without putting it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_from_top(df: DataFrame, value: str) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows with a greater value) and ``running_total`` (the
    sum of all values that are as great or greater). ``value`` is a whole number as a decimal.

    Equal values are one row first. These are put in order within bins of numbers that agree in
    their first three digits, and only the bins' totals, a few hundred per power of ten, meet in
    one task."""
    amount = F.col(value)
    scale = F.pow(F.lit(10.0), F.greatest(F.length(F.abs(amount).cast("string")) - 3, F.lit(0))).cast("decimal(38,0)")
    first_digits = (F.floor(amount / scale) * scale).cast("decimal(38,0)")
    values = df.groupBy(value).agg(F.count("*").alias("rows"), F.sum(amount).cast("decimal(38,0)").alias("total")).withColumn("bin", first_digits)
    above = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    bins = values.groupBy("bin").agg(F.sum("rows").alias("rows"), F.sum("total").cast("decimal(38,0)").alias("total")).select(
        "bin", F.coalesce(F.sum("rows").over(above), F.lit(0)).alias("rows_above"), F.coalesce(F.sum("total").over(above), F.lit(0)).alias("total_above")
    )
    greater = Window.partitionBy("bin").orderBy(F.desc(value))
    ranked = values.join(bins, "bin").select(
        value,
        (F.col("rows_above") + F.sum("rows").over(greater) - F.col("rows") + 1).alias("rank"),
        (F.col("total_above") + F.sum("total").over(greater)).alias("running_total"),
    )
    return df.join(ranked, value)
