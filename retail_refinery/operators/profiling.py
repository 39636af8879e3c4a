"""Table profiles: schema, shape, missing values, numeric summaries and previews.

Each profile is one aggregate over the table (a single scan with map-side partial
aggregation) reshaped into rows with ``inline``; only schema metadata is read on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_refinery.functions.money import exact_mean
from retail_refinery.functions.parse import parse_amount, parse_timestamp
from retail_refinery.operators.quantiles import exact_quantiles


def column_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based ``position``, ``column_name``, ``data_type`` (Spark SQL name) and
    ``non_null_count``."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("long").alias("non_null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count"))


def missing_counts(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    missing: Callable[[Column], Column] = lambda c: c.isNull(),
    name: str = "missing",
) -> DataFrame:
    """Per column: the number of rows where ``missing(column)`` holds (null by default)."""
    cols = list(cols) if cols is not None else df.columns
    counts = df.agg(*[F.count_if(missing(F.col(f"`{c}`"))).alias(f"m{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("long").alias(name)) for i, c in enumerate(cols)
    ]
    return counts.select(F.inline(F.array(*structs)))


def propose_types(df: DataFrame) -> DataFrame:
    """Per text column: ``position``, how many values are ``present``, ``integers``, ``numbers``
    (integers included) and ``times``, and the narrowest ``proposed_type`` that all of them fit.
    Every row is looked at, so one value that doesn't fit anywhere in the table counts."""
    counts, columns = [], []
    for i, name in enumerate(df.columns):
        c = F.col(f"`{name}`")
        counts.append(
            F.struct(
                F.count(c).alias("present"),
                F.count_if(c.rlike(r"^[+-]?[0-9]+\z") & c.try_cast("bigint").isNotNull()).alias("integers"),
                F.count(parse_amount(c)).alias("numbers"),
                F.count(parse_timestamp(c)).alias("times"),
                F.count_if(F.lower(c).isin("true", "false")).alias("flags"),
            ).alias(f"c{i}")
        )
        columns.append(F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"c{i}").alias("n")))
    present = F.col("n.present")
    proposed = (
        F.when(present == 0, "string")
        .when(F.col("n.integers") == present, "bigint")
        .when(F.col("n.numbers") == present, "double")
        .when(F.col("n.times") == present, "timestamp")
        .when(F.col("n.flags") == present, "boolean")
        .otherwise("string")
    )
    return df.agg(*counts).select(F.inline(F.array(*columns))).select(
        "column_name", "position", "n.present", "n.integers", "n.numbers", "n.times", proposed.alias("proposed_type")
    )


DESCRIBE_COLUMNS = ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def describe_numeric(
    df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Per numeric column: count, mean, sample standard deviation, min, quartiles, max.

    ``exact=True`` interpolates quartiles linearly between sorted values (1, 2, 3, 4 gives
    1.75, 2.5, 3.25) with :func:`exact_quantiles`, which spreads the sort over many tasks.
    ``exact=False`` uses a fixed-size sketch per column whose rank error is about
    ``1 / accuracy``, computed in the same single aggregate as the other statistics."""
    aggs = []
    for i, c in enumerate(cols):
        col = F.col(c).cast("double")
        aggs += [
            F.count(col).alias(f"n{i}"),
            exact_mean(col).alias(f"mean{i}"),
            F.stddev_samp(col).alias(f"std{i}"),
            F.min(col).alias(f"min{i}"),
            F.max(col).alias(f"max{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        q = F.col(f"q{i}") if not exact else F.lit(None).cast("array<double>")
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").cast("double").alias("std"),
                F.col(f"min{i}").alias("min"),
                q.getItem(0).cast("double").alias("q25"),
                q.getItem(1).cast("double").alias("q50"),
                q.getItem(2).cast("double").alias("q75"),
                F.col(f"max{i}").alias("max"),
            )
        )
    stats = wide.select(F.inline(F.array(*structs)))
    if not exact:
        return stats
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]))
    )
    quartiles = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    return (
        stats.drop("q25", "q50", "q75")
        .join(quartiles.select("column_name", "q"), "column_name", "left")
        .select(
            *DESCRIBE_COLUMNS[:5],
            F.col("q")[0].alias("q25"),
            F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
            "max",
        )
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[Column | str] = (), rank: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in a total order, with their 1-based rank.

    Runs as a distributed top-k (each partition keeps its best ``n``), so the table is never
    sorted or gathered in one place."""
    top = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    if rank is None:
        return top
    from pyspark.sql import Window

    # The n kept rows are ranked in one small window; the limit already bounds its size.
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
