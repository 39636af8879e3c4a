"""Incremental refresh of the cleaned customers table when new orders arrive.

The customers table is kept as a base plus change sets (merge-on-read). A full run writes the
base with a stable ``row_id`` per customer row. A refresh stores the newly arrived orders as
their own slice of the cleaned orders table, recomputes lifetime metrics only for the persons
those orders touch, and re-evaluates activity only for rows the moved cutoff can flip. Only
rows whose values actually change are written, as a new change set; reading applies the
latest change per row. The result equals a full rebuild over all orders, and re-running a
refresh with the same id reads the state before that refresh, so it rewrites the same slice
and change set.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.operators.aggregates import customer_lifetime
from retail_refinery.operators.features import active_flag
from retail_refinery.operators.snapshots import latest_per_key
from retail_refinery.operators.lookup import left_join_on_key
from retail_refinery.plans.cleaning import clean_customers, clean_orders
from retail_refinery.schemas import CLEAN_CUSTOMER_SCHEMA, CLEAN_ORDER_SCHEMA
from retail_refinery.sources.tables import read_table, write_table

METRIC_COLUMNS = ["first_order_date", "last_order_date", "num_orders", "total_revenue", "active"]
CUSTOMER_OUTPUT = [f.name for f in CLEAN_CUSTOMER_SCHEMA.fields]
ORDER_OUTPUT = [f.name for f in CLEAN_ORDER_SCHEMA.fields]


def _paths(table_dir: str) -> dict[str, str]:
    return {
        "orders": os.path.join(table_dir, "orders"),
        "base": os.path.join(table_dir, "customers_base"),
        "changes": os.path.join(table_dir, "customers_changes"),
    }


def read_orders(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """All stored cleaned orders: the first load and every arrived slice (or only the slices
    stored before refresh ``before``)."""
    path = _paths(table_dir)["orders"]
    df = spark.read.option("basePath", path).parquet(path)
    if before is not None:
        df = df.where(F.col("refresh_id") < before)
    return df.select(*ORDER_OUTPUT)


def _cutoff(orders: DataFrame, days: int) -> F.Column:
    """The activity cutoff as a scalar subquery (null without purchases). It stays inside
    Spark, so the zone-less value never passes through a driver-side datetime."""
    return orders.agg(F.max("order_purchase_timestamp") - F.make_dt_interval(F.lit(days))).scalar()


def full_build(
    spark: SparkSession, customers: DataFrame, orders: DataFrame, items: DataFrame, table_dir: str, days: int = 365
) -> DataFrame:
    """First run: clean the given orders, store them as slice 0, and store cleaned customers as
    the base with a stable ``row_id`` (fixed once written)."""
    p = _paths(table_dir)
    write_table(clean_orders(orders, items, customers), os.path.join(p["orders"], "refresh_id=0"))
    base = clean_customers(customers, read_orders(spark, table_dir), days).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    write_table(base, p["base"])
    # An empty change set makes the change log readable before the first refresh.
    empty = read_table(spark, p["base"]).limit(0).select("row_id", *CUSTOMER_OUTPUT)
    write_table(empty, os.path.join(p["changes"], "refresh_id=0"))
    return read_customers(spark, table_dir)


def refresh(
    spark: SparkSession,
    customers: DataFrame,
    new_orders: DataFrame,
    items: DataFrame,
    table_dir: str,
    refresh_id: int,
    days: int = 365,
) -> int:
    """Merge newly arrived raw orders as refresh ``refresh_id`` (>= 1); write only the customer
    rows that change. Returns the number of changed rows."""
    p = _paths(table_dir)
    old_cutoff = _cutoff(read_orders(spark, table_dir, before=refresh_id), days)
    slice_path = os.path.join(p["orders"], f"refresh_id={refresh_id}")
    write_table(clean_orders(new_orders, items, customers), slice_path)
    arrived = read_table(spark, slice_path)
    orders = read_orders(spark, table_dir, before=refresh_id + 1)
    new_cutoff = _cutoff(orders, days)

    affected = arrived.select("customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct()
    metrics = customer_lifetime(orders.join(affected, "customer_unique_id", "left_semi")).select(
        "customer_unique_id", *[F.col(c).alias(f"new_{c}") for c in METRIC_COLUMNS if c != "active"]
    )

    # Only persons with new orders get new metrics, and only rows whose last order lies between
    # the old and the new cutoff can change activity. No other row is read past this filter.
    last = F.col("last_order_date")
    may_flip = (
        F.when(old_cutoff.isNull() | new_cutoff.isNull(), last.isNotNull())
        .when(old_cutoff == new_cutoff, F.lit(False))
        .otherwise(last.between(F.least(old_cutoff, new_cutoff), F.greatest(old_cutoff, new_cutoff)))
    )
    current = read_customers(spark, table_dir, keep_row_id=True, before=refresh_id)
    touched = left_join_on_key(current, affected.withColumn("_hit", F.lit(True)), "customer_unique_id").where(
        F.col("_hit").isNotNull() | may_flip
    )
    joined = left_join_on_key(touched, metrics, "customer_unique_id")
    has = F.col("new_num_orders").isNotNull()
    values = {c: F.when(has, F.col(f"new_{c}")).otherwise(F.col(c)) for c in METRIC_COLUMNS if c != "active"}
    values["active"] = active_flag(values["last_order_date"], new_cutoff)
    changed = F.lit(False)
    for c in METRIC_COLUMNS:
        changed = changed | ~values[c].eqNullSafe(F.col(c))
    changes = joined.where(changed).select(
        "row_id", *[values[c].alias(c) if c in values else F.col(c) for c in CUSTOMER_OUTPUT]
    )
    path = os.path.join(p["changes"], f"refresh_id={refresh_id}")
    write_table(changes, path)
    return read_table(spark, path).count()


def read_customers(
    spark: SparkSession, table_dir: str, keep_row_id: bool = False, before: int | None = None
) -> DataFrame:
    """The current customers table: the base with the latest change applied per row (only
    change sets of refreshes before ``before``, if given)."""
    p = _paths(table_dir)
    cols = ["row_id", *CUSTOMER_OUTPUT, "refresh_id"]
    merged = read_table(spark, p["base"]).withColumn("refresh_id", F.lit(0)).select(*cols)
    changes = spark.read.option("basePath", p["changes"]).parquet(p["changes"])
    if before is not None:
        changes = changes.where(F.col("refresh_id") < before)
    merged = merged.unionByName(changes.select(*cols))
    current = latest_per_key(merged, "row_id", ["refresh_id"])
    out = ["row_id", *CUSTOMER_OUTPUT] if keep_row_id else CUSTOMER_OUTPUT
    return current.select(*out)
