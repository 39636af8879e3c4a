"""Roll-ups of items to orders and of orders to persons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_refinery.functions.money import exact_sum


def order_totals(items: DataFrame) -> DataFrame:
    """Per non-null ``order_id`` of typed items: ``order_total`` (sum of prices),
    ``total_freight`` (sum of freight) and ``num_items`` (distinct non-null item ids).

    Repeated lines add to the sums but count once in ``num_items``; null amounts are skipped
    and an order with no parsed amount sums to 0. Sums are exact decimals."""
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            exact_sum("price").alias("order_total"),
            exact_sum("freight_value").alias("total_freight"),
            F.count_distinct("order_item_id").alias("num_items"),
        )
    )


def customer_lifetime(orders: DataFrame) -> DataFrame:
    """Per ``customer_unique_id`` of cleaned orders (null ids dropped): first and last
    purchase, distinct orders and total revenue, repeated order rows each counting."""
    return (
        orders.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.min("order_purchase_timestamp").alias("first_order_date"),
            F.max("order_purchase_timestamp").alias("last_order_date"),
            F.count_distinct("order_id").alias("num_orders"),
            exact_sum("order_total").alias("total_revenue"),
        )
    )


def activity_cutoff(orders: DataFrame, days: int = 365, purchase: str = "order_purchase_timestamp") -> DataFrame:
    """One row: the latest purchase over all orders and the cutoff ``days`` x 24 hours before
    it. It uses neither the clock nor calendar years; both are null without purchases."""
    latest = F.max(purchase)
    return orders.agg(
        latest.alias("latest_purchase"),
        (latest - F.make_dt_interval(F.lit(days))).alias("cutoff"),
    )


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Frequency of each non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
