"""Derived columns of orders, items, products and customer metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_refinery.functions.time import elapsed_days_floor


def with_quantity(items: DataFrame, name: str = "quantity") -> DataFrame:
    """Each item line is one unit: add a constant quantity of 1."""
    return items.withColumn(name, F.lit(1).cast("long"))


def with_sales(items: DataFrame, price: str = "price", quantity: str = "quantity", name: str = "sales") -> DataFrame:
    """Line sales = price x quantity (freight excluded); null where price is null."""
    return items.withColumn(name, F.col(price) * F.col(quantity))


def with_presence_flags(df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Never-null booleans telling whether each source column holds a value."""
    return df.withColumns({flag: F.col(src).isNotNull() for flag, src in flags.items()})


ORDER_PRESENCE_FLAGS = {
    "order_completed": "order_delivered_customer_date",
    "order_shipped": "order_delivered_carrier_date",
    "order_approved": "order_approved_at",
}


def with_delivery_delay(
    orders: DataFrame,
    delivered: str = "order_delivered_customer_date",
    estimated: str = "order_estimated_delivery_date",
    name: str = "delayed_days",
) -> DataFrame:
    """Whole days delivered after the estimate, floored; negative when early."""
    return orders.withColumn(name, elapsed_days_floor(F.col(estimated), F.col(delivered)))


def with_volume(
    products: DataFrame,
    dims: tuple[str, str, str] = ("product_length_cm", "product_height_cm", "product_width_cm"),
    name: str = "product_volume_cm3",
) -> DataFrame:
    """Product volume = length x height x width; null if any factor is null."""
    return products.withColumn(name, F.col(dims[0]) * F.col(dims[1]) * F.col(dims[2]))


def active_flag(last_order: Column, cutoff: Column) -> Column:
    """True when the last order is on or after the cutoff; false when either is null."""
    return F.coalesce(last_order >= cutoff, F.lit(False))


def with_active_flag(metrics: DataFrame, cutoff: Column, last: str = "last_order_date", name: str = "active") -> DataFrame:
    """Add the activity flag against a cutoff column or scalar subquery."""
    return metrics.withColumn(name, active_flag(F.col(last), cutoff))
