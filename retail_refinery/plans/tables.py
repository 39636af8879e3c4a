"""Shared lazy views over the raw tables that several reports start from.

Orders may repeat as identical rows; reports that count orders first reduce them to one row
per ``order_id`` with :func:`distinct_orders`, a map-side de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_refinery.functions.text import normalise_region, nullify_missing
from retail_refinery.operators.lookup import greatest_per_key
from retail_refinery.plans.cleaning import person_of_account, typed_orders


def distinct_orders(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of typed orders (all if none is named), one row per order. ``order_id`` must be
    among them: rows sharing it are identical copies, so distinct rows are distinct orders."""
    return typed_orders(orders).select(*(columns or ["*"])).distinct()


def region_of_account(customers: DataFrame) -> DataFrame:
    """``customer_id`` -> ``customer_state`` trimmed and upper-cased, greatest if rows disagree."""
    normalised = customers.select(
        nullify_missing(F.col("customer_id")).alias("customer_id"),
        normalise_region(F.col("customer_state")).alias("customer_state"),
    )
    return greatest_per_key(normalised, "customer_id", "customer_state")


def person_lookup(customers: DataFrame) -> DataFrame:
    """``customer_id`` -> greatest non-null ``customer_unique_id``, one row per account."""
    return greatest_per_key(person_of_account(customers), "customer_id", "customer_unique_id")


def category_of_product(products: DataFrame) -> DataFrame:
    """``product_id`` -> ``product_category_name``: the greatest non-missing category text of
    the product's rows, as is, or ``'unknown'`` when every row lacks one."""
    return (
        products.select(
            nullify_missing(F.col("product_id")).alias("product_id"),
            nullify_missing(F.col("product_category_name")).alias("product_category_name"),
        )
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.max("product_category_name"), F.lit("unknown")).alias("product_category_name"))
    )
