"""The star schema over the cleaned tables: item sales with a customer and a product dimension.

Every key of the fact table is in its dimension: what is missing or matches nothing points at an
'unknown' row, so joining the fact with both dimensions neither loses nor multiplies lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.operators.lookup import left_join_on_key
from retail_refinery.operators.quality import require
from retail_refinery.plans.cleaning import clean_customers, clean_orders, typed_order_items, typed_orders
from retail_refinery.plans.customer_reports import dim_customers
from retail_refinery.plans.duckdb_expr import amt, ts, txt
from retail_refinery.plans.item_reports import dim_products
from retail_refinery.plans.tables import distinct_orders
from retail_refinery.sources.raw import RawTables, read_raw_tables
from retail_refinery.sources.tables import output_root, read_table, write_table

UNKNOWN = "unknown"


def with_unknown(dimension: DataFrame, key: str) -> DataFrame:
    """``dimension`` with one more row, whose key is 'unknown' and whose other columns are null."""
    row = [F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in dimension.schema.fields]
    return dimension.where(F.col(key) != UNKNOWN).unionByName(dimension.sparkSession.range(1).select(*row))


def sales_fact(items: DataFrame, orders: DataFrame, customer_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """One row per item line with its dimension keys, order status, purchase time and amounts."""

    def key(rows: DataFrame, dimension: DataFrame, name: str) -> DataFrame:
        found = left_join_on_key(rows, dimension.select(name, F.lit(True).alias("found")), name)
        return found.withColumn(name, F.when(F.col("found"), F.col(name))).drop("found")

    placed = distinct_orders(
        orders, "order_id", "customer_id", "order_status", F.col("order_purchase_timestamp").alias("purchased_at")
    )
    lines = left_join_on_key(typed_order_items(items), key(placed, customer_dim, "customer_id"), "order_id")
    return key(lines, product_dim, "product_id").select(
        "order_id",
        "order_item_id",
        F.coalesce("customer_id", F.lit(UNKNOWN)).alias("customer_id"),
        F.coalesce("product_id", F.lit(UNKNOWN)).alias("product_id"),
        "seller_id",
        "order_status",
        "purchased_at",
        "price",
        "freight_value",
    )


def build_star_schema(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Write ``dim_customers``, ``dim_products`` and ``sales`` below ``out_dir``, check that every
    key of the sales is in its dimension, and return the sales."""

    def stored(table: DataFrame, name: str) -> DataFrame:
        write_table(table, os.path.join(out_dir, name))
        return read_table(spark, os.path.join(out_dir, name))

    orders = clean_orders(raw.orders, raw.order_items, raw.customers)
    customers = dim_customers(clean_customers(raw.customers, orders, purchases=typed_orders(raw.orders)))
    dimensions = {
        "customer_id": stored(with_unknown(customers, "customer_id"), "dim_customers"),
        "product_id": stored(with_unknown(dim_products(raw.products, raw.order_items), "product_id"), "dim_products"),
    }
    sales = stored(sales_fact(raw.order_items, raw.orders, *dimensions.values()), "sales")
    for key, dimension in dimensions.items():
        lost = sales.select(key).distinct().join(dimension, key, "left_anti").agg(F.count("*").alias("violations"))
        require(lost.select(F.lit(f"{key} in its dimension").alias("check_name"), "violations", (F.col("violations") == 0).alias("passed")))
    return sales


def build_star_schema_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the star schema of the raw tables in ``tables_dir`` and return its fact table."""
    return build_star_schema(spark, read_raw_tables(spark, tables_dir), out_dir or os.path.join(output_root(spark), "star_schema"))


SALES_FACT_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, {txt('customer_id')} AS customer_id, {txt('order_status')} AS order_status,
                  {ts(txt('order_purchase_timestamp'))} AS purchased_at FROM shop_orders),
c AS (SELECT DISTINCT {txt('customer_id')} AS id FROM shop_customers),
p AS (SELECT DISTINCT {txt('product_id')} AS id FROM shop_products)
SELECT {txt('i.order_id')} AS order_id, {txt('order_item_id')} AS order_item_id, COALESCE(c.id, 'unknown') AS customer_id,
       COALESCE(p.id, 'unknown') AS product_id, {txt('seller_id')} AS seller_id, order_status, purchased_at,
       {amt(txt('price'))} AS price, {amt(txt('freight_value'))} AS freight_value
FROM shop_order_items i LEFT JOIN o ON {txt('i.order_id')} = o.order_id
LEFT JOIN c ON o.customer_id = c.id LEFT JOIN p ON {txt('i.product_id')} = p.id
"""
