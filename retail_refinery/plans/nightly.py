"""The nightly load: new order snapshots in, all cleaned tables out."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from retail_refinery.plans import cleaning, jobs
from retail_refinery.plans.customer_reports import CLEAN_CUSTOMERS_SQL
from retail_refinery.plans.feed_reports import read_stored_orders, store_orders, upsert_orders_in_place
from retail_refinery.plans.order_history import MERGED_ORDERS_SQL, as_raw_orders
from retail_refinery.plans.tables import distinct_orders
from retail_refinery.sources.raw import RawTables, read_order_feed, read_raw_tables
from retail_refinery.sources.tables import write_table


def stored_orders_path(out_dir: str) -> str:
    return os.path.join(out_dir, "stored_orders")


def nightly_refresh(spark: SparkSession, raw: RawTables, feed: DataFrame, out_dir: str) -> DataFrame:
    """Merge ``feed`` into the stored orders of ``out_dir`` and rebuild the cleaned tables there
    from them and the other raw tables. Returns the cleaned customers.

    Valid item lines go to ``order_items`` and the others, with their reason, to
    ``order_items_quarantine``. Products are only replaced if their checks pass. Loading a feed
    again, or its portions in another order, gives the same tables."""
    stored = stored_orders_path(out_dir)
    upsert_orders_in_place(spark, stored, feed)
    current = replace(raw, orders=as_raw_orders(read_stored_orders(spark, stored)))
    customers = jobs.run_clean_customers(spark, current, out_dir)
    _, checks = jobs.evaluate_product_gates(raw)
    if all(c["passed"] for c in checks):
        write_table(cleaning.clean_products(raw.products), jobs.table_path(out_dir, "products"))
    jobs.run_quarantine_order_items(spark, raw, out_dir)
    return customers


def nightly_refresh_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the orders export, then run one night's load with the whole feed."""
    out_dir = out_dir or jobs.default_out_dir(spark, "nightly_refresh")
    raw = read_raw_tables(spark, tables_dir)
    store_orders(distinct_orders(raw.orders), stored_orders_path(out_dir))
    return nightly_refresh(spark, raw, read_order_feed(spark, tables_dir), out_dir)


NIGHTLY_REFRESH_SQL = (
    f"WITH merged_orders AS ({MERGED_ORDERS_SQL}) SELECT * FROM ({CLEAN_CUSTOMERS_SQL.replace('shop_orders', 'merged_orders')})"
)
