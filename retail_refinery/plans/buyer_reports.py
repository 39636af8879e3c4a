"""How many persons buy, and when they come back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_refinery.functions.time import elapsed_days_floor, month_text
from retail_refinery.operators.lookup import lookup
from retail_refinery.plans.cleaning import person_of_account, typed_orders
from retail_refinery.plans.duckdb_expr import ts, txt
from retail_refinery.plans.tables import distinct_orders
from retail_refinery.sources.raw import read_raw_table
from retail_refinery.sources.tables import output_root

#: Size of a month's summary (log2 of its registers): errors of about 1 %.
SUMMARY_SIZE = 13


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order with a purchase time and a known person."""
    placed = distinct_orders(orders, "order_id", "customer_id", "order_purchase_timestamp").where("order_purchase_timestamp is not null")
    return lookup(placed, person_of_account(customers), "customer_id", "customer_unique_id").where("customer_unique_id is not null")


def time_to_second_purchase(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """After how many ``days`` persons order again: ``returned`` did so after exactly that many,
    ``watched`` waited at least as long, and ``share_not_returned`` is the estimated share of
    buyers who haven't ordered again by then.

    A person with one order counts as waiting until the latest purchase of all, so those who may
    still come back lower neither side (the product-limit estimate of survival)."""
    first = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    earliest = purchases(orders, customers).withColumn("place", F.row_number().over(first)).where("place <= 2")
    until = typed_orders(orders).agg(F.max("order_purchase_timestamp")).scalar()
    persons = earliest.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first"), F.max("order_purchase_timestamp").alias("second"), (F.count("*") == 2).alias("again")
    )
    waits = persons.select("again", elapsed_days_floor("first", F.when(F.col("again"), F.col("second")).otherwise(until)).alias("days"))
    # From here on there is one row per number of days.
    by_days = waits.groupBy("days").agg(F.count_if("again").alias("returned"), F.count("*").alias("waits"))
    longer = Window.orderBy(F.desc("days"))
    risks = by_days.withColumn("watched", F.sum("waits").over(longer)).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("watched")).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return risks.select("days", "returned", "watched", stayed.alias("share_not_returned"))


def time_to_second_purchase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_second_purchase(read_raw_table(spark, tables_dir, "orders"), read_raw_table(spark, tables_dir, "customers"))


_PURCHASES_CTE = f"""
p AS (SELECT {txt('customer_id')} AS customer_id, MAX({txt('customer_unique_id')}) AS uid FROM shop_customers GROUP BY 1),
o AS (SELECT DISTINCT order_id, uid, {ts(txt('order_purchase_timestamp'))} AS t
      FROM shop_orders o JOIN p ON {txt('o.customer_id')} = p.customer_id WHERE uid IS NOT NULL AND {ts(txt('order_purchase_timestamp'))} IS NOT NULL)
"""

TIME_TO_SECOND_PURCHASE_SQL = f"""
WITH {_PURCHASES_CTE},
r AS (SELECT uid, t, lead(t) OVER w AS again, row_number() OVER w AS place FROM o WINDOW w AS (PARTITION BY uid ORDER BY t, order_id)),
w AS (SELECT again IS NOT NULL AS back,
             CAST(floor(date_diff('microsecond', t, COALESCE(again, (SELECT MAX({ts(txt('order_purchase_timestamp'))}) FROM shop_orders))) / 86400000000.0) AS BIGINT) AS days
      FROM r WHERE place = 1),
d AS (SELECT days, COUNT(*) FILTER (back) AS returned, (SELECT COUNT(*) FROM w x WHERE x.days >= w.days) AS watched FROM w GROUP BY days)
SELECT days, returned, watched, product(1 - returned / watched) OVER (ORDER BY days) AS share_not_returned FROM d WHERE returned > 0
"""


def store_buyer_summaries(orders: DataFrame, customers: DataFrame, path: str) -> None:
    """Write one small summary of the buyers of each month that ``orders`` has purchases in.
    Summaries of other months stay, so when a month's orders change only they are passed again."""
    months = purchases(orders, customers).groupBy(month_text("order_purchase_timestamp").alias("month"))
    (
        months.agg(F.hll_sketch_agg("customer_unique_id", F.lit(SUMMARY_SIZE)).alias("buyers"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    )


def buyers_in_any_period(summaries: DataFrame) -> DataFrame:
    """Approximate distinct ``buyers`` of every period from ``from_month`` to ``to_month``, both
    months with purchases. ``summaries`` has one row per month, which are all that is read."""
    months = summaries.select(F.col("month").cast("string").alias("to_month"), F.col("buyers").alias("summary"))
    known = months.agg(F.collect_set("to_month")).scalar()
    # A summary starts or extends every period that began by its month.
    periods = months.withColumn("known", known).select("to_month", "summary", F.explode(F.filter("known", lambda m: m <= F.col("to_month"))).alias("from_month"))
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select("from_month", "to_month", F.hll_sketch_estimate(F.hll_union_agg("summary").over(so_far)).alias("buyers"))


def buyers_in_any_period_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the monthly summaries of all orders and answer every period from them."""
    path = os.path.join(out_dir or os.path.join(output_root(spark), "buyers_in_any_period"), "buyers_by_month")
    store_buyer_summaries(read_raw_table(spark, tables_dir, "orders"), read_raw_table(spark, tables_dir, "customers"), path)
    return buyers_in_any_period(spark.read.parquet(path))
