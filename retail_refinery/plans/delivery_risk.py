"""How likely an order will be late, from what is known when it is placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.functions.time import elapsed_days_floor
from retail_refinery.operators.features import with_delivery_delay
from retail_refinery.operators.lookup import left_join_on_key
from retail_refinery.plans.tables import distinct_orders, region_of_account
from retail_refinery.sources.raw import read_raw_table


def late_delivery_risk(
    orders: DataFrame, customers: DataFrame, learn_before: str = "2023-09-01 00:00:00", weight: float = 50.0
) -> DataFrame:
    """``late_probability`` of every order purchased from ``learn_before`` on.

    It is the share of late deliveries among earlier orders that promised the same number of days
    and went to the same region. Each share is drawn towards that of the wider group (all regions,
    then all orders) as if ``weight`` more orders had shown it, so rare groups need no special
    care. Status and delivery times of the scored orders are not used."""
    known = distinct_orders(
        orders, "order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date"
    ).transform(with_delivery_delay)
    promised = elapsed_days_floor("order_purchase_timestamp", "order_estimated_delivery_date")
    placed = left_join_on_key(known, region_of_account(customers), "customer_id").select(
        "order_id",
        "order_purchase_timestamp",
        F.coalesce(promised.cast("string"), F.lit("unknown")).alias("promised_days"),
        F.coalesce("customer_state", F.lit("unknown")).alias("region"),
        (F.col("delayed_days") > 0).cast("double").alias("late"),
    )
    start = F.lit(learn_before).cast("timestamp_ntz")
    past = placed.where((F.col("order_purchase_timestamp") < start) & F.col("late").isNotNull())

    def share(prior: Column) -> Column:
        return (F.col("late") + weight * prior) / (F.col("orders") + weight)

    counts = [F.sum("late").alias("late"), F.count("*").alias("orders")]
    # One made-up late and one timely order keep the share defined without any past.
    overall = past.agg((F.coalesce(F.sum("late"), F.lit(0.0)) + 1) / (F.count("*") + 2)).scalar()
    by_days = past.groupBy("promised_days").agg(*counts).select("promised_days", share(overall).alias("of_days"))
    by_region = (
        past.groupBy("promised_days", "region").agg(*counts).join(by_days, "promised_days")
        .select("promised_days", "region", share(F.col("of_days")).alias("of_region"))
    )
    return (
        placed.where(F.col("order_purchase_timestamp") >= start)
        .join(by_days, "promised_days", "left")
        .join(by_region, ["promised_days", "region"], "left")
        .select("order_id", F.coalesce("of_region", "of_days", overall).alias("late_probability"))
    )


def late_delivery_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_delivery_risk(read_raw_table(spark, tables_dir, "orders"), read_raw_table(spark, tables_dir, "customers"))
