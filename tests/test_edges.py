"""Cases at the edges of sums, shares, parsing, CSV times and the stored orders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_refinery.functions.money import exact_mean, exact_sum
from retail_refinery.functions.parse import parse_amount, parse_timestamp
from retail_refinery.operators.aggregates import order_totals
from retail_refinery.plans import feed_reports, item_reports
from retail_refinery.sources.csv import write_csv

ITEM = "order_item_id string, order_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string"
ORDER = "order_id string, customer_id string, order_status string, order_purchase_timestamp {0}, order_approved_at {0}, order_delivered_carrier_date {0}, order_delivered_customer_date {0}, order_estimated_delivery_date {0}"


def test_sums_and_means_leave_no_amount_out(spark):
    amounts = spark.createDataFrame([(1e22,), (10.0,), (1e-7,), (None,), (float("inf"),)], "x double")
    total, mean = amounts.select(exact_sum("x"), exact_mean("x")).first()
    assert total == pytest.approx(1e22 + 10) and mean == pytest.approx((1e22 + 10) / 3)
    small = amounts.where("x < 1").select(exact_sum("x"), exact_mean("x")).first()
    assert tuple(small) == pytest.approx((1e-7, 1e-7))
    empty = amounts.limit(0).select(exact_sum("x"), exact_sum("x", None), exact_mean("x")).first()
    assert tuple(empty) == (0.0, None, None)
    items = spark.createDataFrame([("1", "o", "p", "s", None, "1e22", "1e-7")], ITEM)
    row = order_totals(items).first()
    assert (row.order_total, row.total_freight) == (1e22, 1e-7)


def test_shares_have_all_their_digits(spark):
    items = spark.createDataFrame([("1", "o", "p", "s", None, "69.9", "9.9"), ("1", "q", "r", "t", None, "0.01", "0")], ITEM)
    products = spark.createDataFrame([("p", "toys")], "product_id string, product_category_name string")
    by_category = {r.product_category_name: r.freight_share for r in item_reports.freight_share_by_category(items, products).collect()}
    assert by_category["toys"] == pytest.approx(9.9 / 79.8, rel=1e-12)
    sellers = {r.seller_id: r.share for r in item_reports.top_sellers_by_revenue(items).collect()}
    assert sellers["t"] == pytest.approx(0.01 / 69.91, rel=1e-12)


def test_text_ending_in_a_line_break_is_no_value(spark):
    rows = spark.createDataFrame([("12.5\n", "2023-01-01\n"), ("12.5", "2023-01-01")], "a string, t string")
    found = rows.select(parse_amount("a"), parse_timestamp("t")).collect()
    assert [tuple(r) for r in found] == [(None, None), (12.5, dt.datetime(2023, 1, 1))]


def test_csv_times_do_not_shift_with_daylight_saving(spark, out_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        write_csv(spark.sql("select timestamp_ntz'2023-03-26 02:30:00' t, timestamp_ntz'2023-01-01 00:00:00.5' u"), out_dir)
        assert tuple(spark.read.option("header", True).csv(out_dir).first()) == ("2023-03-26 02:30:00", "2023-01-01 00:00:00.5")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("others_in_month", [True, False])
def test_order_stored_without_month_survives_gaining_one(spark, out_dir, others_in_month):
    time = dt.datetime(2023, 5, 2)
    stored = [("a", "c", "created", None, None, None, None, None)]
    stored += [("b", "c", "created", time, None, None, None, None), ("d", "c", "created", time, None, None, None, None)] if others_in_month else []
    feed = [(1, dt.datetime(2023, 6, 1), "a", "c", "approved", "2023-05-09 00:00:00", None, None, None, None)]
    feed = spark.createDataFrame(feed, "export_id long, exported_at timestamp_ntz, " + ORDER.format("string"))
    feed_reports.store_orders(spark.createDataFrame(stored, ORDER.format("timestamp_ntz")), out_dir)
    for _ in range(2):
        feed_reports.upsert_orders_in_place(spark, out_dir, feed)
        spark.catalog.refreshByPath(out_dir)
        rows = feed_reports.read_stored_orders(spark, out_dir).orderBy("order_id").select("order_id", "order_status", F.month("order_purchase_timestamp"))
        assert [tuple(r) for r in rows.collect()] == [("a", "approved", 5), *[(o, "created", 5) for o in "bd" if others_in_month]]
