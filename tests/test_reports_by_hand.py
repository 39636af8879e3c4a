"""Reports over the small made-up tables of tests/fixtures.py. All expected rows were worked out
by hand from those tables, and from the few made-up snapshots below."""

import datetime as dt

import pytest

from retail_refinery.operators.quality import orphan_summary
from retail_refinery.plans import customer_reports, feed_reports, item_reports, order_reports, quality_reports, step_views
from retail_refinery.schemas import RAW_TABLE_NAMES
from tests.fixtures import read_raw
from tests.test_feed import FEED_SCHEMA, snapshot


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("raw")
    for entity, df in read_raw(spark, folder).as_dict().items():
        df.write.parquet(str(folder / f"{RAW_TABLE_NAMES[entity]}.parquet"))
    feed = [snapshot(1, 1, "o1", "created"), snapshot(2, 2, "o1", "delivered"), snapshot(3, 3, "o5", "delivered"), snapshot(4, 4, "new", "created")]
    spark.createDataFrame(feed, FEED_SCHEMA).write.parquet(str(folder / "shop_order_exports.parquet"))
    return str(folder)


EXPECTED = {
    # Columns of one item row are all present but the deadline of o5.
    step_views.table_shape_view: [("shop_customers", 6, 5), ("shop_order_items", 7, 7), ("shop_orders", 6, 8), ("shop_products", 4, 9)],
    # Line 1 of o2 repeats.
    step_views.distinct_keys_view: [
        ("shop_customers", "customer_id", 6, 6), ("shop_order_items", "order_id,order_item_id", 7, 6),
        ("shop_orders", "order_id", 6, 6), ("shop_products", "product_id", 4, 4),
    ],
    step_views.value_counts_view: [("canceled", 1), ("created", 1), ("delivered", 3), ("shipped", 1)],
    order_reports.project_order_columns_report: [
        ("o1", "c1", "delivered"), ("o2", "c2", "delivered"), ("o3", "c3", "canceled"), ("o4", "c4", "delivered"), ("o5", "c9", "shipped"), ("o6", "c6", "created"),
    ],
    # "junk" and February 30th are there as text, but are no times.
    order_reports.null_counts_report: [
        ("order_approved_at", 2, 3), ("order_delivered_carrier_date", 3, 3), ("order_delivered_customer_date", 2, 3),
        ("order_estimated_delivery_date", 1, 1), ("order_purchase_timestamp", 1, 1),
    ],
    order_reports.column_info_report: [
        (1, "order_id", "string", 6), (2, "customer_id", "string", 6), (3, "order_status", "string", 6),
        (4, "order_purchase_timestamp", "timestamp_ntz", 5), (5, "order_approved_at", "timestamp_ntz", 3),
        (6, "order_delivered_carrier_date", "timestamp_ntz", 3), (7, "order_delivered_customer_date", "timestamp_ntz", 3),
        (8, "order_estimated_delivery_date", "timestamp_ntz", 5), (9, "delayed_days", "bigint", 3), (10, "order_completed", "boolean", 6),
        (11, "order_shipped", "boolean", 6), (12, "order_approved", "boolean", 6), (13, "order_total", "double", 6),
        (14, "total_freight", "double", 6), (15, "num_items", "bigint", 6), (16, "customer_unique_id", "string", 5),
    ],
    order_reports.order_status_counts_report: [("canceled", 1, 1 / 6), ("created", 1, 1 / 6), ("delivered", 3, 0.5), ("shipped", 1, 1 / 6)],
    # o6 has no month; o4 has no items.
    order_reports.monthly_revenue_report: [
        ("2019-01", 1, 10.5, 0.0, 1), ("2019-06", 2, 40.0, 4.0, 1), ("2020-01", 1, 7.0, 1.0, 1), ("2020-06", 1, 30.0, 4.0, 2),
    ],
    # o1 is a day early and o2 less than a day late, o4 two days late.
    order_reports.delivery_delay_by_state_report: [("AA", 2, -0.5, 0.0), ("BB", 1, 2.0, 1.0), ("CC", 0, None, None)],
    order_reports.basket_size_distribution_report: [(0, 2, 1 / 3, 0.0), (1, 3, 0.5, 57.5 / 3), (2, 1, 1 / 6, 30.0)],
    order_reports.order_fulfilment_funnel_report: [(None, 1, 0, 0, 0, 0), (2019, 3, 1, 1, 2, 1), (2020, 2, 2, 2, 1, 0)],
    order_reports.orders_without_items_report: [("created", 1, 1, 1.0), ("delivered", 1, 3, 1 / 3)],
    # u1 ordered in January 2019 and 17 months later; u2 and u3 once; the order of u5 has no time.
    customer_reports.cohort_retention_report: [("2019-01", 0, 1, 1, 1.0), ("2019-01", 17, 1, 1, 1.0), ("2019-06", 0, 2, 2, 1.0)],
    customer_reports.repeat_customers_report: [(1, 3, 3, 0.75), (2, 1, 2, 0.25)],
    # Both accounts of u1 carry all 40.50 of the person.
    customer_reports.customer_activity_segments_report: [(False, "0", 1, 0.0), (False, "1", 2, 0.0), (True, "1", 1, 40.0), (True, "2", 2, 81.0)],
    customer_reports.customers_without_orders_report: [(6, 6, 1, 1)],
    customer_reports.customer_identity_conflicts_report: [],
    customer_reports.orders_fact_report: [
        ("o1", "c1", "u1", "AA", "delivered", dt.datetime(2020, 6, 1, 12), "2020-06", 30.0, 4.0, 2, -1, True),
        ("o2", "c2", "u1", "AA", "delivered", dt.datetime(2019, 1, 5, 8), "2019-01", 10.5, 0.0, 1, 0, True),
        ("o3", "c3", "u2", "BB", "canceled", dt.datetime(2019, 6, 2, 12), "2019-06", 40.0, 4.0, 1, None, False),
        ("o4", "c4", "u3", "BB", "delivered", dt.datetime(2019, 6, 2, 11, 59, 59), "2019-06", 0.0, 0.0, 0, 2, True),
        ("o5", "c9", None, None, "shipped", dt.datetime(2020, 1, 1), "2020-01", 7.0, 1.0, 1, None, False),
        ("o6", "c6", "u5", "CC", "created", None, None, 0.0, 0.0, 0, None, False),
    ],
    # Only o1 has both a handover and deadlines.
    item_reports.shipping_deadline_misses_by_seller_report: [("s1", 2, 0, 0.0)],
    item_reports.seller_monthly_sales_report: [("s1", "2020-06", 2, 30.0), ("s2", "2019-01", 2, 10.5), ("s2", "2019-06", 1, 40.0), ("s3", "2020-01", 1, 7.0)],
    item_reports.late_delivery_rate_by_seller_report: [("s1", 1, 0, 0.0), ("s2", 1, 0, 0.0), ("s3", 0, 0, None)],
    item_reports.check_item_key_unique_report: [(7, 6, 1, 1, False)],
    feed_reports.feed_status_drift_report: [("delivered", "delivered", 1), ("shipped", "delivered", 1)],
    quality_reports.orphan_report_report: [("items_orders", 1, "o9"), ("items_products", 1, "p9"), ("orders_customers", 1, "c9")],
    quality_reports.product_measure_quality_report: [
        ("product_description_lenght", 4, 1, 1, 0, 2), ("product_height_cm", 4, 0, 0, 2, 2), ("product_length_cm", 4, 0, 0, 1, 3),
        ("product_name_lenght", 4, 1, 0, 0, 3), ("product_photos_qty", 4, 1, 0, 2, 1), ("product_weight_g", 4, 0, 0, 0, 4), ("product_width_cm", 4, 0, 0, 0, 4),
    ],
    order_reports.order_time_anomalies_report: [
        ("approved_before_purchase", 3, 0), ("carrier_before_approval", 2, 0), ("delivered_before_carrier", 2, 0), ("delivered_before_purchase", 3, 0),
    ],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report(spark, tables_dir, report):
    key = lambda row: [(v is not None, v) for v in row]
    got = sorted((tuple(r) for r in report(spark, tables_dir).collect()), key=key)
    assert got == [tuple(pytest.approx(v) if isinstance(v, float) else v for v in row) for row in sorted(EXPECTED[report], key=key)]


def test_profile_counts_missing_values_per_column(spark, tables_dir):
    rows = {(r[0], r[1]): tuple(r)[2:] for r in quality_reports.profile_raw_tables_report(spark, tables_dir).collect()}
    assert len(rows) == 5 + 8 + 7 + 9
    missing = {
        ("shop_customers", 4): 1, ("shop_order_items", 5): 1, ("shop_orders", 4): 1, ("shop_orders", 5): 2, ("shop_orders", 6): 3,
        ("shop_orders", 7): 2, ("shop_orders", 8): 1, ("shop_products", 2): 2, ("shop_products", 3): 1, ("shop_products", 4): 1, ("shop_products", 5): 1,
    }
    assert {k: r[3] for k, r in rows.items() if r[3]} == missing
    assert rows["shop_customers", 4] == ("customer_city", "string", 5, 1, 6, 5)
    assert rows["shop_products", 9] == ("product_width_cm", "string", 4, 0, 4, 9)


def test_accounts_that_name_several_persons_are_conflicts(spark):
    rows = [("c1", "u1"), ("c1", "u2"), ("c1", "u2"), ("c2", "u3"), ("c2", "u3"), ("c3", "u4"), ("c3", None)]
    found = customer_reports.customer_identity_conflicts(spark.createDataFrame(rows, "customer_id string, customer_unique_id string"))
    assert [tuple(r) for r in found.collect()] == [("c1", 3, 2, "u2")]


def test_orphan_summary_gives_the_smallest_keys_of_many(spark):
    keys = spark.range(5000).selectExpr("cast(id as string) as key").union(spark.sql("select cast(null as string)"))
    assert tuple(orphan_summary(keys.repartition(7), 3).first()) == (5001, "0,1,10")
    assert tuple(orphan_summary(keys.limit(0)).first()) == (0, "")
