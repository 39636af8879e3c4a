"""Reports on order histories, returning buyers and keys, on small made-up tables with rows worked
out by hand, and compared with SQL on the sample tables."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from retail_refinery.operators.differences import changed_values
from retail_refinery.operators.ranking import ranked_from_top
from retail_refinery.plans import buyer_reports, discovery, nightly, order_history, sales_reports
from retail_refinery.plans.feed_reports import store_orders
from retail_refinery.plans.jobs import table_path
from retail_refinery.plans.tables import distinct_orders
from tests._compare import assert_same, duck
from tests.fixtures import read_raw
from tests.test_feed import FEED_SCHEMA, snapshot, t

ORDER = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, " \
    "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string"
ITEM = "order_item_id string, order_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string"

COMPARED = [
    (order_history.line_status_at_deadline_report, order_history.LINE_STATUS_AT_DEADLINE_SQL),
    (order_history.daily_orders_by_status_report, order_history.DAILY_ORDERS_BY_STATUS_SQL),
    (order_history.compare_order_runs_report, order_history.COMPARE_ORDER_RUNS_SQL),
    (nightly.nightly_refresh_job, nightly.NIGHTLY_REFRESH_SQL),
    (buyer_reports.time_to_second_purchase_report, buyer_reports.TIME_TO_SECOND_PURCHASE_SQL),
    (sales_reports.product_revenue_ranking_report, sales_reports.PRODUCT_REVENUE_RANKING_SQL),
    (discovery.find_foreign_keys_report, discovery.FIND_FOREIGN_KEYS_SQL),
]


@pytest.mark.parametrize(("report", "sql"), COMPARED, ids=lambda x: getattr(x, "__name__", ""))
def test_report_equals_sql(spark, data_root, report, sql):
    tables_dir = os.path.join(data_root, "sf0.001")
    assert_same(report(spark, tables_dir), duck(tables_dir), sql)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_lines_take_the_status_of_their_deadline(spark):
    feed = [snapshot(1, 1, "a", "created"), snapshot(4, 30, "a", "shipped"), snapshot(3, 30, "a", "approved"), snapshot(5, 99, "a", "delivered"), snapshot(6, 50, "b", "created")]
    line = lambda n, order, hour: (str(n), order, "p", "s", None if hour is None else str(t(hour)), "1", "1")
    items = [line(1, "a", 0), line(2, "a", 1), line(3, "a", 29), line(4, "a", 30), line(4, "a", 30), line(5, "a", 90), line(6, "b", 60), line(7, "c", 60), line(8, "a", None)]
    found = order_history.line_status_at_deadline(spark.createDataFrame(items, ITEM), spark.createDataFrame([*feed, feed[0]], FEED_SCHEMA))
    assert rows(found.select("order_id", "order_item_id", "order_status", "exported_at")) == [
        ("a", "1", None, None), ("a", "2", "created", t(1)), ("a", "3", "created", t(1)),
        ("a", "4", "shipped", t(30)), ("a", "4", "shipped", t(30)), ("a", "5", "shipped", t(30)), ("b", "6", "created", t(50)),
    ]


def test_orders_are_counted_on_every_day(spark):
    feed = [snapshot(1, 1, "a", "created"), snapshot(2, 2, "a", "approved"), snapshot(3, 50, "a", "created"), snapshot(4, 30, "b", "created"), snapshot(5, 100, "c", "x")]
    found = order_history.daily_orders_by_status(spark.createDataFrame([*feed, feed[2]], FEED_SCHEMA))
    day = lambda n: dt.date(2023, 1, n)
    assert rows(found) == [
        (day(1), "approved", 1), (day(2), "approved", 1), (day(2), "created", 1), (day(3), "created", 2), (day(4), "created", 2), (day(5), "created", 2), (day(5), "x", 1),
    ]
    assert order_history.daily_orders_by_status(spark.createDataFrame([], FEED_SCHEMA)).count() == 0


def test_changed_added_and_removed_values(spark):
    shape = "k string, a string, b timestamp_ntz, c boolean"
    old = [("1", "x", t(1), True), ("2", None, None, True), ("3", "z", None, None), ("3", "z", None, None)]
    new = [("1", "x ", t(2), True), ("2", None, None, True), ("4", "y", None, None)]
    assert rows(changed_values(spark.createDataFrame(old, shape), spark.createDataFrame(new, shape), "k")) == [
        ("1", "a", "changed", "x", "x "), ("1", "b", "changed", "2023-01-01 01:00:00", "2023-01-01 02:00:00"), ("3", "k", "removed", "3", None), ("4", "k", "added", None, "4"),
    ]


def test_ranks_and_running_totals_equal_a_plain_sort(spark):
    rng = random.Random(4)
    values = [rng.choice([0, 5, 77, rng.randint(-20_000, 2_000_000), 10 ** rng.randint(0, 9)]) for _ in range(800)]
    frame = spark.createDataFrame(list(enumerate(values)), "id int, v long").withColumn("v", F.col("v").cast("decimal(38,0)"))
    found = {r.id: (r["rank"], int(r.running_total)) for r in ranked_from_top(frame, "v").collect()}
    assert found == {i: (1 + sum(x > v for x in values), sum(x for x in values if x >= v)) for i, v in enumerate(values)}


def test_waits_for_a_second_purchase(spark):
    # u1 returns after 2 days, u2 at once, u3 has waited 10 days so far and u4 one.
    placed = [("1", "u1", 1), ("2", "u1", 3), ("3", "u1", 9), ("4", "u2", 5), ("5", "u2", 5), ("6", "u3", 1), ("7", "u4", 10), ("8", "nobody", 11), ("8", "nobody", 11)]
    orders = spark.createDataFrame([(o, c, "created", f"2023-01-{d:02d} 00:00:00", None, None, None, None) for o, c, d in placed], ORDER)
    customers = spark.createDataFrame([(u, u) for u in ("u1", "u2", "u3", "u4")], "customer_id string, customer_unique_id string")
    assert rows(buyer_reports.time_to_second_purchase(orders, customers)) == [(0, 1, 4, 0.75), (2, 1, 2, 0.375)]


def test_buyers_of_periods_come_from_monthly_summaries(spark, tmp_path):
    rng, path = random.Random(2), str(tmp_path / "summaries")
    placed = [(str(i), f"c{rng.randint(0, 3000)}", rng.randint(1, 6)) for i in range(6000)]
    frame = lambda some: spark.createDataFrame([(o, c, "created", f"2023-{m:02d}-05 00:00:00", None, None, None, None) for o, c, m in some], ORDER)
    customers = spark.range(3001).selectExpr("concat('c', id) as customer_id", "concat('u', id div 2) as customer_unique_id")
    buyer_reports.store_buyer_summaries(frame([p for p in placed if p[2] != 4] + [("x", "c1", 4)]), customers, path)
    buyer_reports.store_buyer_summaries(frame([p for p in placed if p[2] == 4]), customers, path)  # only April anew
    found = {(r.from_month, r.to_month): r.buyers for r in buyer_reports.buyers_in_any_period(spark.read.parquet(path)).collect()}
    assert len(found) == 21
    for (a, b), n in found.items():
        exact = len({int(c[1:]) // 2 for _, c, m in placed if int(a[-2:]) <= m <= int(b[-2:])})
        assert abs(n - exact) <= max(2, 0.05 * exact)


def test_foreign_keys_show_in_the_values(spark):
    parent = spark.createDataFrame([("1", "x"), ("2", "x"), ("3", "NA")], "id string, kind string")
    child = spark.createDataFrame([("1",), ("1",), ("9",), (None,)], "parent string")
    assert rows(discovery.find_foreign_keys({"p": parent, "c": child})) == [
        ("c", "parent", "p", "id", 2, 1, 0.5, 1.0), ("p", "id", "c", "parent", 3, 1, 1 / 3, 2 / 3),
    ]


def test_nightly_load_can_be_repeated_and_split(spark, tmp_path):
    raw = read_raw(spark, tmp_path)
    feed = [snapshot(1, 1, "o6", "created"), snapshot(2, 2, "o6", "approved", "2023-01-02 00:00:00"), snapshot(3, 3, "o7", "created")]
    results = []
    for name, nights in {"once": [feed], "again": [feed, feed], "late": [feed[1:], feed[:1]]}.items():
        out = str(tmp_path / name)
        store_orders(distinct_orders(raw.orders), nightly.stored_orders_path(out))
        for night in nights:
            customers = nightly.nightly_refresh(spark, raw, spark.createDataFrame(night, FEED_SCHEMA), out)
        results.append([rows(customers), *(rows(spark.read.parquet(table_path(out, table))) for table in ("orders", "order_items", "order_items_quarantine"))])
    assert results[0] == results[1] == results[2]
    customers, orders, items, bad = results[0]
    # The feed gives o6 to c1, with a purchase time, and o7 is a new order of c1; both are later than all others.
    assert {r[0]: r[7:] for r in customers}["c1"] == (4, 40.5, True) and {r[0]: r[-1] for r in customers}["c3"] is False
    assert len(orders) == 7 and len(items) == 7 and not bad
    assert spark.read.parquet(table_path(out, "products")).count() == 4
