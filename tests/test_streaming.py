import datetime as dt
import os

from pyspark.sql import functions as F

from retail_refinery.operators import order_totals
from retail_refinery.plans.cleaning import typed_order_items
from retail_refinery.streaming import feed, ingest, items
from tests.test_feed import FEED, FEED_SCHEMA

ITEM_SCHEMA = "order_item_id string, order_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string"

# Invented item lines, with a repeated line, a junk price and a missing order id.
ITEMS = [
    ("1", "o1", "p1", "s1", "2023-01-02 00:00:00", "10.00", "1.00"),
    ("2", "o1", "p2", "s1", "2023-01-02 00:00:00", "20.00", "2.00"),
    ("1", "o2", "p1", "s2", None, "5.25", "0"),
    ("1", "o2", "p1", "s2", None, "5.25", "0"),
    ("1", "o3", "p3", "s2", None, "abc", "1"),
    ("1", None, "p3", "s3", None, "7", "1"),
]


def _drop(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_order_totals_stream_survives_restart(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / d) for d in ("in", "table", "ckpt"))
    _drop(spark, ITEMS[:3], ITEM_SCHEMA, src)
    items.run_order_totals_stream(spark, src, table, ckpt)
    _drop(spark, ITEMS[3:], ITEM_SCHEMA, src)
    items.run_order_totals_stream(spark, src, table, ckpt)
    items.run_order_totals_stream(spark, src, table, ckpt)  # nothing new: nothing changes
    got = sorted(map(tuple, items.read_order_totals(spark, table).collect()))
    batch = sorted(map(tuple, order_totals(typed_order_items(spark.createDataFrame(ITEMS, ITEM_SCHEMA))).collect()))
    assert got == batch
    assert ("o2", 10.5, 0.0, 1) in got


def test_seller_sales_stream(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / d) for d in ("in", "table", "ckpt"))
    _drop(spark, ITEMS[:4], ITEM_SCHEMA, src)
    items.run_seller_sales_stream(spark, src, table, ckpt)
    _drop(spark, ITEMS[4:], ITEM_SCHEMA, src)
    items.run_seller_sales_stream(spark, src, table, ckpt)
    got = {r["seller_id"]: tuple(r)[1:] for r in items.read_seller_sales(spark, table).collect()}
    assert got == {"s1": (2, 1, 30.0, 3.0), "s2": (3, 2, 10.5, 1.0), "s3": (1, 0, 7.0, 1.0)}


def test_current_orders_stream_never_regresses(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / d) for d in ("in", "table", "ckpt"))
    rows = FEED
    _drop(spark, rows[:2], FEED_SCHEMA, src)
    feed.run_current_orders(spark, src, table, ckpt)
    _drop(spark, rows[2:4], FEED_SCHEMA, src)  # the late, older snapshot arrives here
    feed.run_current_orders(spark, src, table, ckpt)
    _drop(spark, rows[4:], FEED_SCHEMA, src)
    feed.run_current_orders(spark, src, table, ckpt)
    got = {r["order_id"]: r for r in feed.read_current_orders(spark, table).collect()}
    assert got["a"]["order_status"] == "delivered" and got["a"]["order_approved"]
    assert got["b"]["order_status"] == "canceled"
    assert got["a"]["order_purchase_timestamp"] == dt.datetime(2023, 1, 1)


def test_hourly_status_counts_drop_copies_and_keep_late_rows(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / d) for d in ("in", "table", "ckpt"))
    _drop(spark, FEED[:4], FEED_SCHEMA, src)
    feed.run_status_counts_hourly(spark, src, table, ckpt)
    _drop(spark, FEED[4:], FEED_SCHEMA, src)
    feed.run_status_counts_hourly(spark, src, table, ckpt)
    got = {(r["window_start"], r["order_status"]): r["snapshots"] for r in feed.read_status_counts_hourly(spark, table).collect()}
    base = dt.datetime(2023, 1, 1)
    assert got == {
        (base + dt.timedelta(hours=1), "created"): 2,
        (base + dt.timedelta(hours=1), "canceled"): 1,
        (base + dt.timedelta(hours=2), "approved"): 1,
        (base + dt.timedelta(hours=3), "shipped"): 1,
        (base + dt.timedelta(hours=4), "delivered"): 1,
    }


def test_file_ingest_appends_each_line_once(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / d) for d in ("in", "table", "ckpt"))
    os.makedirs(src)
    header = "order_status,order_id,customer_id,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
    files = [
        header + 'delivered,o1,c1,2023-01-01 00:00:00,,,,NA\n" Shipped ",o2,c2,,,,,\n',
        header + '"multi\nline",o3,c3,,,,,\ncreated,o1,c1,2023-01-01 00:00:00,,,,NA\n',
    ]
    (tmp_path / "in" / "part1.csv").write_text(files[0])
    ingest.run_order_file_ingest(spark, src, table, ckpt)
    (tmp_path / "in" / "part2.csv").write_text(files[1])
    ingest.run_order_file_ingest(spark, src, table, ckpt)
    ingest.run_order_file_ingest(spark, src, table, ckpt)
    got = sorted((r["order_id"], r["order_status"], r["order_estimated_delivery_date"]) for r in ingest.read_ingested_orders(spark, table).collect())
    assert got == [("o1", "created", None), ("o1", "delivered", None), ("o2", " Shipped ", None), ("o3", "multi\nline", None)]
    assert ingest.read_ingested_orders(spark, table).where(F.col("order_id").isNull()).count() == 0


def test_hourly_status_counts_take_any_late_row(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / d) for d in ("in", "table", "ckpt"))
    base = dt.datetime(2023, 3, 1)

    def snap(eid, when, status):
        return (eid, when, "x", "c", status, None, None, None, None, None)

    _drop(spark, [snap(1, base + dt.timedelta(days=20), "created")], FEED_SCHEMA, src)
    feed.run_status_counts_hourly(spark, src, table, ckpt)
    _drop(spark, [snap(2, base + dt.timedelta(days=20, minutes=5), "approved")], FEED_SCHEMA, src)
    feed.run_status_counts_hourly(spark, src, table, ckpt)
    # Invented late rows, nine and eleven days behind the newest export.
    _drop(spark, [snap(3, base + dt.timedelta(days=11), "late"), snap(4, base + dt.timedelta(days=9), "later")], FEED_SCHEMA, src)
    feed.run_status_counts_hourly(spark, src, table, ckpt)
    got = {r["order_status"] for r in feed.read_status_counts_hourly(spark, table).collect()}
    assert got == {"created", "approved", "late", "later"}


def test_change_log_replay_of_a_batch_does_not_duplicate(spark, tmp_path):
    from retail_refinery.streaming.changelog import batch_writer, read_log

    table = str(tmp_path / "log")
    write = batch_writer(table)
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long")
    second = spark.createDataFrame([("a", 2)], "k string, v long")
    write(first, 0)
    write(second, 1)
    write(second, 1)  # a replayed micro-batch after a failure
    assert sorted(map(tuple, read_log(spark, table).collect())) == [("a", 1, 0), ("a", 2, 1), ("b", 1, 0)]


def test_compaction_changes_no_result(spark, tmp_path):
    """Item lines and snapshots arrive one by one; logs are compacted twice on the way."""
    jobs = [
        (ITEMS, ITEM_SCHEMA, items.run_order_totals_stream, items.compact_order_totals, items.read_order_totals),
        (ITEMS, ITEM_SCHEMA, items.run_seller_sales_stream, items.compact_seller_sales, items.read_seller_sales),
        (FEED, FEED_SCHEMA, feed.run_current_orders, feed.compact_current_orders, feed.read_current_orders),
        (FEED, FEED_SCHEMA, feed.run_status_counts_hourly, feed.compact_status_counts_hourly, feed.read_status_counts_hourly),
    ]
    for k, (rows, schema, run, compact, read) in enumerate(jobs):
        src, table, ckpt = (str(tmp_path / f"{k}" / d) for d in ("in", "table", "ckpt"))
        for i in range(4):
            _drop(spark, rows[i : i + 1] if i < 3 else rows[3:], schema, src)
            run(spark, src, table, ckpt)
            if i in (1, 2):
                before = sorted(map(str, read(spark, table).collect()))
                compact(spark, table)
                compact(spark, table)  # nothing is left to compact
                assert sorted(map(str, read(spark, table).collect())) == before
        at_once = str(tmp_path / f"{k}" / "at_once")
        run(spark, src, at_once, at_once + "_ckpt")
        assert sorted(map(str, read(spark, table).collect())) == sorted(map(str, read(spark, at_once).collect()))


def test_streamed_totals_keep_huge_and_tiny_prices(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / d) for d in ("in", "table", "ckpt"))
    for price in ("1e22", "10", "1e-7"):
        _drop(spark, [("1", "huge" if price == "1e22" else "small", "p", "s", None, price, "0")], ITEM_SCHEMA, src)
        items.run_order_totals_stream(spark, src, table, ckpt)
    got = {r["order_id"]: r["order_total"] for r in items.read_order_totals(spark, table).collect()}
    assert got == {"huge": 1e22, "small": 10.0000001}
