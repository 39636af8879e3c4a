import datetime as dt

from pyspark.sql import functions as F

from retail_refinery.plans.feed_reports import latest_order_snapshot, order_status_transitions, upsert_orders
from retail_refinery.plans.cleaning import typed_orders

FEED_SCHEMA = (
    "export_id long, exported_at timestamp_ntz, order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, "
    "order_delivered_customer_date string, order_estimated_delivery_date string"
)


def t(h):
    return dt.datetime(2023, 1, 1) + dt.timedelta(hours=h)


def snapshot(eid, hour, order, status, approved=None):
    return (eid, t(hour), order, "c1", status, "2023-01-01 00:00:00", approved, None, None, "2023-01-10")


# Invented snapshots: a1 arrives late after a2 (an older state), a3 is delivered twice.
FEED = [
    snapshot(1, 1, "a", "created"),
    snapshot(3, 3, "a", "shipped", "2023-01-01 02:00:00"),
    snapshot(2, 2, "a", "approved", "2023-01-01 02:00:00"),
    snapshot(4, 4, "a", "delivered", "2023-01-01 02:00:00"),
    snapshot(4, 4, "a", "delivered", "2023-01-01 02:00:00"),
    snapshot(5, 1, "b", "created"),
    snapshot(6, 1, "b", "canceled"),
]


def test_latest_snapshot_ignores_late_and_copies(spark):
    out = {r["order_id"]: r for r in latest_order_snapshot(spark.createDataFrame(FEED, FEED_SCHEMA)).collect()}
    assert (out["a"]["export_id"], out["a"]["order_status"], out["a"]["snapshots"]) == (4, "delivered", 4)
    # Same export time: the greater export id wins.
    assert out["b"]["order_status"] == "canceled"


def test_transitions_follow_snapshot_order(spark):
    got = {(r["from_status"], r["to_status"]): (r["transitions"], r["orders"]) for r in order_status_transitions(spark.createDataFrame(FEED, FEED_SCHEMA)).collect()}
    assert got == {
        ("created", "approved"): (1, 1),
        ("approved", "shipped"): (1, 1),
        ("shipped", "delivered"): (1, 1),
        ("created", "canceled"): (1, 1),
    }


def test_upsert_inserts_replaces_and_is_idempotent(spark):
    stored_raw = spark.createDataFrame(
        [("a", "c1", "created", "2023-01-01 00:00:00", None, None, None, "2023-01-10"),
         ("z", "c2", "delivered", "2022-12-01 00:00:00", None, None, "2022-12-05", "2022-12-09")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string",
    )
    stored = typed_orders(stored_raw)
    feed = spark.createDataFrame(FEED, FEED_SCHEMA)
    once = upsert_orders(stored, feed)
    twice = upsert_orders(once, feed)
    rows = {r["order_id"]: r for r in once.collect()}
    assert set(rows) == {"a", "b", "z"}
    assert rows["a"]["order_status"] == "delivered" and rows["a"]["last_exported_at"] == t(4)
    assert rows["z"]["last_exported_at"] is None and rows["z"]["order_status"] == "delivered"
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    # An older snapshot applied later never replaces a newer state.
    older = spark.createDataFrame([snapshot(2, 2, "a", "approved")], FEED_SCHEMA)
    assert upsert_orders(once, older).where(F.col("order_id") == "a").first()["order_status"] == "delivered"


def test_snapshots_of_one_time_compare_by_their_number(spark, tmp_path):
    from retail_refinery.plans.feed_reports import read_stored_orders, store_orders, upsert_orders_in_place

    # Invented snapshots of the same time: number 3 arrives in a later feed than number 5.
    feed = lambda *rows: spark.createDataFrame(list(rows), FEED_SCHEMA)
    path = str(tmp_path / "orders")
    store_orders(typed_orders(feed(snapshot(0, 0, "b", "created")).drop("export_id", "exported_at")), path)
    upsert_orders_in_place(spark, path, feed(snapshot(5, 1, "a", "canceled")))
    upsert_orders_in_place(spark, path, feed(snapshot(3, 1, "a", "created"), snapshot(4, 2, "b", "created")))
    assert {r["order_id"]: r["order_status"] for r in read_stored_orders(spark, path).collect()} == {"a": "canceled", "b": "created"}
    upsert_orders_in_place(spark, path, feed(snapshot(6, 1, "a", "shipped")))
    assert read_stored_orders(spark, path).where("order_id = 'a'").first()["order_status"] == "shipped"


def test_in_place_upsert_rewrites_touched_months_only(spark, tmp_path):
    import os

    from retail_refinery.plans.feed_reports import read_stored_orders, store_orders, upsert_orders_in_place

    stored_raw = spark.createDataFrame(
        [("a", "c1", "created", "2023-01-01 00:00:00", None, None, None, "2023-01-10"),
         ("z", "c2", "delivered", "2022-12-01 00:00:00", None, None, "2022-12-05", "2022-12-09"),
         ("n", "c3", "created", None, None, None, None, None)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string",
    )
    path = str(tmp_path / "orders")
    store_orders(typed_orders(stored_raw), path)
    untouched = sorted(os.listdir(os.path.join(path, "purchase_month=2022-12")))
    # Invented snapshots: "a" moves on, "b" is new, and "a" later claims another purchase month.
    moved = snapshot(9, 9, "a", "delivered")
    moved = moved[:5] + ("2023-02-01 00:00:00",) + moved[6:]
    feed = spark.createDataFrame(FEED + [moved], FEED_SCHEMA)
    upsert_orders_in_place(spark, path, feed)
    upsert_orders_in_place(spark, path, feed)
    rows = {r["order_id"]: r for r in read_stored_orders(spark, path).collect()}
    assert sorted(rows) == ["a", "b", "n", "z"]
    assert rows["a"]["order_status"] == "delivered" and rows["a"]["last_exported_at"] == t(9)
    assert sorted(os.listdir(os.path.join(path, "purchase_month=2022-12"))) == untouched
    assert read_stored_orders(spark, path).count() == 4


def test_transitions_stitch_slices_of_a_hot_order(spark):
    from retail_refinery.operators.snapshots import status_transitions

    # Invented feed: one order with 3000 snapshots cycling through three states, plus copies.
    states = ["created", "approved", "shipped"]
    rows = [snapshot(i, i, "hot", states[i % 3]) for i in range(3000)]
    rows += [snapshot(5000 + i, i, "cold", "created") for i in range(3)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, FEED_SCHEMA).repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r["from_status"], r["to_status"]): (r["transitions"], r["orders"]) for r in status_transitions(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {("created", "approved"): (1000, 1), ("approved", "shipped"): (1000, 1), ("shipped", "created"): (999, 1)}


def test_merge_reads_and_moves_stored_orders_once(spark, tmp_path, capsys):
    from retail_refinery.plans.feed_reports import merged_months, store_orders

    feed = spark.createDataFrame(FEED, FEED_SCHEMA)
    path = str(tmp_path / "orders")
    store_orders(typed_orders(feed.drop("export_id", "exported_at").where("order_id = 'b'").distinct().limit(1)), path)
    merged = merged_months(spark.read.parquet(path), feed)
    merged.explain()
    plan = capsys.readouterr().out
    # Once for the ids that tell the months, once for the orders; no join puts a month into one task.
    assert plan.count("FileScan parquet") == 2
    assert "hashpartitioning(coalesce(purchase_month" not in plan
    assert {r["order_id"]: (r["order_status"], r["purchase_month"]) for r in merged.collect()} == {
        "a": ("delivered", "2023-01"),
        "b": ("canceled", "2023-01"),
    }
