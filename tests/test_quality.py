import pytest

from retail_refinery.operators import GateFailed, check_non_negative, check_unique, require
from retail_refinery.plans import cleaning, jobs
from tests import fixtures

HEADER = fixtures.PRODUCTS_CSV.splitlines()[0]


def test_check_unique_null_semantics(spark):
    one_null = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    two_null = spark.createDataFrame([("a",), (None,), (None,)], "k string")
    repeat = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert check_unique(one_null, ["k"]).first()["passed"]
    assert check_unique(two_null, ["k"]).first()["violations"] == 1
    assert check_unique(repeat, ["k"]).first()["violations"] == 1


@pytest.mark.parametrize("bad", ["-1", "", "NaN", "abc", "1d"])
def test_non_negative_counts_missing_and_junk(spark, tmp_path, bad):
    items = fixtures.ITEMS_CSV.replace("1,o1,p1,s1,2020-06-03 00:00:00,10.00,", f"1,o1,p1,s1,2020-06-03 00:00:00,{bad},")
    raw = fixtures.read_raw(spark, tmp_path, {"order_items": items})
    report = {r["check_column"]: r["violations"] for r in cleaning.item_amount_gate(cleaning.typed_order_items(raw.order_items)).collect()}
    assert report == {"price": 1, "freight_value": 0}


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], "price double, freight_value double")
    assert all(r["passed"] for r in check_non_negative(df, ["price", "freight_value"]).collect())


def test_require_raises(spark):
    df = spark.createDataFrame([(-1.0,)], "v double")
    with pytest.raises(GateFailed):
        require(check_non_negative(df, ["v"]))


@pytest.mark.parametrize("extra", ["p1,toys,1,1,1,1,1,1,1", ",a,1,1,1,1,1,1,1\n,b,1,1,1,1,1,1,1"])
def test_product_gate_failure_writes_nothing(spark, tmp_path, out_dir, extra):
    raw = fixtures.read_raw(spark, tmp_path, {"products": fixtures.PRODUCTS_CSV + extra + "\n"})
    with pytest.raises(GateFailed):
        jobs.run_clean_products(spark, raw, out_dir)
    assert not (tmp_path / "out" / "products").exists()


def test_one_null_product_id_passes(spark, tmp_path, out_dir):
    raw = fixtures.read_raw(spark, tmp_path, {"products": fixtures.PRODUCTS_CSV + ",x,1,1,1,1,1,1,1\n"})
    assert jobs.run_clean_products(spark, raw, out_dir).count() == 5


def test_item_gate_failure_writes_nothing(spark, tmp_path, out_dir):
    items = fixtures.ITEMS_CSV + "3,o1,p1,s1,2020-06-03 00:00:00,-1,0\n"
    raw = fixtures.read_raw(spark, tmp_path, {"order_items": items})
    report = {r["check_column"]: (r["violations"], r["passed"]) for r in jobs.run_clean_order_items(spark, raw, out_dir).collect()}
    assert report == {"price": (1, False), "freight_value": (0, True)}
    assert not (tmp_path / "out" / "order_items").exists()
    with pytest.raises(GateFailed):
        jobs.run_clean_order_items(spark, raw, out_dir, raise_on_failure=True)


def test_quarantine_splits_every_row_once(spark, tmp_path, out_dir):
    items = fixtures.ITEMS_CSV + "3,o1,p1,s1,2020-06-03 00:00:00,-1,abc\n4,o1,p1,s1,,NA,1\n"
    raw = fixtures.read_raw(spark, tmp_path, {"order_items": items})
    split = jobs.run_quarantine_order_items(spark, raw, out_dir)
    reasons = sorted(r["reason"] for r in split.where("quarantined").collect())
    assert reasons == ["price", "price,freight_value"]
    kept = spark.read.parquet(out_dir + "/order_items").count()
    held = spark.read.parquet(out_dir + "/order_items_quarantine").count()
    assert (kept, held) == (7, 2)


def test_blank_prices_give_zero_total_but_count_items(spark, tmp_path):
    items = fixtures.ITEMS_CSV.replace(",10.00,", ",,").replace(",20.00,", ",,")
    raw = fixtures.read_raw(spark, tmp_path, {"order_items": items})
    o1 = cleaning.clean_orders(raw.orders, raw.order_items, raw.customers).where("order_id = 'o1'").first()
    assert (o1["order_total"], o1["num_items"]) == (0.0, 2)


def test_duplicate_customer_rows_do_not_multiply_orders(spark, tmp_path):
    customers = fixtures.CUSTOMERS_CSV + "c1,u9,01310,alder,AA\n"
    raw = fixtures.read_raw(spark, tmp_path, {"customers": customers})
    out = cleaning.clean_orders(raw.orders, raw.order_items, raw.customers)
    assert out.count() == 6
    assert out.where("order_id = 'o1'").first()["customer_unique_id"] == "u9"


def test_header_only_inputs(spark, tmp_path, out_dir):
    heads = {
        "customers": fixtures.CUSTOMERS_CSV.splitlines()[0] + "\n",
        "orders": fixtures.ORDERS_CSV.splitlines()[0] + "\n",
        "order_items": fixtures.ITEMS_CSV.splitlines()[0] + "\n",
        "products": HEADER + "\n",
    }
    raw = fixtures.read_raw(spark, tmp_path, heads)
    assert jobs.run_clean_customers(spark, raw, out_dir).count() == 0
    assert jobs.run_clean_products(spark, raw, out_dir).count() == 0
    assert all(r["passed"] for r in jobs.run_clean_order_items(spark, raw, out_dir).collect())


def test_run_cleaning_jobs_is_idempotent(spark, data_root, tmp_path):
    import os

    tables_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "clean")
    first = sorted(map(tuple, jobs.run_cleaning_jobs(spark, tables_dir, out).collect()))
    orders_once = sorted(map(tuple, spark.read.parquet(out + "/orders").collect()))
    second = sorted(map(tuple, jobs.run_cleaning_jobs(spark, tables_dir, out).collect()))
    assert first == second
    assert sorted(map(tuple, spark.read.parquet(out + "/orders").collect())) == orders_once
    report = {r[0]: r for r in first}
    assert report["orders"][1] == report["orders"][2] and report["orders"][3]
    # The item gate fails on this sample, so no item table is written.
    assert not report["order_items"][3] and not os.path.exists(out + "/order_items")


def test_orphan_summary_counts_null_and_lists_ten_smallest(spark):
    from retail_refinery.operators import orphan_keys, orphan_summary

    child = spark.createDataFrame([(f"k{i:02d}",) for i in range(25)] + [(None,), ("k03",)], "key string")
    parent = spark.createDataFrame([("k00",), ("k01",)], "key string")
    row = orphan_summary(orphan_keys(child, parent, "key")).first()
    assert row["orphan_keys"] == 24  # 23 unmatched keys plus the null key
    assert row["examples"] == ",".join(f"k{i:02d}" for i in range(2, 12))
    with_null_parent = parent.union(spark.createDataFrame([(None,)], "key string"))
    assert orphan_summary(orphan_keys(child, with_null_parent, "key")).first()["orphan_keys"] == 23


def test_preview_ranks_nulls_last_then_by_id(spark):
    import datetime as dt

    from retail_refinery.plans.order_reports import preview_orders

    t = dt.datetime(2023, 1, 1)
    rows = [("b", t, "x", 1.0, 1), ("a", t, "x", 2.0, 1), ("c", None, "x", 0.0, 0), ("d", t - dt.timedelta(days=1), "x", 3.0, 2)]
    df = spark.createDataFrame(
        rows, "order_id string, order_purchase_timestamp timestamp_ntz, order_status string, order_total double, num_items long"
    )
    got = [(r["rank"], r["order_id"]) for r in preview_orders(df, 3).orderBy("rank").collect()]
    assert got == [(1, "d"), (2, "a"), (3, "b")]
    assert [r["order_id"] for r in preview_orders(df, 10).orderBy("rank").collect()] == ["d", "a", "b", "c"]


def test_category_lookup_resolution(spark):
    from retail_refinery.plans.item_reports import category_revenue

    schema = "product_id string, product_category_name string, product_name_lenght string, product_description_lenght string, " \
        "product_photos_qty string, product_weight_g string, product_length_cm string, product_height_cm string, product_width_cm string"
    products = spark.createDataFrame(
        [("p1", "toys", *["1"] * 7), ("p1", "NA", *["1"] * 7), ("p2", "", *["1"] * 7), ("p3", "Toys", *["1"] * 7)], schema
    )
    items = spark.createDataFrame(
        [("1", "o1", pid, "s1", None, "10", "1") for pid in ["p1", "p2", "p3", "p9", None]],
        "order_item_id string, order_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string",
    )
    got = {r["product_category_name"]: (r["lines"], r["revenue"], r["products"]) for r in category_revenue(items, products).collect()}
    assert got == {"toys": (1, 10.0, 1), "unknown": (1, 10.0, 1), "Toys": (1, 10.0, 1), None: (2, 20.0, 1)}
