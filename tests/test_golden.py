import datetime as dt

import pytest

from retail_refinery.operators import activity_cutoff, describe_numeric, orphan_keys
from retail_refinery.plans import cleaning, jobs
from retail_refinery.plans.order_reports import value_counts_flags
from retail_refinery.plans.quality_reports import orphan_report
from tests import fixtures


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


@pytest.fixture()
def raw(spark, tmp_path):
    return fixtures.read_raw(spark, tmp_path)


def test_clean_orders(raw):
    out = cleaning.clean_orders(raw.orders, raw.order_items, raw.customers)
    got = {
        r["order_id"]: (
            r["delayed_days"], r["order_completed"], r["order_shipped"], r["order_approved"],
            r["order_total"], r["total_freight"], r["num_items"], r["customer_unique_id"],
        )
        for r in out.collect()
    }
    assert got == fixtures.EXPECTED_ORDERS
    assert out.count() == 6
    o5 = out.where("order_id = 'o5'").first()
    assert o5["order_delivered_customer_date"] is None


def test_clean_customers(raw):
    orders = cleaning.clean_orders(raw.orders, raw.order_items, raw.customers)
    out = cleaning.clean_customers(raw.customers, orders)
    got = {r["customer_id"]: (r["first_order_date"], r["last_order_date"], r["num_orders"], r["total_revenue"], r["active"]) for r in out.collect()}
    expected = {k: (ts(a), ts(b), n, rev, act) for k, (a, b, n, rev, act) in fixtures.EXPECTED_CUSTOMERS.items()}
    assert got == expected
    assert out.where("customer_id = 'c6'").first()["customer_city"] is None
    assert out.where("customer_id = 'c2'").first()["customer_city"] == 'birch, "upper"'
    assert out.where("customer_id = 'c1'").first()["customer_zip_code_prefix"] == "01310"


def test_clean_products(raw):
    out = cleaning.clean_products(raw.products)
    got = {r[0]: tuple(r[1:]) for r in out.collect()}
    assert got == fixtures.EXPECTED_PRODUCTS


def test_null_form_keeps_nulls(raw):
    out = {r["product_id"]: r for r in cleaning.products_null_form(raw.products).collect()}
    assert out["p3"]["product_volume_cm3"] is None
    assert out["p2"]["product_height_cm"] is None
    assert out["p4"]["product_volume_cm3"] == 9.0


def test_order_items_keep_shipping_dates(raw):
    typed = cleaning.typed_order_items(raw.order_items)
    assert typed.count() == 7
    assert typed.where("shipping_limit_date IS NOT NULL").count() == 5


def test_activity_cutoff_spans_leap_day(raw):
    row = activity_cutoff(cleaning.typed_orders(raw.orders)).first()
    assert row["latest_purchase"] == dt.datetime(2020, 6, 1, 12)
    assert row["cutoff"] == dt.datetime(2019, 6, 2, 12)


def test_orphans(raw):
    keys = {
        rel: [r["key"] for r in orphan_keys(child, parent, k).collect()]
        for rel, child, parent, k in [
            ("oc", raw.orders, raw.customers, "customer_id"),
            ("io", raw.order_items, raw.orders, "order_id"),
            ("ip", raw.order_items, raw.products, "product_id"),
        ]
    }
    assert keys == {"oc": ["c9"], "io": ["o9"], "ip": ["p9"]}
    report = {r["relationship"]: (r["orphan_keys"], r["examples"]) for r in orphan_report(raw).collect()}
    assert report == {"orders_customers": (1, "c9"), "items_orders": (1, "o9"), "items_products": (1, "p9")}


def test_value_counts(raw):
    got = {(r["flag"], r["value"]): r["n"] for r in value_counts_flags(raw.orders).collect()}
    assert got == {(f, v): 3 for f in ["order_approved", "order_shipped", "order_completed"] for v in [True, False]}


def test_describe_price(raw):
    sales = cleaning.line_sales(raw.order_items)
    r = describe_numeric(sales, ["price"]).first()
    assert r["count"] == 7
    assert r["mean"] == pytest.approx(26.785714, abs=1e-6)
    assert r["std"] == pytest.approx(34.597215, abs=1e-6)
    assert (r["min"], r["q25"], r["q50"], r["q75"], r["max"]) == (5.25, 6.125, 10.0, 30.0, 100.0)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = describe_numeric(df, ["x"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 3.25)
    empty = describe_numeric(df.where("x > 10"), ["x"]).first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["q50"] is None and empty["std"] is None


def test_gates_pass_and_jobs_write(spark, raw, out_dir):
    customers = jobs.run_clean_customers(spark, raw, out_dir)
    assert customers.count() == 6
    assert spark.read.parquet(out_dir + "/orders").count() == 6
    assert jobs.run_clean_products(spark, raw, out_dir).count() == 4
    report = {r["check_column"]: r["violations"] for r in jobs.run_clean_order_items(spark, raw, out_dir).collect()}
    assert report == {"price": 0, "freight_value": 0}
    assert spark.read.parquet(out_dir + "/order_items").count() == 7


def test_repartitioning_and_time_zone_do_not_change_results(spark, raw):
    def result():
        orders = cleaning.clean_orders(raw.orders.repartition(3), raw.order_items.repartition(5), raw.customers)
        return sorted(tuple(r) for r in cleaning.clean_customers(raw.customers, orders).collect())

    base = result()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert result() == base
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
