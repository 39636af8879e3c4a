"""Sales analyses on the small made-up tables of tests/fixtures.py, with rows worked out by hand."""

import datetime as dt
import random
import re
import unicodedata

import pytest

from retail_refinery.plans import delivery_risk, jobs, star_schema
from retail_refinery.plans.customer_reports import customers_by_city
from retail_refinery.plans.feed_reports import order_status_history
from retail_refinery.plans.sales_reports import products_bought_together, reconcile_revenue, sales_cube, seller_cohort_revenue
from retail_refinery.operators.profiling import propose_types
from tests.fixtures import read_raw, write_raw
from tests.test_feed import FEED_SCHEMA, snapshot


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns or ["*"]).collect())


def test_revenue_is_reconciled(spark, tmp_path):
    got = {r[0]: tuple(r)[1:] for r in reconcile_revenue(read_raw(spark, tmp_path)).collect()}
    assert got == {
        "unpriced": (0, 0.0, 0, 0.0),
        "no_order": (1, 100.0, 0, 0.0),
        "no_account": (1, 7.0, 0, 0.0),
        "no_person": (0, 0.0, 0, 0.0),
        "credited": (5, 80.5, 1, 5.25),
    }


def test_seller_cohorts(spark, tmp_path):
    raw = read_raw(spark, tmp_path)
    assert rows(seller_cohort_revenue(raw.order_items, raw.orders)) == [
        ("s1", "2020-06", 0, 30.0, 1, 1, 1.0),
        ("s2", "2019-01", 0, 10.5, 1, 1, 1.0),
        ("s2", "2019-01", 5, 40.0, 1, 1, 1.0),
        ("s3", "2020-01", 0, 7.0, 1, 1, 1.0),
    ]


def test_cube_counts_an_order_once_without_its_categories(spark, tmp_path):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sales_cube(read_raw(spark, tmp_path)).collect()}
    assert got["all", "all", "all"] == (7, 5, 187.5)
    assert got["AA", "all", "2020-06"] == (2, 1, 30.0)
    assert got["AA", "toys", "all"] == (3, 2, 20.5)
    assert got["unknown", "unknown", "unknown"] == (1, 1, 100.0)
    assert got["all", "unknown", "all"] == (3, 3, 160.0)


def test_products_bought_together(spark, tmp_path):
    assert rows(products_bought_together(read_raw(spark, tmp_path).order_items)) == [("p1", "p2", 1, 2, 1, 1 * 5 / 2)]


def test_status_history_has_no_gaps(spark):
    # Invented feed: a late arrival, a redelivered copy and a return to an earlier status.
    feed = [snapshot(4, 30, "a", "created"), snapshot(1, 1, "a", "created"), snapshot(3, 26, "a", "shipped"), snapshot(2, 2, "a", "created")]
    feed += [feed[1], snapshot(5, 1, "b", "created")]
    got = order_status_history(spark.createDataFrame(feed, FEED_SCHEMA)).orderBy("order_id", "period").collect()
    assert [(r["order_id"], r["period"], r["order_status"], r["snapshots"], r["is_current"]) for r in got] == [
        ("a", 1, "created", 2, False),
        ("a", 2, "shipped", 1, False),
        ("a", 3, "created", 1, True),
        ("b", 1, "created", 1, True),
    ]
    assert [r["valid_to"] for r in got] == [got[1]["valid_from"], got[2]["valid_from"], None, None]


def test_star_schema_keys_are_found(spark, tmp_path, out_dir):
    sales = star_schema.build_star_schema(spark, read_raw(spark, tmp_path), out_dir)
    assert ("o5", "unknown", "p3") in rows(sales, "order_id", "customer_id", "product_id")
    assert ("o9", "unknown", "unknown") in rows(sales, "order_id", "customer_id", "product_id")
    joined = sales.join(spark.read.parquet(out_dir + "/dim_customers"), "customer_id").join(spark.read.parquet(out_dir + "/dim_products"), "product_id")
    assert joined.count() == sales.count() == 7


def test_city_spellings_merge(spark):
    cities = ["São  Tomé", "sao tome", " SAO TOME ", "São  Tomé", "İzmir", "izmir", "NA", None, "　", "x" * 5000]
    data = [(f"c{i}", None if i == 1 else "u", "1", c, " aa") for i, c in enumerate(cities)]
    df = spark.createDataFrame(data, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")

    def plain(c):
        bare = "".join(x for x in unicodedata.normalize("NFD", c) if not unicodedata.category(x).startswith("M"))
        return re.sub(r"\s+", " ", bare.lower()).strip()

    got = {r["city"]: tuple(r)[2:] for r in customers_by_city(df).collect()}
    assert set(got) == {None if c in (None, "NA") else plain(c) for c in cities}
    assert got["sao tome"] == (4, 1, 3, "São  Tomé")
    assert got["izmir"] == (2, 1, 2, "izmir")
    assert got[None] == (2, 1, 0, None)


def test_proposed_types(spark):
    data = [("007", "1.5", "2020-01-01", "TRUE", "1", None), ("-3", "2", "2020-01-01 10:00:00", "false", "x", None)]
    df = spark.createDataFrame(data, "a string, b string, c string, d string, e string, f string")
    got = {r["column_name"]: tuple(r)[2:] for r in propose_types(df).collect()}
    assert got == {
        "a": (2, 2, 2, 0, "bigint"),
        "b": (2, 1, 2, 0, "double"),
        "c": (2, 0, 0, 2, "timestamp"),
        "d": (2, 0, 0, 0, "boolean"),
        "e": (2, 1, 1, 0, "string"),
        "f": (0, 0, 0, 0, "string"),
    }


def test_csv_workflow(spark, tmp_path, out_dir):
    for name, path in write_raw(tmp_path).items():
        (tmp_path / f"shop_{name}.csv").write_text(open(path).read())
    for _ in range(2):  # the second run replaces the first
        report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.clean_csv_folder(spark, str(tmp_path), out_dir).collect()}
    assert {t for t, _ in report} == {"orders", "customers", "products", "order_items"}
    assert report["orders", "order_total"] == (13, 6, 0, 87.5)
    assert report["orders", "order_completed"] == (10, 6, 0, 3.0)
    assert report["customers", "last_order_date"] == (7, 6, 2, None)
    assert report["order_items", "price"] == (6, 7, 0, 187.5)


def test_late_delivery_risk_beats_the_overall_share(spark):
    """Made-up orders: half of those promised within a day are late, none of the others."""
    rng = random.Random(3)
    start = dt.datetime(2023, 6, 1)
    orders, late = [], {}
    for i in range(4000):
        bought = start + dt.timedelta(hours=i)
        promised = bought + dt.timedelta(days=rng.choice([1, 30]), hours=1)
        late[f"o{i}"] = (promised - bought).days == 1 and rng.random() < 0.5
        delivered = promised + dt.timedelta(days=3 if late[f"o{i}"] else -0.5)
        orders.append((f"o{i}", "c", "x", str(bought), None, None, str(delivered), str(promised)))
    names = "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date"
    schema = " string,".join(names.split(",")) + " string"
    customers = spark.createDataFrame([("c", "u", "1", "x", "AA")], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    got = dict(rows(delivery_risk.late_delivery_risk(spark.createDataFrame(orders, schema), customers)))
    assert len(got) == sum(o[3] >= "2023-09-01" for o in orders)
    error = sum((p - late[o]) ** 2 for o, p in got.items()) / len(got)
    share = sum(late.values()) / len(late)
    assert error < 0.8 * share * (1 - share)
    none_learned = delivery_risk.late_delivery_risk(spark.createDataFrame(orders[-5:], schema), customers)
    assert [p for _, p in rows(none_learned)] == [pytest.approx(0.5)] * 5
