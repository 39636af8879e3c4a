import datetime as dt
import gzip

from pyspark.sql import functions as F

from retail_refinery.plans import cleaning, refresh
from retail_refinery.schemas import CLEAN_PRODUCT_SCHEMA, TYPED_ORDER_SCHEMA
from retail_refinery.sources.csv import read_csv, write_csv
from tests import fixtures


def test_csv_binds_by_header_and_keeps_text(spark, tmp_path):
    path = tmp_path / "c.csv"
    # Invented rows: columns out of order, quoted commas, quotes, a line break and spaces.
    path.write_text('customer_state,customer_id,customer_city\n" aa ",c1,"x, ""y""\nz"\nNA,c2,\n')
    df = read_csv(spark, str(path), columns=["customer_id", "customer_city", "customer_state"])
    assert sorted(map(tuple, df.collect())) == [("c1", 'x, "y"\nz', " aa "), ("c2", None, None)]


def test_csv_files_bind_by_their_own_headers(spark, tmp_path):
    # Invented rows: the second file has its columns in another order, and a space in its name.
    (tmp_path / "1.csv").write_text("customer_id,customer_city\nc1,x\n")
    (tmp_path / "2 b.csv").write_text("customer_city,customer_id\ny,c2\n")
    (tmp_path / "3.csv").write_text("customer_id,customer_city\nc3,z\n")
    for columns in (["customer_id", "customer_city"], None):
        df = read_csv(spark, str(tmp_path), columns=columns).select("customer_id", "customer_city")
        assert sorted(map(tuple, df.collect())) == [("c1", "x"), ("c2", "y"), ("c3", "z")]


def test_csv_names_with_pattern_characters_and_compressed_files(spark, tmp_path):
    # Invented rows: headers differ, so each group of files is read by its own paths.
    (tmp_path / "a [1].csv").write_text("\n\ncustomer_id,customer_city\nc1,x\n")
    (tmp_path / "a {2}*?.csv").write_text("customer_city,customer_id\ny,c2\n")
    (tmp_path / "b%20\\1.csv").write_text("customer_city,customer_id\nw,c4\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"customer_city,customer_id\nz,c3\n"))
    (tmp_path / "empty.csv").write_text("")
    df = read_csv(spark, str(tmp_path), columns=["customer_id", "customer_city"])
    assert sorted(map(tuple, df.collect())) == [("c1", "x"), ("c2", "y"), ("c3", "z"), ("c4", "w")]


def test_csv_schema_coercion(spark, tmp_path):
    path = tmp_path / "o.csv"
    head = fixtures.ORDERS_CSV.splitlines()[0]
    path.write_text(head + "\no1,c1,x,2022-02-30 10:00:00,0000-00-00 00:00:00,31/12/2022 10:00,pending,2022-01-01\n")
    row = read_csv(spark, str(path), schema=TYPED_ORDER_SCHEMA).first()
    assert row["order_purchase_timestamp"] is None and row["order_approved_at"] is None
    assert row["order_estimated_delivery_date"] == dt.datetime(2022, 1, 1)


def test_cleaned_products_round_trip_through_csv(spark, tmp_path):
    products = fixtures.PRODUCTS_CSV + 'p5," Spaced, ""quoted"" ",1,1,1,1e7,1,1,0.1\n'
    raw = fixtures.read_raw(spark, tmp_path, {"products": products})
    clean = cleaning.clean_products(raw.products)
    out = str(tmp_path / "products_csv")
    write_csv(clean, out)
    write_csv(clean, out)  # replacing, not appending
    back = read_csv(spark, out, schema=CLEAN_PRODUCT_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, clean.collect()))


def test_timestamps_round_trip_through_csv(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", dt.datetime(2020, 1, 1, 10)), ("b", dt.datetime(2020, 1, 1, 10, 0, 0, 250000)), ("c", None)],
        "k string, t timestamp_ntz",
    )
    out = str(tmp_path / "t_csv")
    write_csv(df, out)
    back = read_csv(spark, out, schema=df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_incremental_refresh_equals_full_rebuild(spark, tmp_path):
    raw = fixtures.read_raw(spark, tmp_path)
    early = F.col("order_id").isin("o2", "o3", "o4", "o6")
    table = str(tmp_path / "customers_table")
    refresh.full_build(spark, raw.customers, raw.orders.where(early), raw.order_items, table)
    first = {r["customer_id"]: r for r in refresh.read_customers(spark, table).collect()}
    assert first["c1"]["num_orders"] == 1 and first["c3"]["active"]
    changed = refresh.refresh(spark, raw.customers, raw.orders.where(~early), raw.order_items, table, refresh_id=1)
    # c1 and c2 gain o1; the cutoff moves past c4's last order, so c4 turns inactive; c3 sits
    # exactly on the new cutoff and stays active; c5 and c6 are untouched.
    assert changed == 3
    full = cleaning.clean_customers(raw.customers, cleaning.clean_orders(raw.orders, raw.order_items, raw.customers))
    assert sorted(map(tuple, refresh.read_customers(spark, table).collect())) == sorted(map(tuple, full.collect()))
    # Re-running the same refresh id rewrites the same change set.
    refresh.refresh(spark, raw.customers, raw.orders.where(~early), raw.order_items, table, refresh_id=1)
    assert sorted(map(tuple, refresh.read_customers(spark, table).collect())) == sorted(map(tuple, full.collect()))


def test_incremental_refresh_is_zone_free(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        raw = fixtures.read_raw(spark, tmp_path)
        early = F.col("order_id").isin("o2", "o3", "o4", "o6")
        table = str(tmp_path / "customers_table")
        refresh.full_build(spark, raw.customers, raw.orders.where(early), raw.order_items, table)
        refresh.refresh(spark, raw.customers, raw.orders.where(~early), raw.order_items, table, refresh_id=1)
        full = cleaning.clean_customers(raw.customers, cleaning.clean_orders(raw.orders, raw.order_items, raw.customers))
        assert sorted(map(tuple, refresh.read_customers(spark, table).collect())) == sorted(map(tuple, full.collect()))
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
