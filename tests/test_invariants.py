"""Invariants over the real sample tables: row counts are kept, product cleaning is
idempotent, and order totals reconcile with the item lines of known orders."""

import os

import pytest
from pyspark.sql import functions as F

from retail_refinery.functions.money import exact_sum
from retail_refinery.plans import cleaning
from retail_refinery.schemas import PRODUCT_COLUMNS
from retail_refinery.sources.raw import read_raw_tables


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_raw_tables(spark, os.path.join(data_root, "sf0.01"))


def test_pipelines_keep_row_counts(raw):
    orders = cleaning.clean_orders(raw.orders, raw.order_items, raw.customers)
    assert orders.count() == raw.orders.count()
    assert cleaning.clean_customers(raw.customers, orders).count() == raw.customers.count()
    assert cleaning.clean_products(raw.products).count() == raw.products.count()
    assert cleaning.typed_order_items(raw.order_items).count() == raw.order_items.count()


def test_product_cleaning_is_idempotent(raw):
    once = cleaning.clean_products(raw.products)
    as_text = once.select(*[F.col(c).cast("string").alias(c) for c in PRODUCT_COLUMNS])
    twice = cleaning.clean_products(as_text)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_order_totals_reconcile_with_known_item_lines(raw):
    orders = cleaning.clean_orders(raw.orders, raw.order_items, raw.customers).dropDuplicates(["order_id"])
    items = cleaning.typed_order_items(raw.order_items)
    known = items.join(orders.select("order_id"), "order_id", "left_semi")
    total_orders = orders.agg(exact_sum("order_total")).first()[0]
    total_items = known.agg(exact_sum("price")).first()[0]
    assert total_orders == pytest.approx(total_items, abs=1e-6)
