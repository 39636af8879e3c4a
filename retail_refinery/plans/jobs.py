"""The cleaning jobs: read raw exports, check gates, write cleaned tables.

Each job writes its tables under an output folder (see
:func:`retail_refinery.sources.tables.output_root`), replacing earlier output, and returns
the written table read back, so callers continue from stored data instead of recomputing.
A job whose gate fails raises :class:`GateFailed` before writing anything.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from retail_refinery.functions.money import exact_sum
from retail_refinery.operators.quality import GateFailed
from retail_refinery.plans import cleaning
from retail_refinery.plans.duckdb_expr import amt, ts, txt
from retail_refinery.schemas import CLEAN_CUSTOMER_SCHEMA, CLEAN_ORDER_SCHEMA, CLEAN_PRODUCT_SCHEMA, TYPED_ITEM_SCHEMA
from retail_refinery.sources.csv import read_csv, write_csv
from retail_refinery.sources.raw import RawTables, read_raw_csv, read_raw_tables
from retail_refinery.sources.tables import output_root, read_table, write_table


def table_path(out_dir: str, table: str) -> str:
    return os.path.join(out_dir, table)


def run_clean_orders(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Clean orders and write them to ``<out_dir>/orders``."""
    path = table_path(out_dir, "orders")
    write_table(cleaning.clean_orders(raw.orders, raw.order_items, raw.customers), path)
    return read_table(spark, path)


def run_clean_customers(spark: SparkSession, raw: RawTables, out_dir: str, days: int = 365) -> DataFrame:
    """Clean orders, write them, then derive and write cleaned customers from the stored
    orders (``<out_dir>/orders`` and ``<out_dir>/customers``). Reading the stored orders back
    cuts the lineage and avoids computing the order roll-up twice."""
    orders = run_clean_orders(spark, raw, out_dir)
    path = table_path(out_dir, "customers")
    write_table(cleaning.clean_customers(raw.customers, orders, days), path)
    return read_table(spark, path)


def evaluate_product_gates(raw: RawTables) -> tuple[int, list[dict]]:
    """(rows of raw products, gate rows) from one aggregate over the cleaned products."""
    rows = [r.asDict() for r in cleaning.product_gates(cleaning.clean_products(raw.products)).collect()]
    n = rows[0]["rows"] if rows else 0
    return n, [{k: v for k, v in r.items() if k != "rows"} for r in rows]


def run_clean_products(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Clean products; write ``<out_dir>/products`` only if ids are unique and photo counts
    non-negative, else raise :class:`GateFailed` and write nothing."""
    _, gates = evaluate_product_gates(raw)
    failures = [g for g in gates if not g["passed"]]
    if failures:
        raise GateFailed(failures)
    path = table_path(out_dir, "products")
    write_table(cleaning.clean_products(raw.products), path)
    return read_table(spark, path)


GATE_REPORT_SCHEMA = StructType(
    [
        StructField("check_column", StringType(), False),
        StructField("violations", LongType(), False),
        StructField("passed", BooleanType(), False),
    ]
)


def run_clean_order_items(
    spark: SparkSession, raw: RawTables, out_dir: str, raise_on_failure: bool = False
) -> DataFrame:
    """Validate item amounts and write typed items to ``<out_dir>/order_items`` only when every
    price and freight value is present and non-negative. Returns the gate report; with
    ``raise_on_failure`` a failed gate raises :class:`GateFailed` (nothing is written either way)."""
    typed = cleaning.typed_order_items(raw.order_items)
    rows = [r.asDict() for r in cleaning.item_amount_gate(typed).collect()]
    if all(r["passed"] for r in rows):
        write_table(typed, table_path(out_dir, "order_items"))
    elif raise_on_failure:
        raise GateFailed([r for r in rows if not r["passed"]])
    return spark.createDataFrame(rows, GATE_REPORT_SCHEMA)


def run_quarantine_order_items(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Split items: valid rows to ``<out_dir>/order_items``, invalid rows with their reason to
    ``<out_dir>/order_items_quarantine``. Returns every row of both with its flag."""
    split = cleaning.quarantine_order_items(raw.order_items)
    valid, held = table_path(out_dir, "order_items"), table_path(out_dir, "order_items_quarantine")
    write_table(split.where(~F.col("quarantined")).drop("quarantined", "reason"), valid)
    write_table(split.where("quarantined").drop("quarantined"), held)
    rows = [read_table(spark, path).withColumn("quarantined", F.lit(path == held)) for path in (valid, held)]
    return rows[0].unionByName(rows[1], allowMissingColumns=True).select(*split.columns)


@dataclass
class JobResult:
    table_name: str
    rows_in: int
    rows_written: int
    gates_passed: bool


RUN_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("rows_in", LongType(), False),
        StructField("rows_written", LongType(), False),
        StructField("gates_passed", BooleanType(), False),
    ]
)


def run_cleaning_jobs(spark: SparkSession, tables_dir: str, out_dir: str, days: int = 365) -> DataFrame:
    """Run the four cleaning jobs over the raw tables of ``tables_dir``.

    Each table whose gates pass is written to its own folder under ``out_dir``, replacing old
    output; a failed gate writes nothing for that table and does not stop the others. Returns
    one report row per table: ``rows_in``, ``rows_written`` and ``gates_passed``. Re-running
    over the same inputs gives the same outputs and report."""
    raw = read_raw_tables(spark, tables_dir)
    results: list[JobResult] = []

    customers = run_clean_customers(spark, raw, out_dir, days)
    orders = read_table(spark, table_path(out_dir, "orders"))
    n_orders = orders.count()
    n_customers = customers.count()
    results.append(JobResult("orders", n_orders, n_orders, True))
    results.append(JobResult("customers", n_customers, n_customers, True))

    n_products, gates = evaluate_product_gates(raw)
    passed = all(g["passed"] for g in gates)
    if passed:
        write_table(cleaning.clean_products(raw.products), table_path(out_dir, "products"))
    results.append(JobResult("products", n_products, n_products if passed else 0, passed))

    typed = cleaning.typed_order_items(raw.order_items)
    wide = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.count_if(~F.coalesce(F.col(c) >= 0, F.lit(False))).alias(c)
            for c in ("price", "freight_value")
        ],
    ).first()
    passed = wide["price"] == 0 and wide["freight_value"] == 0
    if passed:
        write_table(typed, table_path(out_dir, "order_items"))
    results.append(JobResult("order_items", wide["rows"], wide["rows"] if passed else 0, passed))

    return spark.createDataFrame([r.__dict__ for r in results], RUN_REPORT_SCHEMA)


def default_out_dir(spark: SparkSession, job: str) -> str:
    """Output folder of a job run from table-folder entry points."""
    return os.path.join(output_root(spark), job)


def clean_orders_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw orders of ``tables_dir`` and return the written table."""
    return run_clean_orders(spark, read_raw_tables(spark, tables_dir), out_dir or default_out_dir(spark, "clean_orders"))


def clean_customers_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean orders and customers of ``tables_dir``; return the written customers."""
    return run_clean_customers(
        spark, read_raw_tables(spark, tables_dir), out_dir or default_out_dir(spark, "clean_customers")
    )


def clean_products_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and gate the raw products of ``tables_dir``; return the written table."""
    return run_clean_products(
        spark, read_raw_tables(spark, tables_dir), out_dir or default_out_dir(spark, "clean_products")
    )


def clean_order_items_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gate and write the raw items of ``tables_dir``; return the gate report."""
    return run_clean_order_items(
        spark, read_raw_tables(spark, tables_dir), out_dir or default_out_dir(spark, "clean_order_items")
    )


def quarantine_order_items_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the raw items of ``tables_dir`` into cleaned and quarantined rows."""
    return run_quarantine_order_items(
        spark, read_raw_tables(spark, tables_dir), out_dir or default_out_dir(spark, "quarantine_order_items")
    )


def cleaning_jobs_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all four cleaning jobs over ``tables_dir`` and return the run report."""
    return run_cleaning_jobs(spark, tables_dir, out_dir or default_out_dir(spark, "cleaning_jobs"))


def run_clean_products_csv(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Clean and gate products, write them as CSV to ``<out_dir>/products_csv`` (replacing
    earlier output) and return the written files read back with the cleaned schema."""
    _, gates = evaluate_product_gates(raw)
    failures = [g for g in gates if not g["passed"]]
    if failures:
        raise GateFailed(failures)
    path = table_path(out_dir, "products_csv")
    write_csv(cleaning.clean_products(raw.products), path)
    return read_csv(spark, path, schema=CLEAN_PRODUCT_SCHEMA, same_header=True)


def clean_products_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw products of ``tables_dir`` into CSV and read the output back."""
    return run_clean_products_csv(
        spark, read_raw_tables(spark, tables_dir), out_dir or default_out_dir(spark, "csv_sink_products")
    )


def written_columns(table_name: str, table: DataFrame) -> DataFrame:
    """Per column of a written table: ``position``, ``rows``, ``missing`` cells, and ``total`` (sum
    of numbers, or how many are true; null for text and times)."""
    totals = {"double": exact_sum, "bigint": exact_sum, "boolean": lambda c: F.count_if(c).cast("double")}
    fields = [(f.name, f.dataType.simpleString()) for f in table.schema.fields]
    counts = [
        F.struct(
            F.count("*").alias("rows"),
            F.count_if(F.col(name).isNull()).alias("missing"),
            (totals[kind](F.col(name)) if kind in totals else F.lit(None).cast("double")).alias("total"),
        ).alias(f"c{i}")
        for i, (name, kind) in enumerate(fields)
    ]
    columns = [
        F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"c{i}").alias("n"))
        for i, (name, _) in enumerate(fields)
    ]
    return table.agg(*counts).select(F.inline(F.array(*columns))).select(
        F.lit(table_name).alias("table_name"), "column_name", "position", "n.rows", "n.missing", "n.total"
    )


def clean_csv_folder(spark: SparkSession, source_dir: str, out_dir: str, days: int = 365) -> DataFrame:
    """The whole workflow on CSV files: read the four raw exports of ``source_dir``, clean them,
    and write each cleaned table whose gates pass as CSV below ``out_dir``, replacing earlier
    output. Returns a report on the written columns, as read back."""
    raw = read_raw_csv(spark, source_dir)
    written: dict[str, DataFrame] = {}

    def write(name: str, table: DataFrame, schema: StructType) -> None:
        write_csv(table, table_path(out_dir, name))
        written[name] = read_csv(spark, table_path(out_dir, name), schema=schema, same_header=True)

    write("orders", cleaning.clean_orders(raw.orders, raw.order_items, raw.customers), CLEAN_ORDER_SCHEMA)
    write("customers", cleaning.clean_customers(raw.customers, written["orders"], days), CLEAN_CUSTOMER_SCHEMA)
    if all(gate["passed"] for gate in evaluate_product_gates(raw)[1]):
        write("products", cleaning.clean_products(raw.products), CLEAN_PRODUCT_SCHEMA)
    items = cleaning.typed_order_items(raw.order_items)
    if cleaning.item_amount_gate(items).where("not passed").isEmpty():
        write("order_items", items, TYPED_ITEM_SCHEMA)
    return reduce(DataFrame.unionByName, [written_columns(name, table) for name, table in written.items()])


_BAD_AMOUNT = "NOT COALESCE({} >= 0, false)"

CLEAN_ORDER_ITEMS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS check_column, COUNT(*) FILTER (WHERE {_BAD_AMOUNT.format(amt(txt(c)))}) AS violations, "
    f"COUNT(*) FILTER (WHERE {_BAD_AMOUNT.format(amt(txt(c)))}) = 0 AS passed FROM shop_order_items"
    for c in ("price", "freight_value")
)

_PRICE_BAD = _BAD_AMOUNT.format(amt(txt("price")))
_FREIGHT_BAD = _BAD_AMOUNT.format(amt(txt("freight_value")))

QUARANTINE_ORDER_ITEMS_SQL = f"""
SELECT {txt('order_item_id')} AS order_item_id, {txt('order_id')} AS order_id, {txt('product_id')} AS product_id,
       {txt('seller_id')} AS seller_id, {ts(txt('shipping_limit_date'))} AS shipping_limit_date,
       {amt(txt('price'))} AS price, {amt(txt('freight_value'))} AS freight_value,
       ({_PRICE_BAD}) OR ({_FREIGHT_BAD}) AS quarantined,
       CASE WHEN ({_PRICE_BAD}) AND ({_FREIGHT_BAD}) THEN 'price,freight_value'
            WHEN {_PRICE_BAD} THEN 'price' WHEN {_FREIGHT_BAD} THEN 'freight_value' END AS reason
FROM shop_order_items
"""

RUN_CLEANING_JOBS_SQL = f"""
WITH g AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE {_PRICE_BAD} OR {_FREIGHT_BAD}) AS bad FROM shop_order_items
),
p AS (
  SELECT COUNT(*) AS n,
         COUNT(*) = COUNT(DISTINCT {txt('product_id')}) + MAX(CASE WHEN {txt('product_id')} IS NULL THEN 1 ELSE 0 END)
           AND COUNT(*) FILTER (WHERE {txt('product_id')} IS NULL) <= 1 AS ok
  FROM shop_products
)
SELECT 'orders' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_written, true AS gates_passed FROM shop_orders
UNION ALL SELECT 'customers', COUNT(*), COUNT(*), true FROM shop_customers
UNION ALL SELECT 'products', n, CASE WHEN ok THEN n ELSE 0 END, ok FROM p
UNION ALL SELECT 'order_items', n, CASE WHEN bad = 0 THEN n ELSE 0 END, bad = 0 FROM g
"""


def run_clean_orders_csv(spark: SparkSession, raw: RawTables, out_dir: str) -> DataFrame:
    """Clean orders, write them as CSV to ``<out_dir>/orders_csv`` (replacing earlier output)
    and return the files read back with the cleaned orders schema: times, flags and counts
    survive the round trip."""
    path = table_path(out_dir, "orders_csv")
    write_csv(cleaning.clean_orders(raw.orders, raw.order_items, raw.customers), path)
    return read_csv(spark, path, schema=CLEAN_ORDER_SCHEMA, same_header=True)


def clean_orders_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw orders of ``tables_dir`` into CSV and read the output back."""
    return run_clean_orders_csv(spark, read_raw_tables(spark, tables_dir), out_dir or default_out_dir(spark, "csv_sink"))
