"""Integrity, profiling and product-measure reports over the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.functions.parse import is_decimal_text, parse_amount
from retail_refinery.functions.text import is_missing, nullify_missing
from retail_refinery.operators.quality import orphan_key_rows, orphan_keys, orphan_summary
from retail_refinery.plans.cleaning import coerce_product_measures, products_null_form, profile_tables
from retail_refinery.plans.duckdb_expr import amt, missing, txt
from retail_refinery.schemas import PRODUCT_MEASURE_COLUMNS, RAW_COLUMNS, RAW_TABLE_NAMES
from retail_refinery.sources.raw import RawTables, read_raw_table, read_raw_tables

# (relationship, child entity, child key, parent entity, parent key)
RELATIONSHIPS = [
    ("orders_customers", "orders", "customer_id", "customers", "customer_id"),
    ("items_orders", "order_items", "order_id", "orders", "order_id"),
    ("items_products", "order_items", "product_id", "products", "product_id"),
]


def _key(df: DataFrame, key: str) -> DataFrame:
    return df.select(nullify_missing(F.col(key)).alias(key))


def orphan_keys_by_relationship(raw: RawTables) -> DataFrame:
    """Per relationship and orphan foreign-key value (null included when the parent has no
    null): ``rows``, the child rows carrying it."""
    tables = raw.as_dict()
    parts = [
        orphan_key_rows(_key(tables[child], ck), _key(tables[parent], pk), ck, pk).select(
            F.lit(rel).alias("relationship"), F.col("key").alias("orphan_key"), F.col("rows").cast("long")
        )
        for rel, child, ck, parent, pk in RELATIONSHIPS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_keys_by_relationship(read_raw_tables(spark, tables_dir))


def _sql_rel(child: str, ck: str, parent: str, pk: str) -> str:
    return (
        f"SELECT g.k, g.n FROM (SELECT {txt('c.' + ck)} AS k, COUNT(*) AS n FROM {child} c GROUP BY 1) g "
        f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE {txt('p.' + pk)} IS NOT DISTINCT FROM g.k)"
    )


ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relationship, k AS orphan_key, n AS rows FROM ({_sql_rel(RAW_TABLE_NAMES[c], ck, RAW_TABLE_NAMES[p], pk)})"
    for rel, c, ck, p, pk in RELATIONSHIPS
)


def orphan_report(raw: RawTables, examples: int = 10) -> DataFrame:
    """Per relationship: ``orphan_keys`` (distinct orphan values, not rows) and up to
    ``examples`` smallest non-null ones joined by ','."""
    tables = raw.as_dict()
    parts = [
        orphan_summary(orphan_keys(_key(tables[child], ck), _key(tables[parent], pk), ck, pk), examples).select(
            F.lit(rel).alias("relationship"), F.col("orphan_keys").cast("long"), "examples"
        )
        for rel, child, ck, parent, pk in RELATIONSHIPS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_report_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_report(read_raw_tables(spark, tables_dir))


ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relationship, COUNT(*) AS orphan_keys, "
    f"COALESCE((SELECT string_agg(k, ',' ORDER BY k) FROM (SELECT k FROM ({_sql_rel(RAW_TABLE_NAMES[c], ck, RAW_TABLE_NAMES[p], pk)}) "
    f"WHERE k IS NOT NULL ORDER BY k LIMIT 10)), '') AS examples "
    f"FROM ({_sql_rel(RAW_TABLE_NAMES[c], ck, RAW_TABLE_NAMES[p], pk)})"
    for rel, c, ck, p, pk in RELATIONSHIPS
)


def product_measure_quality(products: DataFrame) -> DataFrame:
    """Per product measure: ``rows``, and how many values are ``missing``, ``unparseable``,
    ``non_positive`` or ``valid`` before cleaning (the four add up to ``rows``)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(PRODUCT_MEASURE_COLUMNS):
        col = F.col(c)
        value = parse_amount(col)
        aggs += [
            F.count_if(is_missing(col)).alias(f"m{i}"),
            F.count_if(~is_missing(col) & ~F.coalesce(is_decimal_text(col), F.lit(False))).alias(f"u{i}"),
            F.count_if(value <= 0).alias(f"n{i}"),
            F.count_if(value > 0).alias(f"v{i}"),
        ]
    wide = products.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").cast("long").alias("rows"),
            F.col(f"m{i}").cast("long").alias("missing"),
            F.col(f"u{i}").cast("long").alias("unparseable"),
            F.col(f"n{i}").cast("long").alias("non_positive"),
            F.col(f"v{i}").cast("long").alias("valid"),
        )
        for i, c in enumerate(PRODUCT_MEASURE_COLUMNS)
    ]
    return wide.select(F.inline(F.array(*structs)))


def product_measure_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_measure_quality(read_raw_table(spark, tables_dir, "products"))


PRODUCT_MEASURE_QUALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {missing(c)}) AS missing, "
    f"COUNT(*) FILTER (WHERE NOT {missing(c)} AND {amt(c)} IS NULL) AS unparseable, "
    f"COUNT(*) FILTER (WHERE {amt(c)} <= 0) AS non_positive, COUNT(*) FILTER (WHERE {amt(c)} > 0) AS valid "
    f"FROM shop_products"
    for c in PRODUCT_MEASURE_COLUMNS
)


def coerce_product_measures_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product id and the seven measures parsed; zeros and negatives kept."""
    return coerce_product_measures(read_raw_table(spark, tables_dir, "products")).select(
        "product_id", *PRODUCT_MEASURE_COLUMNS
    )


COERCE_PRODUCT_MEASURES_SQL = (
    f"SELECT {txt('product_id')} AS product_id, "
    + ", ".join(f"{amt(txt(c))} AS {c}" for c in PRODUCT_MEASURE_COLUMNS)
    + " FROM shop_products"
)


def nullify_non_positive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product measures parsed with values <= 0 nulled and the volume derived, nothing filled."""
    return products_null_form(read_raw_table(spark, tables_dir, "products")).select(
        "product_id", *PRODUCT_MEASURE_COLUMNS, "product_volume_cm3"
    )


def _pos(c: str) -> str:
    return f"(CASE WHEN {amt(txt(c))} > 0 THEN {amt(txt(c))} END)"


NULLIFY_NON_POSITIVE_SQL = (
    f"SELECT {txt('product_id')} AS product_id, "
    + ", ".join(f"{_pos(c)} AS {c}" for c in PRODUCT_MEASURE_COLUMNS)
    + f", {_pos('product_length_cm')} * {_pos('product_height_cm')} * {_pos('product_width_cm')} AS product_volume_cm3"
    + " FROM shop_products"
)

CLEAN_PRODUCTS_SQL = (
    f"SELECT {txt('product_id')} AS product_id, COALESCE({txt('product_category_name')}, 'unknown') AS product_category_name, "
    + ", ".join(f"COALESCE({_pos(c)}, 0.0) AS {c}" for c in PRODUCT_MEASURE_COLUMNS)
    + f", COALESCE({_pos('product_length_cm')} * {_pos('product_height_cm')} * {_pos('product_width_cm')}, 0.0) AS product_volume_cm3"
    + " FROM shop_products"
)


def profile_raw_tables(raw: RawTables) -> DataFrame:
    """Column-by-column profile of the four raw tables in one report."""
    return profile_tables({RAW_TABLE_NAMES[e]: df for e, df in raw.as_dict().items()})


def profile_raw_tables_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_raw_tables(read_raw_tables(spark, tables_dir))


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = []
    for i, c in enumerate(columns):
        parts.append(
            f"SELECT '{table}' AS table_name, CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
            f"'string' AS data_type, COUNT(*) FILTER (WHERE NOT {missing(c)}) AS non_null_count, "
            f"COUNT(*) FILTER (WHERE {missing(c)}) AS missing_count, COUNT(*) AS row_count, "
            f"CAST({len(columns)} AS INTEGER) AS column_count FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    _profile_sql(RAW_TABLE_NAMES[e], cols) for e, cols in RAW_COLUMNS.items()
)
