"""Find out how tables hang together when nobody has declared their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_refinery.functions.text import nullify_missing
from retail_refinery.plans.duckdb_expr import txt
from retail_refinery.schemas import RAW_COLUMNS, RAW_TABLE_NAMES
from retail_refinery.sources.raw import read_raw_tables


def find_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ordered pair of text columns that have a value in common, as ``child_table``,
    ``child_column``, ``parent_table`` and ``parent_column``: ``child_values`` distinct values of
    the child, how many of them the parent has (``found``, and ``coverage`` as a share), and
    ``parent_uniqueness``, 1 if no value of the parent repeats. A foreign key shows as two shares
    near 1. Missing values don't count.

    All columns are compared in one pass: each distinct value is reduced to the set of columns
    that hold it, and there are few different sets."""
    names = [(t, c) for t, df in tables.items() for c in df.columns]
    place = {name: i for i, name in enumerate(names)}
    values = None
    for table, df in tables.items():
        cells = F.array(*[F.struct(F.lit(place[table, c]).alias("column"), nullify_missing(F.col(c)).alias("value")) for c in df.columns])
        found = df.select(F.inline(cells)).where("value is not null")
        values = found if values is None else values.unionByName(found)
    counted = values.groupBy("value", "column").agg(F.count("*").alias("rows"))
    sizes = counted.groupBy(F.col("column").alias("child")).agg(F.count("*").alias("child_values"), F.sum("rows").alias("child_rows"))
    held = counted.groupBy("value").agg(F.sort_array(F.collect_list("column")).alias("columns"))
    sets = held.groupBy("columns").agg(F.count("*").alias("values")).select("columns", "values", F.explode("columns").alias("child"))
    pairs = sets.select("child", "values", F.explode("columns").alias("parent")).where("child <> parent")
    shared = pairs.groupBy("child", "parent").agg(F.sum("values").alias("found"))
    parents = sizes.select(F.col("child").alias("parent"), (F.col("child_values") / F.col("child_rows")).alias("parent_uniqueness"))
    name = lambda side, part: F.get(F.array(*[F.lit(n[part]) for n in names]), side)
    return shared.join(sizes, "child").join(parents, "parent").select(
        name("child", 0).alias("child_table"), name("child", 1).alias("child_column"),
        name("parent", 0).alias("parent_table"), name("parent", 1).alias("parent_column"),
        "child_values", "found", (F.col("found") / F.col("child_values")).alias("coverage"), "parent_uniqueness",
    )


def find_foreign_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, tables_dir).as_dict()
    return find_foreign_keys({RAW_TABLE_NAMES[entity]: df for entity, df in raw.items()})


_CELLS = " UNION ALL ".join(
    f"SELECT '{RAW_TABLE_NAMES[e]}' AS t, '{c}' AS c, {txt(c)} AS v FROM {RAW_TABLE_NAMES[e]}" for e, columns in RAW_COLUMNS.items() for c in columns
)
FIND_FOREIGN_KEYS_SQL = f"""
WITH d AS (SELECT t, c, v, COUNT(*) AS n FROM ({_CELLS}) WHERE v IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT t, c, COUNT(*) AS vals, SUM(n) AS row_count FROM d GROUP BY 1, 2),
m AS (SELECT a.t AS ct, a.c AS cc, b.t AS pt, b.c AS pc, COUNT(*) AS found FROM d a JOIN d b ON a.v = b.v AND (a.t, a.c) <> (b.t, b.c) GROUP BY 1, 2, 3, 4)
SELECT ct AS child_table, cc AS child_column, pt AS parent_table, pc AS parent_column, k.vals AS child_values, found,
       found / k.vals AS coverage, CAST(p.vals / p.row_count AS DOUBLE) AS parent_uniqueness
FROM m JOIN s k ON (k.t, k.c) = (ct, cc) JOIN s p ON (p.t, p.c) = (pt, pc)
"""
