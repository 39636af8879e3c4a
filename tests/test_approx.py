"""Approximate reports checked against exact answers: sketch quantiles by the rank rule
(at most (p + 0.01)·n values below the answer, at least (p − 0.01)·n at or below it) and
distinct counts within max(2, 5 %)."""

import os

import pytest

from retail_refinery.plans import customer_reports, item_reports
from retail_refinery.plans.duckdb_expr import amt, txt
from tests._compare import duck


def rank_ok(con, values_sql: str, v: float, p: float) -> bool:
    n, below, at_most = con.execute(
        f"SELECT COUNT(*), COUNT(*) FILTER (WHERE x < {v!r}), COUNT(*) FILTER (WHERE x <= {v!r}) FROM ({values_sql})"
    ).fetchone()
    return below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_describe_item_amounts_approx(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duck(tables_dir)
    exact = {r["column_name"]: r for r in item_reports.describe_item_amounts_report(spark, tables_dir).collect()}
    approx = {r["column_name"]: r for r in item_reports.describe_item_amounts_approx_report(spark, tables_dir).collect()}
    assert set(approx) == {"price", "quantity", "sales"}
    exprs = {"price": amt(txt("price")), "quantity": "1.0", "sales": amt(txt("price"))}
    for name, row in approx.items():
        for k in ("count", "mean", "std", "min", "max"):
            assert row[k] == exact[name][k]
        values = f"SELECT {exprs[name]} AS x FROM shop_order_items WHERE {amt(txt('price'))} IS NOT NULL OR '{name}' = 'quantity'"
        for k, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert rank_ok(con, values, row[k], p), (name, k, row[k])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_price_quantiles_by_category(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duck(tables_dir)
    rows = item_reports.approx_price_quantiles_by_category_report(spark, tables_dir).collect()
    exact = dict(
        con.execute(
            "WITH " + item_reports._CATEGORY_CTE + " SELECT cat.product_category_name, COUNT(*) FROM it "
            "LEFT JOIN cat ON it.product_id = cat.product_id WHERE it.price IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert {r["product_category_name"]: r["lines"] for r in rows} == exact
    for r in rows:
        cat = r["product_category_name"]
        cond = "cat.product_category_name IS NULL" if cat is None else "cat.product_category_name = '" + cat.replace("'", "''") + "'"
        values = (
            "WITH " + item_reports._CATEGORY_CTE + " SELECT it.price AS x FROM it LEFT JOIN cat "
            f"ON it.product_id = cat.product_id WHERE it.price IS NOT NULL AND {cond}"
        )
        assert rank_ok(con, values, r["p50"], 0.5) and rank_ok(con, values, r["p90"], 0.9), cat


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_buyers_by_state(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duck(tables_dir)
    got = {r["customer_state"]: r["buyers"] for r in customer_reports.approx_distinct_buyers_by_state_report(spark, tables_dir).collect()}
    exact = dict(
        con.execute(
            f"SELECT upper(trim({txt('customer_state')})), COUNT(DISTINCT {txt('customer_unique_id')}) FROM shop_customers "
            f"WHERE {txt('customer_id')} IN (SELECT {txt('customer_id')} FROM shop_orders WHERE {txt('customer_id')} IS NOT NULL) GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k] - e) <= max(2, 0.05 * e), k
