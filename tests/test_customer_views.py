"""Checks of the customer dimension and RFM segments against brute-force expectations."""

import os

import pytest
from pyspark.sql import functions as F

from retail_refinery.plans import customer_reports
from retail_refinery.plans.customer_reports import RFM_SEGMENTS
from tests._compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dim_customers_one_row_per_account(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    dim = customer_reports.dim_customers_report(spark, tables_dir)
    rows = dim.collect()
    con = duck(tables_dir)
    lifetime = {
        r[0]: r[1:]
        for r in con.execute(
            "WITH " + customer_reports._PERSON_ORDERS_CTE + " SELECT uid, num_orders, total_revenue FROM m"
        ).fetchall()
    }
    ids = [r["customer_id"] for r in rows]
    assert len(ids) == len(set(ids)) == con.execute(
        "SELECT COUNT(DISTINCT customer_id) FROM shop_customers WHERE customer_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')"
    ).fetchone()[0]
    for r in rows:
        expected = lifetime.get(r["customer_unique_id"], (0, 0.0))
        assert (r["num_orders"], round(r["total_revenue"], 6)) == (expected[0], round(expected[1], 6))


def test_rfm_scores_are_monotone(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    rfm = customer_reports.rfm_segments_report(spark, tables_dir)
    lifetime = customer_reports.customer_lifetime_report(spark, tables_dir)
    assert rfm.count() == lifetime.count()
    rows = rfm.collect()
    assert {r["segment"] for r in rows} <= {name for name, _ in RFM_SEGMENTS}
    for key in ("f_score", "m_score", "r_score"):
        assert all(1 <= r[key] <= 5 for r in rows)
    by_money = sorted(rows, key=lambda r: r["monetary"])
    assert all(a["m_score"] <= b["m_score"] for a, b in zip(by_money, by_money[1:]))
    by_recency = sorted((r for r in rows if r["recency_days"] is not None), key=lambda r: r["recency_days"])
    assert all(a["r_score"] >= b["r_score"] for a, b in zip(by_recency, by_recency[1:]))
    assert rfm.where(F.col("recency_days") < 0).count() == 0
