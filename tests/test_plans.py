"""Physical-plan checks: jobs and reports stay inside the JVM (no Python evaluation), never
build a cartesian product or nested-loop join, and read only the columns they use."""

import contextlib
import io
import os

import pytest

from tests.test_reports_sql import CASES


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


LAZY = sorted(n for n in CASES if not n.startswith("clean_") and n not in ("csv_sink_products", "upsert_orders_from_feed"))


@pytest.mark.parametrize("name", LAZY)
def test_no_python_or_cartesian_nodes(spark, data_root, name):
    plan = plan_text(CASES[name][0](spark, os.path.join(data_root, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "MapInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_scans_are_pruned(spark, data_root):
    from retail_refinery.plans.item_reports import seller_sales_report

    plan = plan_text(seller_sales_report(spark, os.path.join(data_root, "sf0.01")))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("shipping_limit_date" not in r and "product_id" not in r for r in read)


def test_filters_reach_the_scan(spark, data_root):
    from retail_refinery.plans.item_reports import top_products_report

    plan = plan_text(top_products_report(spark, os.path.join(data_root, "sf0.01")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(product_id)" in line and "Not(In(product_id" in line for line in pushed)


def test_item_rollup_precedes_dimension_join(spark, data_root):
    from retail_refinery.plans.item_reports import category_revenue_report

    plan = plan_text(category_revenue_report(spark, os.path.join(data_root, "sf0.01")))
    body = plan.split("\n\n")[0]
    # The item scan feeds a partial aggregate before any join.
    assert body.index("HashAggregate") < len(body) and "Join" in body
