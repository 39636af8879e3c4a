"""Every report with a DuckDB statement of its result is compared with it on real tables:
the sf0.01 sample and the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from retail_refinery.plans import customer_reports as C
from retail_refinery.plans import feed_reports as FD
from retail_refinery.plans import item_reports as I
from retail_refinery.plans import jobs as J
from retail_refinery.plans import order_reports as O
from retail_refinery.plans import quality_reports as Q
from retail_refinery.plans import sales_reports as R
from retail_refinery.plans import star_schema as T
from retail_refinery.plans import step_views as S
from tests._compare import assert_same, duck

CASES = {
    "clean_orders": (J.clean_orders_job, O.CLEAN_ORDERS_SQL),
    "clean_customers": (J.clean_customers_job, C.CLEAN_CUSTOMERS_SQL),
    "typed_order_items": (I.typed_order_items_report, I.TYPED_ORDER_ITEMS_SQL),
    "orphan_report": (Q.orphan_report_report, Q.ORPHAN_REPORT_SQL),
    "orphan_keys": (Q.orphan_keys_report, Q.ORPHAN_KEYS_SQL),
    "cohort_retention": (C.cohort_retention_report, C.COHORT_RETENTION_SQL),
    "delivery_time_quartiles_by_state": (O.delivery_time_quartiles_by_state_report, O.DELIVERY_TIME_QUARTILES_BY_STATE_SQL),
    "shipping_deadline_misses_by_seller": (I.shipping_deadline_misses_by_seller_report, I.SHIPPING_DEADLINE_MISSES_BY_SELLER_SQL),
    "seller_monthly_sales": (I.seller_monthly_sales_report, I.SELLER_MONTHLY_SALES_SQL),
    "feed_status_drift": (FD.feed_status_drift_report, FD.FEED_STATUS_DRIFT_SQL),
    "top_products": (I.top_products_report, I.TOP_PRODUCTS_SQL),
    "repeat_customers": (C.repeat_customers_report, C.REPEAT_CUSTOMERS_SQL),
    "customer_activity_segments": (C.customer_activity_segments_report, C.CUSTOMER_ACTIVITY_SEGMENTS_SQL),
    "basket_size_distribution": (O.basket_size_distribution_report, O.BASKET_SIZE_DISTRIBUTION_SQL),
    "freight_share_by_category": (I.freight_share_by_category_report, I.FREIGHT_SHARE_BY_CATEGORY_SQL),
    "order_fulfilment_funnel": (O.order_fulfilment_funnel_report, O.ORDER_FULFILMENT_FUNNEL_SQL),
    "check_item_key_unique": (I.check_item_key_unique_report, I.CHECK_ITEM_KEY_UNIQUE_SQL),
    "customer_identity_conflicts": (C.customer_identity_conflicts_report, C.CUSTOMER_IDENTITY_CONFLICTS_SQL),
    "orders_without_items": (O.orders_without_items_report, O.ORDERS_WITHOUT_ITEMS_SQL),
    "upsert_orders_from_feed": (FD.upsert_orders_from_feed_report, FD.UPSERT_ORDERS_FROM_FEED_SQL),
    "latest_order_snapshot": (FD.latest_order_snapshot_report, FD.LATEST_ORDER_SNAPSHOT_SQL),
    "order_status_transitions": (FD.order_status_transitions_report, FD.ORDER_STATUS_TRANSITIONS_SQL),
    "project_order_columns": (O.project_order_columns_report, O.PROJECT_ORDER_COLUMNS_SQL),
    "line_sales": (I.line_sales_report, I.LINE_SALES_SQL),
    "nullify_non_positive": (Q.nullify_non_positive_report, Q.NULLIFY_NON_POSITIVE_SQL),
    "coerce_product_measures": (Q.coerce_product_measures_report, Q.COERCE_PRODUCT_MEASURES_SQL),
    "value_counts_flags": (O.value_counts_flags_report, O.VALUE_COUNTS_FLAGS_SQL),
    "order_totals": (O.order_totals_report, O.ORDER_TOTALS_SQL),
    "customer_lifetime": (C.customer_lifetime_report, C.CUSTOMER_LIFETIME_SQL),
    "activity_cutoff": (O.activity_cutoff_report, O.ACTIVITY_CUTOFF_SQL),
    "column_info": (O.column_info_report, O.COLUMN_INFO_SQL),
    "null_counts": (O.null_counts_report, O.NULL_COUNTS_SQL),
    "preview_orders": (O.preview_orders_report, O.PREVIEW_ORDERS_SQL),
    "order_status_counts": (O.order_status_counts_report, O.ORDER_STATUS_COUNTS_SQL),
    "monthly_revenue": (O.monthly_revenue_report, O.MONTHLY_REVENUE_SQL),
    "delivery_delay_by_state": (O.delivery_delay_by_state_report, O.DELIVERY_DELAY_BY_STATE_SQL),
    "seller_sales": (I.seller_sales_report, I.SELLER_SALES_SQL),
    "top_sellers_by_revenue": (I.top_sellers_by_revenue_report, I.TOP_SELLERS_BY_REVENUE_SQL),
    "category_revenue": (I.category_revenue_report, I.CATEGORY_REVENUE_SQL),
    "customers_without_orders": (C.customers_without_orders_report, C.CUSTOMERS_WITHOUT_ORDERS_SQL),
    "product_measure_quality": (Q.product_measure_quality_report, Q.PRODUCT_MEASURE_QUALITY_SQL),
    "order_time_anomalies": (O.order_time_anomalies_report, O.ORDER_TIME_ANOMALIES_SQL),
    "clean_products": (J.clean_products_job, Q.CLEAN_PRODUCTS_SQL),
    "csv_sink_products": (J.clean_products_csv_job, Q.CLEAN_PRODUCTS_SQL),
    "late_delivery_rate_by_seller": (I.late_delivery_rate_by_seller_report, I.LATE_DELIVERY_RATE_BY_SELLER_SQL),
    "describe_item_amounts": (I.describe_item_amounts_report, I.DESCRIBE_ITEM_AMOUNTS_SQL),
    "profile_raw_tables": (Q.profile_raw_tables_report, Q.PROFILE_RAW_TABLES_SQL),
    "clean_order_items": (J.clean_order_items_job, J.CLEAN_ORDER_ITEMS_SQL),
    "quarantine_order_items": (J.quarantine_order_items_job, J.QUARANTINE_ORDER_ITEMS_SQL),
    "run_cleaning_jobs": (J.cleaning_jobs_report, J.RUN_CLEANING_JOBS_SQL),
    "coerce_timestamps": (S.coerce_timestamps_view, S.COERCE_TIMESTAMPS_SQL),
    "presence_flags": (S.presence_flags_view, S.PRESENCE_FLAGS_SQL),
    "delivery_delay": (S.delivery_delay_view, S.DELIVERY_DELAY_SQL),
    "default_quantity": (S.default_quantity_view, S.DEFAULT_QUANTITY_SQL),
    "lookup_customer_identity": (S.lookup_customer_identity_view, S.LOOKUP_CUSTOMER_IDENTITY_SQL),
    "join_order_totals": (S.join_order_totals_view, S.JOIN_ORDER_TOTALS_SQL),
    "active_flag": (S.active_flag_view, S.ACTIVE_FLAG_SQL),
    "table_shape": (S.table_shape_view, S.TABLE_SHAPE_SQL),
    "distinct_keys": (S.distinct_keys_view, S.DISTINCT_KEYS_SQL),
    "check_unique": (S.check_unique_view, S.CHECK_UNIQUE_SQL),
    "check_non_negative": (S.check_non_negative_view, S.CHECK_NON_NEGATIVE_SQL),
    "value_counts": (S.value_counts_view, S.VALUE_COUNTS_SQL),
    "describe_numeric": (S.describe_numeric_view, S.DESCRIBE_NUMERIC_SQL),
    "product_volume": (S.product_volume_view, S.PRODUCT_VOLUME_SQL),
    "fill_category": (S.fill_category_view, S.FILL_CATEGORY_SQL),
    "csv_sink": (J.clean_orders_csv_job, O.CLEAN_ORDERS_SQL),
    "orders_fact": (C.orders_fact_report, O.ORDERS_FACT_SQL),
    "order_status_history": (FD.order_status_history_report, FD.ORDER_STATUS_HISTORY_SQL),
    "seller_cohort_revenue": (R.seller_cohort_revenue_report, R.SELLER_COHORT_REVENUE_SQL),
    "sales_cube": (R.sales_cube_report, R.SALES_CUBE_SQL),
    "products_bought_together": (R.products_bought_together_report, R.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "reconcile_revenue": (R.reconcile_revenue_report, R.RECONCILE_REVENUE_SQL),
    "build_star_schema": (T.build_star_schema_job, T.SALES_FACT_SQL),
    "dim_products": (I.dim_products_report, I.DIM_PRODUCTS_SQL),
}

# The odd copy repeats product ids, so the product gate must stop those two jobs there.
GATED_ON_ODD = {"clean_products", "csv_sink_products"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"{tables_dir} is absent")
    fn, sql = CASES[name]
    if folder == "odd" and name in GATED_ON_ODD:
        from retail_refinery.operators import GateFailed

        with pytest.raises(GateFailed):
            fn(spark, tables_dir)
        return
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)
