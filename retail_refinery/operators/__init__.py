"""Generic DataFrame -> DataFrame building blocks used by the jobs and reports."""

from retail_refinery.operators.aggregates import activity_cutoff, customer_lifetime, order_totals, value_counts
from retail_refinery.operators.cleaning import (
    coerce_numerics,
    coerce_timestamps,
    fill_defaults,
    nullify_missing_text,
    nullify_non_positive,
)
from retail_refinery.operators.features import (
    ORDER_PRESENCE_FLAGS,
    active_flag,
    with_active_flag,
    with_delivery_delay,
    with_presence_flags,
    with_quantity,
    with_sales,
    with_volume,
)
from retail_refinery.operators.lookup import greatest_per_key, lookup
from retail_refinery.operators.profiling import (
    column_info,
    describe_numeric,
    missing_counts,
    preview,
    table_shape,
)
from retail_refinery.operators.quality import (
    GateFailed,
    check_non_negative,
    check_unique,
    orphan_key_rows,
    orphan_keys,
    orphan_summary,
    require,
)
from retail_refinery.operators.quantiles import exact_quantiles
from retail_refinery.operators.snapshots import latest_per_key, merge_latest, status_transitions

__all__ = [
    "activity_cutoff",
    "customer_lifetime",
    "order_totals",
    "value_counts",
    "coerce_numerics",
    "coerce_timestamps",
    "fill_defaults",
    "nullify_missing_text",
    "nullify_non_positive",
    "ORDER_PRESENCE_FLAGS",
    "active_flag",
    "with_active_flag",
    "with_delivery_delay",
    "with_presence_flags",
    "with_quantity",
    "with_sales",
    "with_volume",
    "greatest_per_key",
    "lookup",
    "column_info",
    "describe_numeric",
    "missing_counts",
    "preview",
    "table_shape",
    "GateFailed",
    "check_non_negative",
    "check_unique",
    "orphan_key_rows",
    "orphan_keys",
    "orphan_summary",
    "require",
    "exact_quantiles",
    "latest_per_key",
    "merge_latest",
    "status_transitions",
]
