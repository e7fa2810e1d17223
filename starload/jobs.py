"""Registry of jobs by name, used by the CLI and schedulers.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. All keyword
parameters have defaults; ``root`` is the output location for jobs that write tables.
"""

from starload.baskets.categories import category_pair_sales
from starload.baskets.network import product_bundle_groups, product_copurchase_rank
from starload.baskets.rules import (
    approx_frequent_pairs,
    bought_together_partners,
    frequent_product_sets,
    product_pair_rules,
)
from starload.baskets.similarity import approx_similar_products
from starload.ingest.imports import (
    approx_import_splits,
    customer_snapshot_import,
    order_incremental_import,
    product_snapshot_import,
    source_query_import,
)
from starload.ingest.source_rows import customer_bulk_insert, order_source_generate
from starload.ingest.stitching import customer_text_stitch
from starload.ingest.text_loads import (
    customer_text_load,
    order_text_load,
    product_text_load,
)
from starload.maintenance.dimensions import (
    customer_name_overwrite,
    dimension_interval_repair,
    dimension_rollback,
    dimension_version_compaction,
    unused_version_purge,
)
from starload.maintenance.facts import (
    fact_rekey_after_compaction,
    pair_fact_repair,
    stale_fact_key_repair,
)
from starload.maintenance.migration import legacy_warehouse_migration
from starload.maintenance.orders import (
    bucketed_order_tables,
    fact_rekey_after_late_extract,
    order_row_sequence,
    order_staging_dedup,
)
from starload.maintenance.replay import dropped_lines_replay
from starload.models.customers import customer_segments, repeat_purchase_scores
from starload.models.products import (
    category_demand_forecast,
    product_category_suggestions,
)
from starload.models.recommendations import product_recommendations
from starload.plans.catalog_tables import daily_load_to_catalog, warehouse_catalog_init
from starload.plans.daily import (
    daily_load_restart,
    daily_warehouse_load,
    missed_days_catch_up,
)
from starload.plans.dimensions import (
    configured_dimension_merge,
    customer_dimension_load,
    customer_history_from_snapshots,
    inferred_customer_members,
    inferred_product_members,
    order_dimension_load,
    product_dimension_load,
    product_history_from_snapshots,
)
from starload.plans.facts import (
    daily_product_pair_load,
    daily_sales_fact_load,
    fact_history_backfill,
    late_order_restatement,
    pair_history_backfill,
)
from starload.plans.initial import warehouse_initial_load
from starload.plans.natural_keys import natural_key_daily_load
from starload.plans.nightly import daily_load_from_source, daily_load_from_text
from starload.plans.summary import sales_summary_upsert
from starload.plans.window import cdc_window_extract
from starload.quality.addresses import customer_address_clusters
from starload.quality.dimensions import (
    dimension_daily_changes,
    dimension_integrity_audit,
    retired_product_orders,
    untracked_attribute_drift,
)
from starload.quality.extracts import (
    customer_snapshot_diff,
    product_snapshot_diff,
    snapshot_column_profile,
)
from starload.quality.facts import fact_integrity_audit
from starload.quality.orders import (
    calendar_coverage,
    daily_load_reconciliation,
    dropped_lines_report,
    order_dimension_reconciliation,
    order_number_gaps,
)
from starload.quality.previews import customer_merge_preview, product_merge_preview
from starload.reports.customers import (
    customer_cohort_retention,
    customer_moves_between_states,
    customer_rfm_scores,
)
from starload.reports.estimates import (
    approx_arrival_lag_quantiles,
    approx_distinct_buyers,
)
from starload.reports.orders import (
    order_amount_outliers,
    order_header_fact,
    order_lines_flat_export,
)
from starload.reports.sales import (
    category_daily_trend,
    category_sales_then_and_now,
    product_monthly_snapshot_fact,
    sales_calendar_rollup,
    sales_state_category_cube,
    top_products_by_category_month,
)
from starload.reports.star_queries import city_sales_from_catalog
from starload.streaming.dimensions import (
    stream_customer_dimension,
    stream_order_dimension,
)
from starload.streaming.facts import (
    stream_fact_load,
    stream_hourly_sales,
    stream_product_pairs,
)
from starload.streaming.staging import stream_order_staging

JOBS = {
    job.__name__: job
    for job in (
        # Imports and staging
        customer_snapshot_import,
        product_snapshot_import,
        order_incremental_import,
        source_query_import,
        approx_import_splits,
        order_source_generate,
        customer_bulk_insert,
        customer_text_stitch,
        order_text_load,
        customer_text_load,
        product_text_load,
        # Warehouse loads
        daily_warehouse_load,
        daily_load_restart,
        missed_days_catch_up,
        natural_key_daily_load,
        customer_dimension_load,
        product_dimension_load,
        order_dimension_load,
        configured_dimension_merge,
        customer_history_from_snapshots,
        product_history_from_snapshots,
        inferred_customer_members,
        inferred_product_members,
        daily_sales_fact_load,
        daily_product_pair_load,
        fact_history_backfill,
        pair_history_backfill,
        late_order_restatement,
        warehouse_initial_load,
        warehouse_catalog_init,
        daily_load_to_catalog,
        daily_load_from_text,
        daily_load_from_source,
        sales_summary_upsert,
        cdc_window_extract,
        # Maintenance
        customer_name_overwrite,
        unused_version_purge,
        dimension_interval_repair,
        dimension_version_compaction,
        dimension_rollback,
        order_row_sequence,
        order_staging_dedup,
        bucketed_order_tables,
        fact_rekey_after_late_extract,
        fact_rekey_after_compaction,
        stale_fact_key_repair,
        pair_fact_repair,
        dropped_lines_replay,
        legacy_warehouse_migration,
        # Audits and reconciliations
        customer_address_clusters,
        dimension_integrity_audit,
        fact_integrity_audit,
        dimension_daily_changes,
        untracked_attribute_drift,
        retired_product_orders,
        snapshot_column_profile,
        customer_snapshot_diff,
        product_snapshot_diff,
        order_number_gaps,
        calendar_coverage,
        dropped_lines_report,
        daily_load_reconciliation,
        order_dimension_reconciliation,
        customer_merge_preview,
        product_merge_preview,
        # Reports
        customer_rfm_scores,
        customer_cohort_retention,
        customer_moves_between_states,
        approx_distinct_buyers,
        approx_arrival_lag_quantiles,
        order_header_fact,
        order_amount_outliers,
        order_lines_flat_export,
        sales_calendar_rollup,
        sales_state_category_cube,
        category_sales_then_and_now,
        top_products_by_category_month,
        product_monthly_snapshot_fact,
        category_daily_trend,
        city_sales_from_catalog,
        # Market basket analysis
        category_pair_sales,
        product_bundle_groups,
        product_copurchase_rank,
        product_pair_rules,
        bought_together_partners,
        frequent_product_sets,
        approx_frequent_pairs,
        approx_similar_products,
        # Models
        customer_segments,
        repeat_purchase_scores,
        category_demand_forecast,
        product_category_suggestions,
        product_recommendations,
        # Streaming
        stream_order_dimension,
        stream_customer_dimension,
        stream_fact_load,
        stream_product_pairs,
        stream_hourly_sales,
        stream_order_staging,
    )
}
