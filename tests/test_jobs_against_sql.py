"""Check that each job with an exact result matches the schema and rows of its reference SQL."""

import pytest

from tests.stated import assert_matches_sql
from tillflow.baskets import jobs as baskets
from tillflow.baskets import sql as baskets_sql
from tillflow.dashboard import jobs as dashboard
from tillflow.dashboard import sql as dashboard_sql
from tillflow.feeds import jobs as feeds
from tillflow.feeds import sql as feeds_sql
from tillflow.maintenance import jobs as maintenance
from tillflow.maintenance import sql as maintenance_sql
from tillflow.monitoring import jobs as monitoring
from tillflow.monitoring import sql as monitoring_sql
from tillflow.plans import jobs as plans
from tillflow.plans import sql as plans_sql
from tillflow.sales import jobs as sales
from tillflow.sales import sql as sales_sql
from tillflow.session import run_concurrently
from tillflow.stock import jobs as stock
from tillflow.stock import sql as stock_sql
from tillflow.streaming import jobs as streaming
from tillflow.streaming import sql as streaming_sql

REFERENCE_SQL = {
    plans.create_tables: plans_sql.TABLES_AFTER_SET_UP,
    plans.events_to_dashboard: plans_sql.OUTBOX_PANELS,
    feeds.route_topics: feeds_sql.EVENTS_BY_TOPIC,
    feeds.decode_sales_messages: feeds_sql.WELL_FORMED_SALES,
    feeds.decode_warehouse_messages: feeds_sql.WELL_FORMED_MOVEMENTS,
    feeds.event_time_best_effort: feeds_sql.OUTBOX_TIMES,
    feeds.money_columns: feeds_sql.CUT_AND_ROUNDED_MONEY,
    feeds.ingest_sales: feeds_sql.LOADED_SALES,
    feeds.ingest_movements: feeds_sql.LOADED_MOVEMENTS,
    feeds.ingest_sales_zero_defaults: feeds_sql.SALES_WITH_ZERO_DEFAULTS,
    feeds.ingest_strict: feeds_sql.HALTED_SHARDS,
    feeds.release_halted_shards: feeds_sql.SHARDS_AFTER_EACH_RELEASE,
    feeds.extend_sales_schema: feeds_sql.SALES_WITH_TILL_FIELDS,
    feeds.quarantine_messages: feeds_sql.QUARANTINED_MESSAGES,
    feeds.replay_quarantine: feeds_sql.REPLAYED_MESSAGES,
    feeds.backfill_paused_feeds: feeds_sql.BACKFILLED_MONTHS,
    feeds.pause_and_resume_feeds: feeds_sql.ROWS_AFTER_EACH_RUN,
    dashboard.sales_hourly_24h: dashboard_sql.HOURLY_SALES,
    dashboard.stock_by_product_7d: dashboard_sql.WEEKLY_STOCK_BY_PRODUCT,
    dashboard.stock_top5_7d: dashboard_sql.MOST_MOVED_PRODUCTS,
    dashboard.recent_sales_10: dashboard_sql.LATEST_SALE_RECORDS,
    dashboard.sales_series_24h: dashboard_sql.SALES_SERIES,
    dashboard.stock_series_7d: dashboard_sql.STOCK_SERIES,
    dashboard.system_status: dashboard_sql.STATUS,
    dashboard.dashboard_without_data: dashboard_sql.ANSWERS_BY_STAGE,
    dashboard.dashboard_as_shown: dashboard_sql.PANELS_AT_THE_PAUSE,
    dashboard.refresh_dashboard: dashboard_sql.PANELS,
    maintenance.rows_per_month: maintenance_sql.MONTHLY_STATS_BY_TABLE,
    maintenance.compact_months: maintenance_sql.MONTHLY_STATS_BY_TABLE,
    maintenance.archive_old_months: maintenance_sql.ARCHIVED_MONTHS,
    maintenance.dedup_sales: maintenance_sql.DEDUPLICATED_SALES,
    maintenance.merge_sales_backlog: maintenance_sql.SALES_MERGED_WITH_BACKLOG,
    maintenance.rewrite_one_month: maintenance_sql.MONTHS_AFTER_REPAIR,
    maintenance.upsert_product_catalog: maintenance_sql.UPDATED_CATALOG,
    maintenance.update_daily_summary: maintenance_sql.DAILY_SUMMARY,
    monitoring.consumer_lag: monitoring_sql.SHARD_LAG,
    monitoring.feed_traffic: monitoring_sql.HOURLY_TRAFFIC,
    monitoring.load_outcomes_daily: monitoring_sql.DAILY_OUTCOMES,
    monitoring.reconcile_feeds: monitoring_sql.EVENTS_SENT_AND_STORED,
    monitoring.load_delay_daily: monitoring_sql.DAILY_LOAD_DELAYS,
    monitoring.hourly_restatements: monitoring_sql.RESTATED_HOURS,
    monitoring.store_silences: monitoring_sql.STORE_SALES_GAPS,
    monitoring.column_profile: monitoring_sql.COLUMN_PROFILE,
    monitoring.payload_field_census: monitoring_sql.PAYLOAD_FIELDS,
    sales.sales_rollup: sales_sql.SALES_ROLLUP,
    sales.sales_rolling_24h: sales_sql.TRAILING_DAY_BY_STORE,
    sales.category_week_over_week: sales_sql.CATEGORY_GROWTH,
    sales.top_products_per_store: sales_sql.BEST_SELLERS,
    sales.product_margin: sales_sql.PRODUCT_MARGINS,
    sales.product_abc_classes: sales_sql.ABC_CLASSES,
    sales.price_history: sales_sql.PRICE_PERIODS,
    sales.customer_cohorts: sales_sql.WEEKLY_COHORTS,
    sales.store_busy_hours: sales_sql.WEEKLY_WORKLOAD,
    sales.cashier_discount_outliers: sales_sql.HIGH_DISCOUNT_CASHIERS,
    sales.discount_response: sales_sql.QUANTITY_BY_DISCOUNT,
    stock.stock_top5_history: stock_sql.MOST_MOVED_BY_DAY,
    stock.stock_balance_daily: stock_sql.DAILY_BALANCES,
    stock.stock_cover: stock_sql.STOCK_COVER,
    stock.reorder_points: stock_sql.REORDERS,
    stock.write_off_losses: stock_sql.MONTHLY_LOSSES,
    stock.supplier_deliveries: stock_sql.SUPPLIER_DELIVERY_STATS,
    stock.sale_last_supply: stock_sql.SALES_WITH_LATEST_SUPPLY,
    stock.stock_age_fifo: stock_sql.REMAINING_LOTS,
    stock.stockout_spells: stock_sql.STOCKOUT_PERIODS,
    baskets.products_bought_together: baskets_sql.PAIRS_WITH_LIFT,
    baskets.frequent_product_sets: baskets_sql.FREQUENT_BUNDLES,
    baskets.product_groups: baskets_sql.LINKED_GROUPS,
    streaming.stream_hourly_sales: streaming_sql.HOURLY_SALES_FROM_TOPIC,
    streaming.stream_dedup_movements: streaming_sql.UNIQUE_MOVEMENTS,
    streaming.stream_stock_balance: streaming_sql.STOCK_BALANCES,
    streaming.stream_stock_sliding_7d: streaming_sql.SLIDING_WEEKLY_FLOWS,
    streaming.stream_price_alerts: streaming_sql.PRICE_ALERTS,
    streaming.stream_sales_after_supply: streaming_sql.SALES_AFTER_SUPPLY,
    streaming.stream_customer_visits: streaming_sql.CUSTOMER_VISITS,
    streaming.stream_recent_sales_per_store: streaming_sql.LATEST_SALES_PER_STORE,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(
    spark, job, sample_extract, odd_extract, empty_extract
):
    run_concurrently(
        spark,
        lambda data_dir: assert_matches_sql(
            job(spark, data_dir), REFERENCE_SQL[job], data_dir
        ),
        [sample_extract, odd_extract, empty_extract],
    )
