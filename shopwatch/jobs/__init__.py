"""Job entry points. Each takes a `JobRun`, its input paths and job-specific parameters."""

from shopwatch.jobs import (
    corrections,
    general,
    learning,
    loading,
    logins,
    marketing,
    operations,
    orders,
    payments,
    traffic,
    weblog,
)

JOBS = (
    loading.load_feed,
    loading.load_access_log,
    loading.load_marketing_events,
    loading.quarantine_bad_lines,
    loading.strict_file_load,
    general.window_counts,
    general.event_pattern,
    traffic.hot_items,
    traffic.hot_items_report,
    traffic.page_views,
    traffic.unique_visitors,
    traffic.approx_unique_visitors,
    traffic.bitmap_visitors,
    traffic.running_visitors,
    traffic.user_sessions,
    traffic.category_reach,
    traffic.returning_visitors,
    weblog.hot_urls,
    marketing.marketing_by_channel,
    marketing.marketing_total,
    marketing.app_install_state,
    marketing.capped_ad_clicks,
    marketing.click_blacklist,
    marketing.ad_clicks_by_province,
    logins.login_failure_alerts,
    logins.login_failure_pattern,
    logins.login_failure_bursts,
    logins.login_success_after_failures,
    logins.new_address_logins,
    logins.password_spray_addresses,
    orders.order_timeouts,
    orders.order_payment_status,
    orders.order_status_changes,
    orders.order_deadline_verdicts,
    payments.payment_receipt_match,
    payments.payment_reconciliation,
    payments.reconcile_one_to_one,
    payments.reconcile_by_transaction,
    payments.settlement_ledger,
    corrections.build_order_statuses,
    corrections.merge_order_statuses,
    corrections.build_hourly_traffic,
    corrections.backfill_hourly_traffic,
    corrections.build_pending_payments,
    corrections.clear_pending_payments,
    operations.route_alerts,
    operations.hourly_operations_summary,
    learning.item_recommendations,
    learning.purchase_propensity,
    learning.abusive_account_scores,
    learning.page_view_forecast,
    learning.user_segments,
    learning.client_anomaly_scores,
)
"""The jobs exposed by the CLI."""
