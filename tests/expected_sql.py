"""Reference SQL for each job whose result can be compared exactly."""

from millrace.plans import (
    change_logs,
    change_logs_sql,
    check_reports,
    check_reports_sql,
    commerce,
    commerce_sql,
    contracts,
    contracts_sql,
    drift,
    drift_sql,
    features,
    features_sql,
    log_audits,
    log_audits_sql,
    model_quality,
    model_quality_sql,
    monitors,
    monitors_sql,
    payments,
    payments_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    sheets,
    sheets_sql,
    streams,
    streams_sql,
)

EXPECTED_SQL = {
    payments.latest_payments_per_user: payments_sql.LATEST_PAYMENTS_PER_USER,
    payments.user_latest_payments: payments_sql.USER_LATEST_PAYMENTS,
    payments.payment_model_tests: payments_sql.PAYMENT_MODEL_TESTS,
    payments.topic_to_customer_report: payments_sql.CUSTOMER_REPORT,
    payments.distinct_customers: payments_sql.DISTINCT_CUSTOMERS,
    payments.payment_series: payments_sql.PAYMENT_SERIES,
    payments.current_user_latest_payments: payments_sql.CURRENT_USER_LATEST_PAYMENTS,
    payments.payments_with_user_as_of: payments_sql.PAYMENTS_WITH_USER_AS_OF,
    payments.orphan_payments: payments_sql.ORPHAN_PAYMENTS,
    change_logs.flat_user_changes: change_logs_sql.FLAT_USER_CHANGES,
    change_logs.flat_payment_changes: change_logs_sql.FLAT_PAYMENT_CHANGES,
    change_logs.payment_after_images: change_logs_sql.PAYMENT_AFTER_IMAGES,
    change_logs.user_record_count: change_logs_sql.USER_RECORD_COUNT,
    change_logs.current_users: change_logs_sql.CURRENT_USERS,
    change_logs.user_history: change_logs_sql.USER_HISTORY,
    change_logs.duplicate_users: change_logs_sql.DUPLICATE_USERS,
    change_logs.landing_compaction: change_logs_sql.LANDING_COMPACTION,
    log_audits.offset_audit: log_audits_sql.OFFSET_AUDIT,
    log_audits.chain_audit: log_audits_sql.CHAIN_AUDIT,
    log_audits.topic_schema_drift: log_audits_sql.TOPIC_SCHEMA_DRIFT,
    log_audits.sla_check: log_audits_sql.SLA_CHECK,
    log_audits.sla_gated_publish: log_audits_sql.SLA_GATED_PUBLISH,
    log_audits.volume_anomalies: log_audits_sql.VOLUME_ANOMALIES,
    streams.change_events: streams_sql.PAYMENT_EVENTS,
    streams.stream_landing: streams_sql.LANDED_RECORDS,
    streams.contract_split: streams_sql.MESSAGE_ROUTES,
    streams.merged_payments: streams_sql.MERGED_PAYMENTS,
    streams.stream_replay_removal: streams_sql.DEDUPLICATED_CHANGES,
    streams.stream_latest_payments: streams_sql.LATEST_DISTINCT_PAYMENTS,
    streams.stream_user_totals: streams_sql.USER_TOTALS,
    streams.orders_mart_incremental: commerce_sql.ORDERS_MART,
    streams.prediction_collect: streams_sql.COLLECTED_PREDICTIONS,
    streams.stream_quality_metrics: streams_sql.HOURLY_QUALITY,
    commerce.stg_customers: commerce_sql.STG_CUSTOMERS,
    commerce.stg_orders: commerce_sql.STG_ORDERS,
    commerce.stg_payments: commerce_sql.STG_PAYMENTS,
    commerce.customer_orders: commerce_sql.CUSTOMER_ORDERS,
    commerce.customer_payments: commerce_sql.CUSTOMER_PAYMENTS,
    commerce.order_payment_pivot: commerce_sql.ORDER_PAYMENT_PIVOT,
    commerce.customers_mart: commerce_sql.CUSTOMERS_MART,
    commerce.orders_mart: commerce_sql.ORDERS_MART,
    commerce.commerce_build: commerce_sql.COMMERCE_TESTS,
    commerce.commerce_gated_build: commerce_sql.GATED_BUILD,
    commerce.mart_reconciliation: commerce_sql.MART_RECONCILIATION,
    commerce.materialize: commerce_sql.PAYMENTS_BY_KIND,
    sheets.type_profile: sheets_sql.TYPE_PROFILE,
    sheets.infer_column_types: sheets_sql.COLUMN_TYPES,
    sheets.null_token_audit: sheets_sql.NULL_TOKENS,
    sheets.normalize_dates: sheets_sql.NORMALIZED_DATES,
    sheets.format_audit: sheets_sql.FORMAT_COUNTS,
    sheets.surrogate_key: sheets_sql.NUMBERED_LINES,
    sheets.typed_load: sheets_sql.TYPED_LINES,
    profiles.preview: profiles_sql.PREVIEW,
    profiles.complete_rows: profiles_sql.COMPLETE_ROWS,
    profiles.exclude_value: profiles_sql.WITHOUT_PHONE,
    profiles.describe_table: profiles_sql.PAYMENT_SUMMARY,
    profiles.clean_and_describe: profiles_sql.CLEANED_SUMMARY,
    profiles.missing_counts: profiles_sql.MISSING_COUNTS,
    profiles.duplicate_rows: profiles_sql.DUPLICATE_ROWS,
    profiles.catalog_profile: profiles_sql.CATALOG_PROFILE,
    profiles.incremental_column_metrics: profiles_sql.METRICS_TO_DATE,
    profiles.candidate_keys: profiles_sql.CANDIDATE_KEYS,
    profiles.foreign_key_discovery: profiles_sql.FOREIGN_KEYS,
    quality.null_fields: quality_sql.NULL_FIELDS,
    quality.repeated_ids: quality_sql.DUPLICATE_IDS,
    quality.unlisted_values: quality_sql.INVALID_VALUES,
    quality.missing_parents: quality_sql.ORPHAN_ROWS,
    quality.empty_tables: quality_sql.EMPTY_TABLES,
    quality.check_suite: quality_sql.PAYMENT_SUITE,
    quality.check_completeness: quality_sql.COLUMN_COMPLETENESS,
    quality.check_range: quality_sql.COLUMN_RANGES,
    quality.check_regex: quality_sql.COLUMN_PATTERNS,
    quality.check_cardinality: quality_sql.CARDINALITIES,
    quality.check_entropy: quality_sql.ENTROPIES,
    quality.check_mutual_information: quality_sql.MUTUAL_INFORMATION,
    quality.check_correlation: quality_sql.CORRELATIONS,
    quality.check_all_tables: quality_sql.STANDARD_SUITE,
    quality.expectation_sweep: quality_sql.EXPECTATIONS,
    quality.completeness_sweep: quality_sql.TABLE_COMPLETENESS,
    check_reports.check_results_sink: check_reports_sql.RESULTS_PER_RUN,
    check_reports.check_history: check_reports_sql.CHECK_HISTORY,
    check_reports.recent_failures: check_reports_sql.RECENT_FAILURES,
    check_reports.metric_anomalies: check_reports_sql.METRIC_ANOMALIES,
    check_reports.check_incidents: check_reports_sql.CHECK_INCIDENTS,
    drift.column_drift: drift_sql.COLUMN_DRIFT,
    drift.dataset_drift: drift_sql.DATASET_DRIFT,
    drift.prediction_drift: drift_sql.PREDICTION_DRIFT,
    drift.drift_history: drift_sql.DRIFT_HISTORY,
    drift.numeric_drift_distance: drift_sql.NUMERIC_DRIFT_DISTANCE,
    model_quality.model_performance: model_quality_sql.MODEL_PERFORMANCE,
    model_quality.model_version_quality: model_quality_sql.MODEL_VERSION_QUALITY,
    model_quality.label_coverage: model_quality_sql.LABEL_COVERAGE,
    change_logs.deleted_user_erasure: change_logs_sql.ERASED_LOGS,
    streams.schema_mirror: streams_sql.MIRRORED_CELLS,
    features.live_payment_features: features_sql.RECENT_ACTIVITY,
    features.return_training_set: features_sql.RETURN_TRAINING_SET,
    contracts.dead_letter_replay: contracts_sql.REPLAYED_MESSAGES,
    contracts.contract_to_warehouse: contracts_sql.WAREHOUSE_DAYS,
    monitors.silence_alerts: monitors_sql.FRESHNESS_BREACHES,
    model_quality.report_revisions: model_quality_sql.REPORT_REVISIONS,
    commerce.orders_mart_bucketed: commerce_sql.ORDERS_MART,
}

# Free-text and JSON columns are excluded from the comparison; other tests cover them.
UNCOMPARED_COLUMNS = {
    quality.check_all_tables: ["message"],
    quality.completeness_sweep: ["result"],
    check_reports.check_results_sink: ["result"],
    check_reports.recent_failures: ["alert"],
}
