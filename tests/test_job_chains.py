"""Integration tests in which each job reads the output directory of its upstream job."""

from __future__ import annotations

from datetime import UTC, date, datetime
from millrace.models.payments import compute_customer_totals
from millrace.plans import (
    change_logs,
    check_reports,
    drift,
    drift_sql,
    model_quality,
    model_quality_sql,
    monitors,
    payments,
    quality,
    streams,
)
from millrace.plans.payments_sql import CUSTOMER_REPORT
from millrace.sources.storage import read_table
from millrace.streaming.model_monitor import ModelMonitor
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)


def test_payment_models_build_from_landing_directory(spark, tiny_dir, tmp_path):
    streams.stream_landing(spark, tiny_dir, target_dir=str(tmp_path))
    assert_matches_sql(
        compute_customer_totals(payments.user_latest_payments(spark, str(tmp_path))),
        CUSTOMER_REPORT,
        tiny_dir,
    )


def test_reports_read_quality_check_results(spark, tiny_dir, tmp_path):
    results_df = quality.check_all_tables(
        spark, tiny_dir, str(tmp_path), ["raw_orders"]
    )
    history_df = check_reports.check_history(
        spark, str(tmp_path), as_of=datetime.now(UTC)
    )
    key_columns = "column_name", "check_name"
    assert collect_rows(history_df, *key_columns, "last_status") == collect_rows(
        results_df, *key_columns, "status"
    )
    incidents_df = check_reports.check_incidents(spark, str(tmp_path))
    assert collect_rows(incidents_df, *key_columns) == collect_rows(
        results_df.where("status = 'fail'"), *key_columns
    )


def test_monitors_read_collected_predictions(spark, tiny_dir, tmp_path):
    streams.prediction_collect(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(
        drift.column_drift(spark, str(tmp_path)), drift_sql.COLUMN_DRIFT, tiny_dir
    )
    performance_df = model_quality.model_performance(spark, str(tmp_path))
    assert_matches_sql(performance_df, model_quality_sql.MODEL_PERFORMANCE, tiny_dir)


def test_deleted_user_erasure_is_idempotent(spark, tiny_dir, tmp_path):
    first_run_df = change_logs.deleted_user_erasure(spark, tiny_dir, str(tmp_path))
    assert collect_rows(
        change_logs.deleted_user_erasure(spark, str(tmp_path))
    ) == collect_rows(first_run_df)
    assert (
        read_table(spark, str(tmp_path), "user_changes").schema
        == read_table(spark, tiny_dir, "user_changes").schema
    )


def test_model_monitor_matches_standalone_monitors(spark, data_dir, tmp_path):
    daily_df = monitors.model_monitor(spark, data_dir, str(tmp_path))
    connection = connect_duckdb(data_dir)
    drift_query = f"""SELECT model_name, columns_scored, columns_drifted, psi, features.alert, scores.alert
                  FROM ({drift_sql.DATASET_DRIFT}) features
                  JOIN ({drift_sql.PREDICTION_DRIFT}) scores USING (model_name)"""
    columns = (
        "model_name",
        "columns_scored",
        "columns_drifted",
        "score_psi",
        "data_alert",
        "prediction_alert",
    )
    assert_same_rows(
        collect_rows(daily_df.where("day = '2024-01-30'"), *columns),
        connection.sql(drift_query).fetchall(),
    )
    assert {
        row[1:] for row in collect_rows(daily_df.where("day = '2024-01-01'"), *columns)
    } == {(0, 0, None, False, False)}
    performance_query = f"""SELECT model_name, day, n, accuracy, f1, coalesce(alert, false)
                    FROM (SELECT model_name, ts::DATE AS day, count(DISTINCT prediction_id) AS n
                          FROM predictions GROUP BY ALL)
                    LEFT JOIN ({model_quality_sql.MODEL_PERFORMANCE}) USING (model_name, day)"""
    columns = "model_name", "day", "predictions", "accuracy", "f1", "performance_alert"
    assert_same_rows(
        collect_rows(daily_df, *columns), connection.sql(performance_query).fetchall()
    )
    assert ModelMonitor(spark, str(tmp_path)).alerts.read().count() == sum(
        sum(row[-3:]) for row in daily_df.collect()
    )
