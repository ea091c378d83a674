"""Tests that injected drift raises alerts, stable data does not, and trained models generalize to held-out rows."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from millrace.features.store import FeatureStore
from millrace.features.views import customer_features
from millrace.monitoring import drift
from millrace.monitoring.delivery import ServiceLevel
from millrace.monitoring.joint_drift import predict_period_probabilities
from millrace.plans import (
    check_reports,
    drift as drift_jobs,
    features,
    log_audits,
    model_quality,
    streams_sql,
)
from millrace.plans.commerce_sql import CUSTOMERS_MART
from millrace.plans.model_quality_sql import LATEST_LABELS
from millrace.sources.storage import read_table, write_table
from millrace.sources.tables import NUMERIC_FEATURES
from tests.support import assert_same_rows, connect_duckdb, collect_rows

AS_OF = datetime(2024, 1, 31)


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    ranks = scores.rank()
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(scores) - n_positive)
    )


def read_json_lines(directory) -> list[dict]:
    return [
        json.loads(line)
        for path in directory.glob("*.json")
        if path.name[0] != "_"
        for line in path.open()
    ]


def test_drift_scores_are_high_for_shifted_and_zero_for_identical_distributions(frame):
    current_values = {"same": [0, 10], "shifted": [20, 30]}
    rows = [
        (model, datetime(2024, 1, 23), value)
        for model in current_values
        for value in (0, 10)
    ]
    rows += [
        (model, datetime(2024, 1, 30), value)
        for model in current_values
        for value in current_values[model]
    ]
    rows += [("same", AS_OF, 99), ("same", datetime(2024, 1, 22, 23), 99)]
    schema = "prediction_id int, model_name string, ts timestamp_ntz, x int"
    predictions = frame(
        [(prediction_id, *row) for prediction_id, row in enumerate(rows)], schema
    )
    periods = drift.Periods(
        datetime(2024, 1, 31, 2, tzinfo=timezone(timedelta(hours=2)))
    )
    expected_psi = 0.9999 * math.log(10_000) + 2 * 0.4999 * math.log(5_000)
    scores = drift.compute_psi_by_column(predictions, periods, ["x"]).collect()
    assert_same_rows(
        scores, [("same", "x", 2, 2, 0.0), ("shifted", "x", 2, 2, expected_psi)]
    )
    distances = drift.compute_distribution_distances(predictions, periods, ["x"])
    assert collect_rows(distances, "model_name", "ks", "wasserstein") == [
        ("same", 0, 0),
        ("shifted", 1, 20),
    ]


def test_rerun_overwrites_only_report_and_alerts_for_same_as_of(
    spark, data_dir, tmp_path
):
    alerts_dir = tmp_path / "alerts" / "dataset_drift" / "as_of=20240131T000000"
    drift_jobs.dataset_drift(
        spark, data_dir, str(tmp_path), as_of=datetime(2024, 1, 20)
    )
    drift_jobs.dataset_drift(spark, data_dir, str(tmp_path), share_threshold=0)
    assert len(read_json_lines(alerts_dir)) == 2
    drift_jobs.dataset_drift(spark, data_dir, str(tmp_path), share_threshold=2)
    assert read_json_lines(alerts_dir) == []
    assert spark.read.parquet(f"{tmp_path}/dataset_drift").count() == 4


def test_each_performance_drop_writes_alert_record(spark, data_dir, tmp_path):
    daily_df = model_quality.model_performance(spark, data_dir, str(tmp_path))
    alerts = read_json_lines(tmp_path / "alerts" / "model_performance")
    alert_keys = sorted(
        (alert["model_name"], date.fromisoformat(alert["day"])) for alert in alerts
    )
    assert alert_keys and alert_keys == collect_rows(
        daily_df.where("alert"), "model_name", "day"
    )


def test_failure_alert_payload_matches_report_row(spark, odd_dir, tmp_path):
    for _ in range(2):
        failures = check_reports.recent_failures(
            spark, odd_dir, str(tmp_path)
        ).collect()
    assert (
        len(failures)
        == len(
            read_json_lines(
                tmp_path / "alerts" / "failed_checks" / "as_of=20240131T000000"
            )
        )
        > 0
    )
    for row in map(lambda failure: failure.asDict(), failures):
        alert = json.loads(row.pop("alert"))
        assert (
            alert
            | {
                name: datetime.fromisoformat(alert[name])
                for name in ("first_bad", "last_bad")
            }
            == row
        )


def test_service_levels_are_set_per_table(spark, tiny_dir):
    levels = {
        "user_changes": ServiceLevel(10**12, 0),
        "payment_changes": ServiceLevel(min_records_24h=10**9),
    }
    status_df = (
        log_audits.sla_check(spark, tiny_dir, levels=levels)
        .select("table_name", "status")
        .distinct()
    )
    assert collect_rows(status_df) == [
        ("payment_changes", "fail"),
        ("user_changes", "pass"),
    ]


def test_drift_classifier_matches_best_single_feature_auc(spark, large_dir, tmp_path):
    both_periods_query = "SELECT DISTINCT * FROM predictions WHERE ts >= '2024-01-23' AND ts < '2024-01-31'"
    logged_pdf = connect_duckdb(large_dir).sql(both_periods_query).df()
    scored_pdf = drift_jobs.drift_classifier(spark, large_dir, str(tmp_path)).toPandas()
    assert (
        sorted(scored_pdf.prediction_id) == sorted(logged_pdf.prediction_id)
        and scored_pdf.probability.between(0, 1).all()
    )
    reported_aucs = dict(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/classifier_drift"), "model_name", "auc"
        )
    )
    for model, model_pdf in scored_pdf.merge(logged_pdf).groupby("model_name"):
        finite_by_feature = {
            name: model_pdf[np.isfinite(model_pdf[name].astype(float))]
            for name in NUMERIC_FEATURES
        }
        feature_aucs = [
            area_under_curve(pdf[name], pdf.is_current)
            for name, pdf in finite_by_feature.items()
        ]
        classifier_auc = area_under_curve(model_pdf.probability, model_pdf.is_current)
        assert classifier_auc == pytest.approx(reported_aucs[model])
        assert classifier_auc >= max(max(auc, 1 - auc) for auc in feature_aucs) - 0.05


def test_drift_classifier_detects_correlation_change_without_false_positives(frame):
    rng, rows = np.random.default_rng(0), []
    for prediction_id in range(4000):
        model = ("steady", "coupled")[prediction_id % 2]
        is_current = prediction_id < 800
        x, y = rng.normal(size=2).tolist()
        y = x if model == "coupled" and is_current else y
        rows.append((prediction_id, model, is_current, x, y, str(rng.integers(9))))
    rows += [
        (-1, "only current", True, None, math.nan, None),
        (-2, "steady", True, None, math.inf, "unseen"),
    ]
    df = frame(
        rows,
        "prediction_id int, model_name string, is_current boolean, x double, y double, kind string",
    )
    model_scores = dict(
        list(
            predict_period_probabilities(df, ["x", "y"], ["kind"], folds=3)
            .toPandas()
            .groupby("model_name")
        )
    )
    assert all(
        model_pdf.probability.between(0, 1).all() for model_pdf in model_scores.values()
    )
    assert area_under_curve(
        model_scores["steady"].probability, model_scores["steady"].is_current
    ) == pytest.approx(0.5, abs=0.05)
    assert (
        area_under_curve(
            model_scores["coupled"].probability, model_scores["coupled"].is_current
        )
        > 0.7
    )
    assert list(model_scores["only current"].probability) == [0.5]


def test_drift_classifier_is_robust_to_outliers_ties_and_small_samples(frame):
    rng, rows = np.random.default_rng(0), []
    cases = {
        "outliers": (
            (3000, 1000),
            lambda shift: rng.normal(100 + 4 * shift, 3) * (rng.random() > 0.03),
        ),
        "ties": ((2000, 500), lambda shift: rng.random() < 0.1 + 0.2 * shift),
        **{
            f"weak {i}": ((300, 300), lambda shift: rng.normal(0.3 * shift))
            for i in range(10)
        },
        **{f"steady {i}": ((300, 300), lambda shift: rng.normal()) for i in range(10)},
    }
    for model, (sample_sizes, sample_value) in cases.items():
        for shift in np.repeat([0, 1], sample_sizes).tolist():
            rows.append(
                (
                    len(rows),
                    model,
                    bool(shift),
                    float(sample_value(shift)),
                    rng.normal(),
                    str(rng.integers(4)),
                )
            )
    df = frame(
        rows,
        "prediction_id int, model_name string, is_current boolean, x double, y double, kind string",
    )
    scored_pdf = (
        predict_period_probabilities(df, ["x", "y"], ["kind"], folds=5)
        .toPandas()
        .merge(df.toPandas())
    )
    for model, model_pdf in scored_pdf.groupby("model_name"):
        classifier_auc, *feature_aucs = (
            area_under_curve(model_pdf[name], model_pdf.is_current)
            for name in ("probability", "x", "y")
        )
        if model.startswith("steady"):
            assert abs(classifier_auc - 0.5) <= 0.1, model
        else:
            assert (
                classifier_auc >= max(max(auc, 1 - auc) for auc in feature_aucs) - 0.05
            ), model


def test_retrained_model_matches_logged_model_auc_on_holdout(
    spark, large_dir, tmp_path
):
    holdout_query = f"""SELECT DISTINCT prediction_id, label, score
                FROM predictions LEFT JOIN {LATEST_LABELS} USING (prediction_id)
                WHERE model_name = 'fraud_detection_model' AND ts >= '2024-01-24'"""
    connection = connect_duckdb(large_dir)
    scores = features.model_retrain(spark, large_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(scores, "prediction_id", "label"),
        (row[:2] for row in connection.sql(holdout_query).fetchall()),
    )
    pdf = (
        connection.sql(holdout_query)
        .df()
        .merge(scores.drop("label").toPandas())
        .dropna(subset="label")
    )
    run_metadata = json.loads(
        next(tmp_path.glob("run-*/training_run.json")).read_text()
    )
    assert run_metadata["held_out"]["auc"] == pytest.approx(
        area_under_curve(pdf.probability, pdf.label == 1)
    )
    pdf = pdf[np.isfinite(pdf.score)]
    assert (
        area_under_curve(pdf.probability, pdf.label == 1)
        >= area_under_curve(pdf.score, pdf.label == 1) - 0.05
    )


def test_holdout_rows_and_logged_outputs_do_not_leak_into_training(
    spark, odd_dir, tmp_path
):
    logged_df = read_table(spark, odd_dir, "predictions")
    altered_df = logged_df.where("ts < '2024-01-27'").withColumns(
        {"score": logged_df.amount, "prediction": logged_df.txn_count}
    )
    write_table(altered_df, str(tmp_path), "predictions")
    write_table(
        read_table(spark, odd_dir, "ground_truth"), str(tmp_path), "ground_truth"
    )
    baseline_scores, altered_scores = (
        dict(
            collect_rows(
                features.model_retrain(spark, input_dir), "prediction_id", "probability"
            )
        )
        for input_dir in (odd_dir, str(tmp_path))
    )
    assert all(0 <= probability <= 1 for probability in baseline_scores.values())
    assert altered_scores and altered_scores == pytest.approx(
        {key: baseline_scores[key] for key in altered_scores}
    )


def test_training_set_uses_only_features_from_prior_days(spark, frame, tmp_path):
    orders = [
        (1, date(2024, 1, 1), "placed", Decimal(5)),
        (1, date(2024, 1, 3), "returned", None),
        (1, None, "", None),
    ]
    schema = "customer_id bigint, order_date date, status string, amount decimal(18,2)"
    history_df = customer_features(frame(orders, schema))
    store = FeatureStore(spark, str(tmp_path))
    store.push("customers", history_df)
    assert collect_rows(store.serving("customers")) == [(1, None, 3, 1, 5)]
    events_df = frame(
        [(1, datetime(2024, 1, day, 12)) for day in (1, 2, 3, 4)],
        "customer_id bigint, ts timestamp_ntz",
    )
    assert [
        row[1]
        for row in collect_rows(
            store.training_set("customers", events_df, "ts"), "ts", "orders"
        )
    ] == [None, 1, 1, 2]


def test_served_features_reconcile_with_source_tables(spark, data_dir):
    connection = connect_duckdb(data_dir)
    served_df = features.feature_store_load(spark, data_dir)
    spend_query = f"""SELECT DISTINCT customer_id::VARCHAR, coalesce(customer_lifetime_value, 0)::DOUBLE
                FROM ({CUSTOMERS_MART}) WHERE number_of_orders IS NOT NULL"""
    assert_same_rows(
        collect_rows(served_df.where("feature = 'spent'"), "entity_id", "value"),
        connection.sql(spend_query).fetchall(),
    )
    payment_count_query = f"""SELECT count(DISTINCT (after_id, lsn)) FROM ({streams_sql.LANDED_RECORDS})
                  JOIN ({streams_sql.MESSAGE_ROUTES}) USING (topic, record_partition, record_offset)
                  WHERE topic = 'cdc.public.payment' AND route = 'validated' AND op IN ('c', 'r')"""
    assert (
        collect_rows(served_df.where("feature = 'payments'").groupBy().sum("value"))
        == connection.sql(payment_count_query).fetchall()
    )
