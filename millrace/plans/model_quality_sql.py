"""DuckDB SQL for the expected results of the jobs in ``model_quality``."""

LATEST_LABELS = """(
    SELECT * FROM ground_truth WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY labeled_at DESC, label DESC) = 1
)"""
_LABELED_PREDICTIONS = (
    f"(SELECT DISTINCT * FROM predictions JOIN {LATEST_LABELS} USING (prediction_id))"
)

MODEL_PERFORMANCE = f"""
WITH days AS (
    SELECT model_name, ts::DATE AS day,
           count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label != 1) AS fp,
           count(*) FILTER (prediction != 1 AND label = 1) AS fn, count(*) - tp - fp - fn AS tn,
           (tp + tn) / count(*) AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM {_LABELED_PREDICTIONS} WHERE prediction IS NOT NULL GROUP BY model_name, day
)
SELECT *, round(lag(accuracy) OVER w - accuracy, 9) AS accuracy_drop, round(lag(f1) OVER w - f1, 9) AS f1_drop,
       coalesce(accuracy_drop >= 0.05 OR f1_drop >= 0.05, false) AS alert
FROM days WINDOW w AS (PARTITION BY model_name ORDER BY day)
"""

# AUC is computed from the rank sum of the positive class, as in the Mann-Whitney U test.
MODEL_VERSION_QUALITY = f"""
SELECT model_name, model_version, count(*) FILTER (label = 1) AS positives, count(*) - positives AS negatives,
       (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
       avg(score) AS mean_score, avg((score - (label = 1)::INT) ^ 2) AS brier
FROM (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank FROM {_LABELED_PREDICTIONS} WHERE isfinite(score)
    WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score)
)
GROUP BY model_name, model_version
"""

LABEL_COVERAGE = """
SELECT model_name, ts::DATE AS day, count(*) AS predictions, count(first_at) AS labeled,
       count(*) FILTER (labels > 1) AS conflicting,
       median((epoch_us(first_at) - epoch_us(ts)) / 1e6) AS median_delay_s
FROM (SELECT DISTINCT * FROM predictions)
LEFT JOIN (
    SELECT prediction_id, min(labeled_at) AS first_at, count(DISTINCT label) AS labels
    FROM ground_truth WHERE label IS NOT NULL GROUP BY prediction_id
) USING (prediction_id)
GROUP BY model_name, day
"""

# Each nightly report is fully recomputed from the data available as of its run date.
REPORT_REVISIONS = """
WITH nights AS (SELECT ts::DATE AS run_day FROM predictions UNION SELECT labeled_at::DATE FROM ground_truth),
known_labels AS (
    FROM nights JOIN ground_truth ON labeled_at::DATE <= run_day WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_day, prediction_id ORDER BY labeled_at DESC, label DESC) = 1
), counted AS (
    SELECT run_day, model_name, ts::DATE AS day,
           count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label != 1) AS fp,
           count(*) FILTER (prediction != 1 AND label = 1) AS fn, count(*) - tp - fp - fn AS tn,
           (tp + tn) / count(*) AS accuracy, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT DISTINCT * FROM predictions) JOIN known_labels USING (prediction_id)
    WHERE prediction IS NOT NULL AND ts::DATE <= run_day GROUP BY run_day, model_name, day
), reports AS (
    SELECT *, coalesce(round(lag(accuracy) OVER w - accuracy, 9) >= 0.05 OR round(lag(f1) OVER w - f1, 9) >= 0.05,
                       false) AS alert
    FROM counted WINDOW w AS (PARTITION BY run_day, model_name ORDER BY day)
), changed AS (
    SELECT *, CASE WHEN alert AND lag(alert) OVER w IS NOT TRUE THEN 'raised'
                   WHEN NOT alert AND lag(alert) OVER w THEN 'withdrawn' END AS alert_change
    FROM reports WINDOW w AS (PARTITION BY model_name, day ORDER BY run_day)
    QUALIFY [tp, fp, fn, tn, alert::INT] IS DISTINCT FROM lag([tp, fp, fn, tn, alert::INT]) OVER w
)
SELECT run_day, model_name, day, (row_number() OVER (PARTITION BY model_name, day ORDER BY run_day))::INT AS revision,
       tp, fp, fn, tn, accuracy, f1, alert, alert_change
FROM changed
"""
