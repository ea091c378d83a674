"""Revision history of the nightly performance report, updated incrementally as late and corrected labels arrive."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.times import timestamp_literal
from millrace.monitoring.performance import (
    CONFUSION_CELLS,
    DROP_THRESHOLD,
    confusion_count_deltas,
    select_label_reports,
    with_performance_metrics,
)
from millrace.operators.frames import union_by_name
from millrace.operators.ranking import newest_per_group
from millrace.sources.batches import batch_name, is_published, publish, read_batches
from millrace.sources.commit_log import CommitLog, CommitConflictError
from millrace.sources.merge_table import MergeTable
from millrace.sources.storage import scratch, table_path

REVISIONS_SCHEMA = (
    "run_day date, model_name string, day date, revision int, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, f1 double, alert boolean, alert_change string"
)

_MODEL_DAY_KEY = ["model_name", "day"]
_STATE_SCHEMA = (
    "prediction_id bigint, answer struct<model_name string, day date, prediction int>, "
    "report struct<labeled_at timestamp_ntz, label int>"
)


class ReportHistory:
    """Maintains the ``revisions`` table in ``folder``, and a JSON record in ``alerts`` per alert raised or withdrawn.

    A run reads only the rows in its date range and looks up stored state for just those predictions, so a day must
    be reported only after its rows have landed. The number of Spark jobs does not depend on the number of days.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = DROP_THRESHOLD
    ) -> None:
        self._spark = spark
        self._threshold = threshold
        self._runs = CommitLog(spark, f"{folder}/runs")
        self._revisions = table_path(folder, "revisions")
        self._alerts = f"{folder}/alerts"
        self._known = MergeTable(
            spark,
            f"{folder}/known",
            StructType.fromDDL(_STATE_SCHEMA),
            _latest,
            key="prediction_id",
        )

    def report_through(
        self, predictions: DataFrame, ground_truth: DataFrame, end_date: date
    ) -> None:
        """Report every unprocessed day up to and including ``end_date``.

        A run commits its date range before writing any data. If it is interrupted, the next call completes it first.
        """
        run_id, run = self._runs.last()
        if run:
            self._complete(predictions, ground_truth, run_id, run)
        if end_date.isoformat() > run.get("through", ""):
            run = {"after": run.get("through"), "through": end_date.isoformat()}
            if not self._runs.claim(run_id + 1, run):
                raise CommitConflictError(
                    f"another run is reporting the nights after {run['after']}"
                )
            self._complete(predictions, ground_truth, run_id + 1, run)

    def read(self) -> DataFrame:
        """Read all published revisions. Revisions are immutable."""
        return read_batches(self._spark, self._revisions, REVISIONS_SCHEMA)

    def alerts(self) -> DataFrame:
        """Read the JSON records of the revisions that raised or withdrew an alert."""
        return read_batches(self._spark, self._alerts, REVISIONS_SCHEMA, "json")

    def _complete(
        self, predictions: DataFrame, ground_truth: DataFrame, run_id: int, run: dict
    ) -> None:
        batch = batch_name(run_id)
        if is_published(self._spark, self._revisions, batch):
            return
        new_predictions = predictions.where(
            _in_run_window("ts", run) & F.isnotnull("prediction")
        ).selectExpr(
            "prediction_id",
            "date(ts) AS run_day",
            "struct(model_name, date(ts) AS day, prediction) AS answer",
        )
        new_labels = select_label_reports(
            ground_truth.where(_in_run_window("labeled_at", run))
        )
        events = union_by_name(
            [
                new_predictions,
                new_labels.withColumn("run_day", F.expr("date(report.labeled_at)")),
            ]
        )
        with scratch(self._spark) as materialize:
            updates = materialize(_latest(events, "run_day"))
            prior_state = self._known.lookup(
                updates.select("prediction_id"), before=run_id
            )
            latest_revisions = newest_per_group(
                self.read(), _MODEL_DAY_KEY, ["revision"]
            )
            new_revisions = materialize(
                _revisions(
                    latest_revisions,
                    _compute_count_deltas(union_by_name([updates, prior_state])),
                    self._threshold,
                )
            )
            self._known.merge(updates.drop("run_day"), run_id)
            if not is_published(self._spark, self._alerts, batch):
                alert_changes = new_revisions.where("alert_change IS NOT NULL")
                publish(
                    alert_changes,
                    self._alerts,
                    batch,
                    format="json",
                    compression="none",
                )
            publish(new_revisions, self._revisions, batch)


def _in_run_window(timestamp_col: str, run: dict) -> Column:
    def midnight_after(iso_date: str) -> Column:
        return timestamp_literal(datetime.fromisoformat(iso_date)) + timedelta(days=1)

    before_end = F.col(timestamp_col) < midnight_after(run["through"])
    return (
        before_end & (F.col(timestamp_col) >= midnight_after(run["after"]))
        if run["after"]
        else before_end
    )


def _latest(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy("prediction_id", *by).agg(
        F.max("answer").alias("answer"), F.max("report").alias("report")
    )


def _compute_count_deltas(events: DataFrame) -> DataFrame:
    """Compute confusion count deltas per model, day and run day. Expects at most one event per prediction and run day."""
    prediction_window = Window.partitionBy("prediction_id").orderBy("run_day")
    states = events.withColumns(
        {
            "answer": F.max("answer").over(prediction_window),
            "label": F.max("report").over(prediction_window).label,
        }
    )
    previous_label = F.lag(F.when(F.isnotnull("answer"), F.col("label"))).over(
        prediction_window
    )
    transitions = states.select(
        "run_day", "answer.*", "label", previous_label.alias("earlier_label")
    )
    changes = transitions.where(
        "run_day IS NOT NULL AND day IS NOT NULL AND NOT label <=> earlier_label"
    )
    return changes.groupBy(*_MODEL_DAY_KEY, "run_day").agg(*confusion_count_deltas())


def _revisions(
    latest_revisions: DataFrame, deltas: DataFrame, threshold: float
) -> DataFrame:
    """Return the report rows that changed between run days. Inputs are daily counts, so the date range bounds rows per model."""
    history_window = Window.partitionBy(*_MODEL_DAY_KEY).orderBy("run_day")
    totals = union_by_name(
        [deltas, latest_revisions.select(*_MODEL_DAY_KEY, *CONFUSION_CELLS)]
    ).withColumns(
        {
            **{cell: F.sum(cell).over(history_window) for cell in CONFUSION_CELLS},
            "until": F.lead("run_day").over(history_window),
            "nights": F.collect_set("run_day").over(Window.partitionBy("model_name")),
        }
    )
    effective_days_expr = "explode(filter(nights, night -> (night < run_day OR night >= until) IS NOT TRUE)) AS run_day"
    reports = with_performance_metrics(
        totals.selectExpr(*_MODEL_DAY_KEY, *CONFUSION_CELLS, effective_days_expr),
        threshold,
        ["model_name", "run_day"],
    )
    state = F.struct(*CONFUSION_CELLS, "alert")
    with_previous = union_by_name([reports, latest_revisions]).withColumns(
        {
            "earlier": F.lag(state).over(history_window),
            "stored": F.max("revision").over(history_window),
        }
    )
    changed_df = with_previous.where(
        F.isnull("revision") & ~state.eqNullSafe(F.col("earlier"))
    )
    revision = F.coalesce("stored", F.lit(0)) + F.row_number().over(history_window)
    alert_change = F.expr(
        "CASE WHEN alert != (earlier.alert IS TRUE) THEN IF(alert, 'raised', 'withdrawn') END"
    )
    new_revisions = changed_df.withColumns(
        {"revision": revision, "alert_change": alert_change}
    )
    return new_revisions.select(*StructType.fromDDL(REVISIONS_SCHEMA).names)
