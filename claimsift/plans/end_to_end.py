"""End-to-end pipeline whose stages exchange data through saved outputs."""

import json
import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimsift.errors import InvalidInputError
from claimsift.functions.frames import with_columns
from claimsift.models.model import AnomalyModel, with_rule_inputs
from claimsift.models.settings import DEFAULT_SETTINGS, TrainingSettings
from claimsift.operators import briefs, drift
from claimsift.operators.drift_baseline import Baseline
from claimsift.operators.run_summaries import run_id_expr
from claimsift.operators.tiers import Thresholds, tier_count_exprs
from claimsift.parallel import run_concurrently
from claimsift.plans import (
    decisions,
    encoding,
    evaluation,
    ingestion,
    reports,
    scoring,
    training,
)
from claimsift.plans.drift import check_and_log_drift, load_baseline, save_baseline
from claimsift.sources.filesystem import Location
from claimsift.sources.outputs import Outputs
from claimsift.sources.reports import SavedReports
from claimsift.sources.tables import DAILY_TABLE, empty_table, read_batches, read_table

log = logging.getLogger(__name__)

STAGES = (
    "ingest",
    "encode",
    "train",
    "evaluate",
    "register",
    "score_and_report",
    "decide",
)

_RUN_NAME_FORMAT = "%Y%m%dT%H%M%S.%f"
_ARGUMENTS_FILE = "arguments.json"


def train_score_decide(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run ingestion, training, evaluation and registration, then build scores, reports and decisions per daily batch.

    Returns each batch's metrics, drift status and risk level. No LLM is called, so every batch gets the fallback
    decision. If the latest run in ``output_dir`` was interrupted, it resumes after its last completed stage, which
    requires the same ``data_dir`` and ``settings``. The model is saved as a package with its own drift baseline.
    """
    run = FullRun.start_or_resume(data_dir, Outputs(spark, output_dir), settings)
    completed_stages = run.progress.names()
    for stage in STAGES:
        if stage not in completed_stages:
            log.info("Running stage %s", stage)
            getattr(run, stage)()
            run.progress.write_note(stage)
    return run.result()


@dataclass(frozen=True)
class FullRun:
    """The stages of one pipeline run. Each is idempotent and reads only inputs and saved outputs."""

    data_dir: str
    outputs: Outputs
    settings: TrainingSettings
    started_at: datetime

    @classmethod
    def start_or_resume(
        cls, data_dir: str, outputs: Outputs, settings: TrainingSettings
    ) -> "FullRun":
        runs_dir = outputs.location / "_runs"
        incomplete_runs = [
            name
            for name in runs_dir.names()[-1:]
            if STAGES[-1] not in (runs_dir / name).names()
        ]
        started_at = (
            datetime.strptime(incomplete_runs[0], _RUN_NAME_FORMAT)
            if incomplete_runs
            else datetime.now(UTC)
        )
        run = cls(data_dir, outputs, settings, started_at.replace(tzinfo=None))
        arguments = json.dumps(
            {"data_dir": str(data_dir).rstrip("/"), **asdict(settings)}
        )
        if _ARGUMENTS_FILE not in run.progress.names():
            run.progress.write_note(_ARGUMENTS_FILE, arguments)
        elif json.loads(
            saved_arguments := run.progress.read_note(_ARGUMENTS_FILE)
        ) != json.loads(arguments):
            raise InvalidInputError(
                f"Finish the stopped run in {outputs.location} first, which has {saved_arguments}"
            )
        return run

    @property
    def spark(self) -> SparkSession:
        return self.outputs.spark

    @property
    def progress(self) -> Location:
        """The directory holding a marker file for each completed stage."""
        return (
            self.outputs.location / "_runs" / self.started_at.strftime(_RUN_NAME_FORMAT)
        )

    def ingest(self) -> None:
        extract = read_table(self.spark, self.data_dir, "billing_extract")
        run_concurrently(
            self.spark,
            lambda: ingestion.clean_extract(extract, self.outputs),
            lambda: save_baseline(extract, self.outputs),
            lambda: evaluation.ensure_registry(self.data_dir, self.outputs),
        )

    def encode(self) -> None:
        feature_names = with_rule_inputs(self.settings.features)
        encoding.encode_for_training(
            self._saved("clean_extract"), self.outputs, feature_names
        )

    def train(self) -> None:
        features = encoding.TrainingFeatures(
            self._saved("training_features"), self._saved("training_frequencies")
        )
        training.train_model(
            features,
            self.settings,
            self.outputs,
            Baseline.fit(self._saved("clean_extract")),
        )

    def evaluate(self) -> None:
        model = self._model()
        flag_thresholds = (
            model.clusters[0].flag_threshold,
            model.global_entry.flag_threshold,
        )
        thresholds = Thresholds(*flag_thresholds, self.settings.percentile)
        evaluation.save_evaluation(
            thresholds.tier(self._saved("predictions")), thresholds, self.outputs
        )

    def register(self) -> None:
        metrics = self._saved("evaluation_report").first().report_json
        evaluation.register(
            self.outputs,
            self.started_at,
            metrics,
            "full run",
            self._model().folder.path,
        )

    def score_and_report(self) -> None:
        records = read_batches(self.spark, self.data_dir)
        model = self._model()
        tiered_df, unscorable_df, drift_scores = run_concurrently(
            self.spark,
            lambda: reports.score_for_reports(records, model),
            lambda: encoding.quarantine(
                model.unscorable(records), records, self.outputs
            ),
            lambda: check_and_log_drift(
                records, load_baseline(self.outputs), self.outputs
            ),
        )
        batch_metrics, _ = run_concurrently(
            self.spark,
            lambda: reports.write_daily_reports(
                tiered_df, unscorable_df, DAILY_TABLE, self.outputs
            ),
            lambda: scoring.save_scored_rows(tiered_df, drift_scores, self.outputs),
        )
        drift_summary = drift.summarize_batch_drift(drift_scores).select(
            "batch_date", "overall_drift"
        )
        self.outputs.table("batch_figures").overwrite(
            batch_metrics.join(drift_summary, "batch_date")
        )

    def decide(self) -> None:
        batch_run_ids = self._saved("batch_figures").selectExpr(
            f"{run_id_expr('batch_date')} AS run_id"
        )
        batch_reports = SavedReports.in_pieces(
            self._saved("report_files").join(batch_run_ids, "run_id", "left_semi")
        )
        empty_replies = empty_table(self.spark, "decision_replies")
        tier_sizes = briefs.training_tier_sizes(self._saved("model_registry"))
        decisions.decide_reports(batch_reports, empty_replies, tier_sizes, self.outputs)

    def result(self) -> DataFrame:
        batch_metrics = with_columns(
            self._saved("batch_figures"), run_id=run_id_expr("batch_date")
        )
        return batch_metrics.join(self._saved("decisions"), "run_id", "left").select(
            "batch_date",
            "total_records",
            "unscored_rows",
            *(f"rule_{rule_no}_hits" for rule_no in (2, 3, 4)),
            *tier_count_exprs(),
            *(f"track_{track}_fired" for track in "abc"),
            "overall_drift",
            "risk_level",
        )

    def _saved(self, table_name: str) -> DataFrame:
        return self.outputs.table(table_name).read()

    def _model(self) -> AnomalyModel:
        return AnomalyModel.open(self.spark, self.outputs.location / "models")
