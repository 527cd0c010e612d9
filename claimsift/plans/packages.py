"""Jobs for model packages, which bundle a model with the drift baseline of its training data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.frames import aliased_columns
from claimsift.models.model import BASELINE_TABLE, MODEL_TABLES, AnomalyModel
from claimsift.operators import drift, validation
from claimsift.operators.drift_baseline import Baseline
from claimsift.operators.tiers import tier_count_exprs
from claimsift.parallel import run_concurrently
from claimsift.plans.ingestion import select_valid_rows
from claimsift.plans.scoring import score_and_save
from claimsift.schema import CATEGORY_COLUMNS, MEASURE_COLUMNS
from claimsift.scratch import materialize
from claimsift.sources.outputs import Outputs
from claimsift.sources.tables import read_batches, read_table


def save_model_package(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Save the model and a baseline of the extract's valid rows as a new model_packages version, and return its path.

    A package is a snapshot, so later changes to the model or the extract don't affect it.
    """
    model = AnomalyModel.open(spark, model_dir or data_dir)
    store = Outputs(spark, output_dir).versions("model_packages")
    version = store.next_version()
    folder = store.folder(version)

    def save_baseline() -> None:
        valid_df = select_valid_rows(
            validation.check_rows(read_table(spark, data_dir, "billing_extract"))
        )
        monitored_df = materialize(valid_df.select(*MEASURE_COLUMNS, *CATEGORY_COLUMNS))
        materialize(Baseline.fit(monitored_df).to_table(), folder / BASELINE_TABLE)

    def copy_model() -> None:
        for table in MODEL_TABLES:
            materialize(model.read(table), folder / table)

    run_concurrently(spark, save_baseline, copy_model)
    store.commit(version)
    return spark.sql("SELECT :path AS package_dir", {"path": folder.path})


def score_from_model_package(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    package_dir: str | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Score the daily batches using only a model package, and return each batch's drift status and tier counts.

    ``package_dir`` is a package, or the output directory of ``save_model_package`` or ``train_score_decide``. If
    omitted, the deployed model is packaged first. An incomplete package raises an error; nothing is refitted.
    Saves the same tables as ``score_daily_batches``.
    """
    package_dir = (
        package_dir
        or save_model_package(spark, data_dir, output_dir=output_dir)
        .first()
        .package_dir
    )
    package = AnomalyModel.open(spark, package_dir)
    baseline, _ = run_concurrently(spark, lambda: package.baseline, package.load)
    records = read_batches(spark, data_dir, batch_date)
    outputs = Outputs(spark, output_dir)
    scored_df, drift_scores = score_and_save(
        records, package, lambda: baseline, outputs
    )
    tier_counts = scored_df.groupBy("batch_date").agg(
        *aliased_columns(scored_rows="count(*)", **tier_count_exprs())
    )
    drift_summary = drift.summarize_batch_drift(drift_scores)
    joined_df = drift_summary.join(tier_counts, "batch_date", "left").fillna(
        0, tier_counts.columns[1:]
    )
    return joined_df.selectExpr(
        *drift_summary.columns,
        "batch_rows - scored_rows AS unscored_rows",
        *tier_count_exprs(),
    )
