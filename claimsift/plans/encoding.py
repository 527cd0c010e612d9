"""Jobs that fit and apply the feature encoder and report unencodable rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimsift.functions.frames import with_columns
from claimsift.models.model import AnomalyModel
from claimsift.operators import features
from claimsift.operators.cleaning import fill_with_table_modes
from claimsift.parallel import run_concurrently
from claimsift.plans.ingestion import split_extract
from claimsift.schema import BILLING_COLUMNS, FREE_TEXT_COLUMNS
from claimsift.sources.outputs import Outputs
from claimsift.sources.tables import DAILY_TABLE, read_batches, read_table


class TrainingFeatures(NamedTuple):
    """Saved feature rows and the category frequencies used to encode them."""

    rows: DataFrame
    frequencies: DataFrame


def prepare_training_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    optional_features: bool = True
) -> DataFrame:
    """Encode the valid rows of the training extract as model features.

    Saves the features to training_features, the fitted category frequencies to training_frequencies, invalid rows
    to quarantined_extract and unencodable rows to unencodable_extract. ``optional_features`` controls whether
    claim status, visit type and gender are included.
    """
    feature_names = features.FEATURES if optional_features else features.CORE_FEATURES
    return build_features_from_extract(
        spark, data_dir, Outputs(spark, output_dir), feature_names
    ).rows


def fit_frequency_maps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit category frequencies on all daily batches and save them to frequency_maps for the next model."""
    frequencies = features.fit_frequencies(read_batches(spark, data_dir))
    Outputs(spark, output_dir).table("frequency_maps").overwrite(
        frequencies.select("column_name", "category", "freq")
    )
    return frequencies


def encode_batch_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None
) -> DataFrame:
    """Encode the daily batches with the deployed frequencies, quarantining unencodable rows in unscorable_rows."""
    records = read_batches(spark, data_dir)
    encodable_df, unencodable_df = features.split_encodable(records)
    encoder, _ = run_concurrently(
        spark,
        lambda: AnomalyModel.open(spark, model_dir or data_dir).encoder,
        lambda: quarantine(unencodable_df, records, Outputs(spark, output_dir)),
    )
    return encoder.encode(encodable_df)


def unknown_binary_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each batch's unrecognized gender, visit type and emergency values, which make rows unscorable."""
    return features.find_unknown_binary_values(read_batches(spark, data_dir))


def unseen_categories(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Count each batch's categories not seen in training, which the deployed model treats as rare."""
    frequencies = AnomalyModel.open(spark, model_dir or data_dir).frequencies
    return features.count_unseen_categories(read_batches(spark, data_dir), frequencies)


def quarantine(
    unscorable_df: DataFrame,
    records: DataFrame,
    outputs: Outputs,
    source_name: str = DAILY_TABLE,
) -> DataFrame:
    """Save the unscorable rows of the batches in ``records``, using the same schema for table and CSV sources."""
    source_col = lit(source_name).alias("source_name")
    rows = with_columns(unscorable_df, age="double(age)").select(
        "record_id", "batch_date", *BILLING_COLUMNS, "reasons"
    )
    batch_keys = records.select("batch_date", source_col)
    return outputs.table("unscorable_rows").replace(
        rows.select("*", source_col), batch_keys.columns, batch_keys
    )


def build_features_from_extract(
    spark: SparkSession, data_dir: str, outputs: Outputs, feature_names: Sequence[str]
) -> TrainingFeatures:
    """Validate the extract once, quarantine its invalid rows, and encode the feature source columns."""
    required_columns = dict.fromkeys(
        [*features.get_source_columns(feature_names), *FREE_TEXT_COLUMNS]
    )
    valid_df, invalid_df = split_extract(
        read_table(spark, data_dir, "billing_extract"), list(required_columns)
    )
    return run_concurrently(
        spark,
        lambda: encode_for_training(
            fill_with_table_modes(valid_df), outputs, feature_names
        ),
        lambda: outputs.table("quarantined_extract").overwrite(invalid_df),
    )[0]


def encode_for_training(
    clean_df: DataFrame, outputs: Outputs, feature_names: Sequence[str]
) -> TrainingFeatures:
    """Fit category frequencies on the encodable rows, then save the frequencies, features and unencodable rows."""
    encodable_df, unencodable_df = features.split_encodable(clean_df, feature_names)
    fitted_frequencies = features.fit_frequencies(encodable_df).select(
        "column_name", "category", "freq"
    )

    def save_features() -> DataFrame:
        encoded_df = features.Encoder.of(fitted_frequencies).encode(
            encodable_df, features=feature_names
        )
        return outputs.table("training_features").overwrite(encoded_df)

    features_df, frequencies, _ = run_concurrently(
        outputs.spark,
        save_features,
        lambda: outputs.table("training_frequencies").overwrite(fitted_frequencies),
        lambda: outputs.table("unencodable_extract").overwrite(unencodable_df),
    )
    return TrainingFeatures(features_df, frequencies)
