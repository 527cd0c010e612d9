"""A saved anomaly model: a folder with its clusters, tree nodes and category frequencies as Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimsift.errors import NotFoundError
from claimsift.functions.sql import map_lookup, literal
from claimsift.models.clustering import with_nearest_cluster
from claimsift.models.forests import Forests, global_labels, without_clusters
from claimsift.models.kernels.trees import Forest
from claimsift.operators.drift_baseline import Baseline
from claimsift.operators.features import (
    CORE_FEATURES,
    FEATURES,
    Encoder,
    split_encodable,
)
from claimsift.operators.rules import RULE_INPUTS, apply_rules
from claimsift.operators.tiers import with_score_flags, with_tier
from claimsift.parallel import run_concurrently, repartition_small_scan
from claimsift.sources.filesystem import Location
from claimsift.sources.outputs import VersionedFolder

CLUSTERS_TABLE = "model_clusters.parquet"
NODES_TABLE = "model_nodes.parquet"
FREQUENCIES_TABLE = "model_frequencies.parquet"
MODEL_TABLES = (CLUSTERS_TABLE, NODES_TABLE, FREQUENCIES_TABLE)

# Stored alongside the model tables in a model package.
BASELINE_TABLE = "drift_baseline.parquet"

SCORED_COLUMNS = (
    "record_id",
    "cluster_id",
    "score_a",
    "score_b",
    "flag_a",
    "flag_b",
    *RULE_INPUTS,
)
TIERING_COLUMNS = (*SCORED_COLUMNS, "batch_date")
PEER_GROUP_KEYS = ("batch_date", "cluster_id")


class Cluster(NamedTuple):
    """A row of the clusters table. The global row represents the global forest; sample_size 0 means no forest."""

    cluster_id: int
    is_global: bool
    centroid: list[float]
    training_rows: int
    sample_size: int
    score_offset: float
    flag_threshold: float


CLUSTER_SCHEMA = (
    "cluster_id bigint, is_global boolean, centroid array<double>, training_rows bigint, sample_size int, "
    "score_offset double, flag_threshold double"
)


class AnomalyModel:
    """Read-only access to a saved model for inference. Components are loaded lazily."""

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    @classmethod
    def open(cls, spark: SparkSession, path) -> AnomalyModel:
        """Open the model at ``path``, or the latest committed model or package version under it."""
        folder = Location(spark, path)
        if any((folder / table).exists() for table in MODEL_TABLES):
            return cls(folder)
        for store in map(
            VersionedFolder, (folder, folder / "models", folder / "model_packages")
        ):
            if commits := store.commits():
                return cls(store.folder(commits[-1].version))
        raise NotFoundError(f"There is no model in {path}; train one first")

    @cached_property
    def entries(self) -> list[Cluster]:
        """The rows of the clusters table: one per cluster, plus the global row."""
        return sorted(
            Cluster(*row)
            for row in self.read(CLUSTERS_TABLE).selectExpr(*Cluster._fields).collect()
        )

    @property
    def global_entry(self) -> Cluster:
        return next(entry for entry in self.entries if entry.is_global)

    @property
    def clusters(self) -> list[Cluster]:
        return [entry for entry in self.entries if not entry.is_global]

    @property
    def centroids(self) -> dict[int, list[float]]:
        return {cluster.cluster_id: cluster.centroid for cluster in self.clusters}

    @property
    def features(self) -> Sequence[str]:
        return (
            FEATURES
            if len(self.global_entry.centroid) == len(FEATURES)
            else CORE_FEATURES
        )

    @cached_property
    def frequencies(self) -> DataFrame:
        return self.read(FREQUENCIES_TABLE)

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder.of(self.frequencies)

    @cached_property
    def forests(self) -> Forests:
        return self.load_forests(Forest)

    def load_forests(self, forest_cls: type[Forest]) -> Forests:
        return Forests.load(
            self.read(NODES_TABLE),
            {entry.cluster_id: entry.sample_size for entry in self.entries},
            self.features,
            forest_cls,
            global_id=self.global_entry.cluster_id,
            offsets={entry.cluster_id: entry.score_offset for entry in self.entries},
        )

    @cached_property
    def baseline(self) -> Baseline:
        """The drift baseline that was packaged with the model."""
        return Baseline.from_table(self.read(BASELINE_TABLE))

    @property
    def has_baseline(self) -> bool:
        return (self.folder / BASELINE_TABLE).exists()

    def read(self, table: str) -> DataFrame:
        if not (self.folder / table).exists():
            raise NotFoundError(f"The model in {self.folder} lacks its {table}")
        return self.spark.read.parquet((self.folder / table).path)

    def load(self) -> None:
        """Eagerly load the forests and the encoder in parallel."""
        self._load_together("forests", "encoder")

    def unscorable(self, records: DataFrame) -> DataFrame:
        """Return the billing rows excluded from encoding and scoring, with their ``reasons``."""
        return split_encodable(records, self.features)[1]

    def encode(
        self, records: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return record_id, ``passthrough_columns`` and the encoded features of each scorable billing row."""
        self._load_together("entries", "encoder")
        scorable_df = split_encodable(records, self.features)[0]
        return self.encoder.encode(
            scorable_df, passthrough_columns, with_rule_inputs(self.features)
        )

    def assign(
        self, records: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Encode the records and add the cluster_id of the nearest centroid."""
        return with_nearest_cluster(
            self.encode(records, passthrough_columns), self.centroids, self.features
        )

    def score(
        self, records: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Score each scorable row independently, returning its features, cluster, forest scores, flag_a and flag_b."""
        self.load()
        cluster_threshold = map_lookup(
            "cluster_id",
            {cluster.cluster_id: cluster.flag_threshold for cluster in self.clusters},
        )
        scored_df = self.forests.score(
            self.assign(repartition_small_scan(records), passthrough_columns)
        )
        return with_score_flags(
            scored_df, cluster_threshold, literal(self.global_entry.flag_threshold)
        )

    def score_globally(self, records: DataFrame) -> DataFrame:
        """Return score_b and the label of each scorable row, using only the global forest."""
        self.load()
        return global_labels(
            self.forests.score(
                without_clusters(self.encode(repartition_small_scan(records)))
            )
        )

    def _load_together(self, *property_names: str) -> None:
        run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in property_names)
        )


def assign_batch_tiers(
    scores: DataFrame, batch_column: str = "batch_date"
) -> DataFrame:
    """Add rule results and tier to the SCORED_COLUMNS of complete batches. Materialize ``scores`` first: it is read twice."""
    return with_tier(apply_rules(scores, [batch_column, "cluster_id"]))


def with_rule_inputs(features: Sequence[str]) -> list[str]:
    """Append any missing rule inputs to ``features``. The rules need the claim status even when the forests don't."""
    return list(dict.fromkeys([*features, *RULE_INPUTS]))
