"""Isolation forests: one per peer cluster (track A) and a global one over all rows (track B)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from claimsift.functions.frames import aliased_columns, with_columns
from claimsift.functions.sql import map_lookup, is_in, literal
from claimsift.models.kernels import as_points
from claimsift.models.kernels.trees import (
    MAX_SAMPLE_SIZE,
    NODE_IDS_PER_TREE,
    Forest,
    build_trees,
)
from claimsift.models.settings import TrainingSettings
from claimsift.operators.quantiles import OrderStatistics, to_exact_fraction
from claimsift.operators.sampling import sample_key_expr, sample_cutoff_expr

GLOBAL_FOREST_ID = -1

# The trees are shipped to every task, so their node count is limited. The count depends only on the settings.
MAX_NODES = 5_000_000

_GROWN_NODES_SCHEMA = (
    "node_id bigint, tree_no bigint, node_depth bigint, is_leaf boolean, feature_no bigint, split_value double, "
    "left_id bigint, right_id bigint, n_samples bigint, cluster_id bigint"
)


@dataclass(frozen=True)
class Forests:
    """A model's forests keyed by cluster_id, with the offset subtracted from each forest's raw scores."""

    trees: Mapping[int, Forest]
    features: Sequence[str]
    global_id: int = GLOBAL_FOREST_ID
    offsets: Mapping[int, float] = field(default_factory=dict)

    @classmethod
    def load(
        cls,
        nodes: DataFrame,
        sample_sizes: Mapping[int, int],
        features: Sequence[str],
        kind: type = Forest,
        **settings,
    ) -> "Forests":
        """Load the forests whose cluster_id is in ``sample_sizes`` from the node table."""
        table = (
            nodes.filter(is_in("cluster_id", sample_sizes))
            .limit(MAX_NODES + 1)
            .toArrow()
        )
        if table.num_rows > MAX_NODES:
            raise ValueError(
                f"A model of more than {MAX_NODES} nodes is too large to send to every task"
            )
        forests = {}
        for cluster_id in table["cluster_id"].unique().to_pylist():
            cluster_nodes = table.filter(pc.equal(table["cluster_id"], cluster_id))
            columns = {
                name: cluster_nodes[name].to_numpy()
                for name in cluster_nodes.column_names
            }
            forests[cluster_id] = kind(columns, sample_sizes[cluster_id], len(features))
        return cls(forests, features, **settings)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add score_a, score_b and used_fallback to feature rows with a cluster_id. Higher is more anomalous.

        If a row's cluster has no forest, score_a falls back to the global score.
        """
        return self.less_offsets(self.with_raw_scores(rows))

    def with_raw_scores(self, rows: DataFrame) -> DataFrame:
        """Add raw_b, and raw_a where the cluster has a forest. Only cluster_id and the features are sent to Python."""
        global_forest = self.trees[self.global_id]
        cluster_forests = {
            key: forest for key, forest in self.trees.items() if key != self.global_id
        }

        @arrow_udf("raw_a double, raw_b double")
        def raw_scores(cluster_ids: pa.Array, *features: pa.Array) -> pa.Array:
            points = as_points(features)
            cluster_scores = np.full(len(cluster_ids), np.nan)
            for cluster_id, forest in cluster_forests.items():
                row_indices = (
                    pc.indices_nonzero(pc.equal(cluster_ids, cluster_id))
                    .to_numpy()
                    .astype(np.intp)
                )
                cluster_scores[row_indices] = forest.raw_scores(
                    points.take(row_indices, axis=1)
                )
            columns = [
                pa.array(cluster_scores, mask=np.isnan(cluster_scores)),
                pa.array(global_forest.raw_scores(points)),
            ]
            return pa.StructArray.from_arrays(columns, ["raw_a", "raw_b"])

        return (
            rows.withColumn("raw", raw_scores("cluster_id", *self.features))
            .select("*", "raw.*")
            .drop("raw")
        )

    def with_shares(self, rows: DataFrame) -> DataFrame:
        """Add shares_a and shares_b, the feature attributions for the two scores. Requires ``ExplainableForest``s."""
        forests, global_id = self.trees, self.global_id

        @arrow_udf("shares_a array<double>, shares_b array<double>")
        def shares(cluster_ids: pa.Array, *features: pa.Array) -> pa.Array:
            points = as_points(features)
            row_cluster_ids = cluster_ids.to_numpy()
            global_shares = forests[global_id].feature_shares(points)
            cluster_shares = global_shares.copy()
            for cluster_id in forests.keys() & set(row_cluster_ids):
                cluster_shares[row_cluster_ids == cluster_id] = forests[
                    cluster_id
                ].feature_shares(points[:, row_cluster_ids == cluster_id])
            offsets = np.arange(len(cluster_shares) + 1, dtype=np.int32) * len(features)
            columns = [
                pa.ListArray.from_arrays(offsets, matrix.ravel())
                for matrix in (cluster_shares, global_shares)
            ]
            return pa.StructArray.from_arrays(columns, ["shares_a", "shares_b"])

        return (
            rows.withColumn("shares", shares("cluster_id", *self.features))
            .select("*", "shares.*")
            .drop("shares")
        )

    def less_offsets(self, raw_scores: DataFrame) -> DataFrame:
        """Subtract the offsets from the output of ``with_raw_scores`` to produce the columns of ``score``."""
        score_b = f"raw_b - {literal(self.offsets[self.global_id])}"
        score_a = (
            f"coalesce(raw_a - {map_lookup('cluster_id', self.offsets)}, {score_b})"
        )
        return with_columns(
            raw_scores, score_a=score_a, score_b=score_b, used_fallback="raw_a IS NULL"
        ).drop("raw_a", "raw_b")

    def calibrated(self, raw_scores: DataFrame, contamination: float) -> "Forests":
        """Return a copy with offsets set so that a ``contamination`` fraction of each forest's rows scores above 0."""
        scores_by_forest = raw_scores.selectExpr(
            f"stack(2, {self.global_id}L, raw_b, cluster_id, raw_a) AS (series, value)"
        )
        cutoffs = OrderStatistics(scores_by_forest).quantiles(
            [1 - to_exact_fraction(contamination)]
        )
        return replace(
            self,
            offsets={cluster_id: cutoff for cluster_id, (cutoff,) in cutoffs.items()},
        )


def without_clusters(rows: DataFrame) -> DataFrame:
    """Set cluster_id to null so that only the global forest applies."""
    return with_columns(rows, cluster_id="bigint(NULL)")


def global_labels(scored: DataFrame) -> DataFrame:
    """Return record_id, score_b and a label: -1 for an anomaly, 1 for a normal row."""
    return scored.selectExpr("record_id", "score_b", "IF(score_b > 0, -1, 1) AS label")


def fit_forests(
    rows: DataFrame, row_counts: Mapping[int, int], settings: TrainingSettings
) -> DataFrame:
    """Fit a forest for each cluster_id in ``row_counts`` and return the combined node table.

    All forests are trained in a single pass. A forest uses at most n_trees * 256 rows, so only about that many
    (those with the lowest sample keys) are shuffled, regardless of cluster size.
    """
    n_trees = settings.n_trees
    seed = settings.seed
    features = list(settings.features)

    def fit_forest(key: tuple[pa.Scalar, ...], sample_pool: pa.Table) -> pa.Table:
        forest_id = key[0].as_py()
        points = as_points(
            sample_pool.sort_by([("lot", "ascending"), ("record_id", "ascending")])
            .select(features)
            .columns
        )
        rng = np.random.default_rng([seed, forest_id % 2**64])
        nodes = pa.concat_tables(
            map(pa.table, build_trees(points, row_counts[forest_id], n_trees, rng))
        )
        return nodes.append_column("cluster_id", pa.repeat(forest_id, nodes.num_rows))

    candidates = with_columns(rows, lot=sample_key_expr(seed)).selectExpr(
        f"explode(array({GLOBAL_FOREST_ID}L, cluster_id)) AS forest_id",
        "lot",
        "record_id",
        *features,
    )
    sample_pools = candidates.filter(
        f"lot < {sample_cutoff_expr('forest_id', row_counts, n_trees * MAX_SAMPLE_SIZE)}"
    )
    id_offsets = {
        key: forest_idx * n_trees * NODE_IDS_PER_TREE
        for forest_idx, key in enumerate(sorted(row_counts))
    }
    id_offset_expr = map_lookup("cluster_id", id_offsets)
    return (
        sample_pools.repartition(len(row_counts), "forest_id")
        .groupBy("forest_id")
        .applyInArrow(fit_forest, _GROWN_NODES_SCHEMA)
        .select(
            *aliased_columns(
                node_id=f"node_id + {id_offset_expr}",
                cluster_id="cluster_id",
                tree_no="int(tree_no)",
                node_depth="int(node_depth)",
                is_leaf="is_leaf",
                feature_no="int(feature_no)",
                split_value="split_value",
                left_id=f"left_id + {id_offset_expr}",
                right_id=f"right_id + {id_offset_expr}",
                n_samples="int(n_samples)",
            )
        )
    )
