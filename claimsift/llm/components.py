"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from claimsift.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of (node, other) edges with their component's smallest node as ``root``. Roots get no row.

    Each iteration attaches every node to its smallest neighbour, if that is smaller, and contracts the resulting
    trees. The iteration count is logarithmic in component size, and no step collects a node's adjacency list.
    """
    labels = None
    edges = materialize(_normalize_edges(edges))
    while True:
        roots = resolve_roots(edges.groupBy("node").agg(F.min("other").alias("root")))
        labels = roots if labels is None else materialize(compose_labels(labels, roots))
        edges = materialize(
            _normalize_edges(
                relabel_nodes(relabel_nodes(edges, "node", roots), "other", roots)
            )
        )
        if edges.isEmpty():
            return labels


def resolve_roots(forest: DataFrame) -> DataFrame:
    """Resolve each node's root by pointer jumping. In the input (node, root) rows, ``root`` holds the parent."""
    while True:
        forest = materialize(forest)
        if (
            forest.selectExpr("root AS node")
            .join(forest, "node", "left_semi")
            .isEmpty()
        ):
            return forest
        forest = relabel_nodes(forest, "root", forest)


def compose_labels(labels: DataFrame, root_labels: DataFrame) -> DataFrame:
    """Compose two node-to-root mappings, applying ``labels`` first and then ``root_labels``."""
    return relabel_nodes(labels, "root", root_labels).unionByName(root_labels)


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots. A node without a label is its own root."""
    joined_df = df.join(
        labels.select(col("node").alias(column), col("root").alias("new_label")),
        column,
        "left",
    )
    return joined_df.withColumn(column, coalesce("new_label", column)).select(
        *df.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
