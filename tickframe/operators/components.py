"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from tickframe.runtime import checkpoint


def _min_label_per_node(candidate_labels: DataFrame) -> DataFrame:
    return candidate_labels.groupBy("node").agg(F.min("label").alias("label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the two-column ``edges`` its component's smallest node as ``label``.

    While any edge connects different labels, hook the larger label onto the smaller, then replace
    each node's label with that label's label. This pointer jumping shortens chains geometrically,
    so long chains converge in few iterations.
    """
    edges = edges.toDF("node", "other")
    endpoints = edges.select(
        explode(array("node", "other")).alias("node"),
        least("node", "other").alias("label"),
    )
    labels = checkpoint(_min_label_per_node(endpoints))
    while True:
        label_updates = checkpoint(
            edges.join(labels, "node")
            .join(labels.toDF("other", "other_label"), "other")
            .filter(col("label") != col("other_label"))
            .select(
                greatest("label", "other_label").alias("node"),
                least("label", "other_label").alias("label"),
            )
        )
        if label_updates.isEmpty():
            return labels
        merged_labels = _min_label_per_node(labels.unionByName(label_updates))
        next_labels = merged_labels.join(
            merged_labels.toDF("label", "next_label"), "label"
        )
        labels = checkpoint(
            next_labels.select("node", col("next_label").alias("label"))
        )
