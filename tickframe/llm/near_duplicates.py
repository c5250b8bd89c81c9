"""Cluster near-duplicate documents: Order MinHash finds candidate pairs and alignment verifies them.

Documents with identical shingles form one *node*, and nodes that share a sketch form a *bucket*.
The clusters match those from aligning every pair in every bucket, without enumerating the pairs:

1. Each bucket's most central node, its *hub*, is aligned with its other nodes. This resolves most
   buckets, however large, in linear time.
2. A bucket is *unresolved* if those other nodes still belong to different clusters. A node is
   pruned from it if too few of its shingles occur in other clusters for a match to be possible.
3. The unresolved buckets of each hub, which mostly overlap, are merged and split into tiles of
   bounded size. A tile aligns only nodes from different clusters that share enough shingles, and
   merges clusters incrementally.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tickframe.llm import arrays
from tickframe.llm.alignment import alignment_identity
from tickframe.llm.frames import row_key, unique_column_name, sanitized_text
from tickframe.llm.order_minhash import OrderMinHash, label_occurrences
from tickframe.operators.components import connected_components
from tickframe.runtime import Workspace, materialize

# For tile sizing, a node's weight is its shingle count divided by this value, rounded up.
_SHINGLES_PER_WEIGHT = 1024


@dataclass(frozen=True)
class _Matcher:
    """Settings and match predicates for a near-duplicate search."""

    threshold: float
    sketch: OrderMinHash
    tile_nodes: int

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences are near duplicates."""
        return alignment_identity(left, right, self.threshold) >= self.threshold

    def links_texts(self, left_col: str, right_col: str) -> Column:
        """Return a boolean column that is true where two text columns are near duplicates."""

        @arrow_udf("boolean")
        def is_match(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                map(self.links, *map(self.sketch.sequences, (left_texts, right_texts)))
            )

        return is_match(left_col, right_col)


def _find_shared_buckets(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``bucket``, ``node`` and bucket ``size`` for each member of a multi-node bucket."""
    members = nodes.select(explode("sketches").alias("bucket"), "node")
    sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return workspace.narrow_table(
        members.join(workspace.narrow_table(sizes.filter("size > 1")), "bucket")
    )


def _build_star_edges(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair each ``node`` with its bucket's ``hub``, the member with the largest total bucket size."""
    centrality = members.groupBy("node").agg(F.sum("size").alias("reach"))
    most_central = F.max(struct("reach", "node"))["node"]
    buckets = members.join(centrality, "node").groupBy("bucket")
    hubs = workspace.narrow_table(buckets.agg(most_central.alias("hub")))
    return workspace.narrow_table(
        members.join(hubs, "bucket").filter("node != hub").drop("size")
    )


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _filter_multi_label_groups(
    df: DataFrame, key: str, workspace: Workspace
) -> DataFrame:
    """Keep rows whose ``key`` occurs with more than one distinct ``label``."""
    is_mixed = (F.min("label") != F.max("label")).alias("is_mixed")
    multi_label_keys = workspace.narrow_table(
        df.groupBy(key).agg(is_mixed).filter("is_mixed")
    )
    return df.join(multi_label_keys, key, "left_semi")


def _filter_candidate_nodes(
    nodes: DataFrame, matcher: _Matcher, workspace: Workspace
) -> DataFrame:
    """Keep nodes whose fraction of shingles shared with other clusters meets the threshold."""
    shingles = matcher.sketch.shingle_column(col("text")).alias("shingles")
    node_shingles = workspace.table(nodes.select("node", "label", shingles))
    occurrences = node_shingles.select(
        "node",
        "label",
        size("shingles").alias("length"),
        explode("shingles").alias("shingle"),
    )
    return (
        _filter_multi_label_groups(occurrences, "shingle", workspace)
        .groupBy("node", "length")
        .count()
        .filter(col("count") / col("length") >= matcher.threshold)
        .select("node", ceil(col("length") / _SHINGLES_PER_WEIGHT).alias("weight"))
    )


def _assign_tiles(
    members: DataFrame, tile_nodes: int, workspace: Workspace
) -> DataFrame:
    """Hash each hub's nodes into blocks, and assign each ``block`` to tiles ``(hub, low, high)``.

    The hub's largest cluster gets dedicated blocks, which need not be compared with each other.
    """
    cluster_weights = members.groupBy("hub", "label").agg(
        F.sum("weight").alias("weight")
    )
    layouts = workspace.narrow_table(
        cluster_weights.groupBy("hub").agg(
            F.max(struct("weight", "label"))["label"].alias("main_label"),
            ceil(F.max("weight") / tile_nodes).alias("n_main"),
            ceil((F.sum("weight") - F.max("weight")) / tile_nodes).alias("n_rest"),
        )
    )
    in_main = col("label") == col("main_label")
    n_main = col("n_main")
    n_rest = col("n_rest")
    node_hash = xxhash64("node")
    block = when(in_main, n_rest + pmod(node_hash, n_main)).otherwise(
        pmod(node_hash, n_rest)
    )
    paired_blocks = F.sequence(
        lit(0), when(in_main, n_rest).otherwise(n_rest + n_main) - 1
    )
    return (
        members.join(layouts.filter(n_rest > 0), "hub")
        .select(
            "hub",
            "node",
            "label",
            block.alias("block"),
            explode(paired_blocks).alias("other"),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other")
    )


def _match_tile(tile: pa.Table, matcher: _Matcher) -> pa.Table:
    """Return edges that give the same clusters as aligning all pairs across the tile's blocks."""
    sequences = list(matcher.sketch.sequences(tile["text"].combine_chunks()))
    nodes = tile["node"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    lengths = np.array([len(sequence) for sequence in sequences])
    offsets = arrays.lengths_to_offsets(lengths)
    _, shingle_ids = np.unique(
        label_occurrences(np.concatenate(sequences), lengths), return_inverse=True
    )
    blocks = tile["block"].to_numpy()
    unvisited = blocks == tile["high"][0].as_py()
    edges = []
    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        unvisited[row] = False
        is_eligible = unvisited & (labels != labels[row])
        if not is_eligible.any():
            continue
        in_current_row = np.zeros(len(shingle_ids), bool)
        in_current_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        n_shared = np.add.reduceat(
            in_current_row[shingle_ids], offsets[:-1], dtype=np.int32
        )
        max_identity = n_shared / (lengths + lengths[row] - n_shared)
        candidates = np.flatnonzero(is_eligible & (max_identity >= matcher.threshold))
        while len(candidates):
            other, candidates = candidates[0], candidates[1:]
            if matcher.links(sequences[row], sequences[other]):
                edges.append((nodes[row], nodes[other]))
                labels[labels == labels[other]] = labels[row]
                candidates = candidates[labels[candidates] != labels[row]]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _label_nodes(
    star_edges: DataFrame, texts: DataFrame, matcher: _Matcher, workspace: Workspace
) -> DataFrame:
    """Assign a cluster ``label`` to each ``node`` that has a verified match."""
    hub_comparisons = workspace.table(
        star_edges.select("node", "hub")
        .distinct()
        .join(texts, "node")
        .join(texts.toDF("hub", "hub_text"), "hub")
        .select("node", "hub", matcher.links_texts("text", "hub_text").alias("aligns"))
    )
    hub_edges = hub_comparisons.filter("aligns").select("node", "hub")
    labels = connected_components(hub_edges)

    labelled = workspace.narrow_table(_with_labels(star_edges, labels))
    unresolved_buckets = _filter_multi_label_groups(labelled, "bucket", workspace)
    unresolved = workspace.narrow_table(unresolved_buckets.drop("bucket").distinct())
    if unresolved.isEmpty():
        return labels
    nodes = workspace.table(
        unresolved.select("node", "label").distinct().join(texts, "node")
    )
    candidates = workspace.narrow_table(
        unresolved.join(_filter_candidate_nodes(nodes, matcher, workspace), "node")
    )
    tile_edges = workspace.table(
        _assign_tiles(candidates, matcher.tile_nodes, workspace)
        .join(nodes.drop("label"), "node")
        .groupBy("hub", "low", "high")
        .applyInArrow(
            lambda tile: _match_tile(tile, matcher), "node bigint, other bigint"
        )
    )
    return (
        labels
        if tile_edges.isEmpty()
        else connected_components(hub_edges.union(tile_edges))
    )


def _cluster_documents(docs: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return each row's ``key``, its cluster's minimum key as ``leader``, and the ``class_size``."""
    texts = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    with Workspace() as workspace:
        signature = matcher.sketch.signature_column(col("text")).alias("signature")
        signatures = workspace.table(
            texts.select("key", signature).select("key", "signature.*")
        )
        nodes = workspace.table(
            signatures.groupBy("digest")
            .agg(
                F.min("key").alias("key"),
                count("*").alias("n_rows"),
                first("sketches").alias("sketches"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        members = _find_shared_buckets(nodes, workspace)
        candidate_keys = workspace.narrow_table(
            nodes.join(members, "node", "left_semi").select("node", "key")
        )
        candidate_texts = texts.dropDuplicates(["key"]).join(candidate_keys, "key")
        candidates = workspace.table(candidate_texts.select("node", "text"))
        labels = _label_nodes(
            _build_star_edges(members, workspace), candidates, matcher, workspace
        )

        labelled = workspace.narrow_table(_with_labels(nodes.drop("sketches"), labels))
        clusters = workspace.narrow_table(
            labelled.groupBy("label").agg(
                F.min("key").alias("leader"), F.sum("n_rows").alias("class_size")
            )
        )
        digest_clusters = labelled.join(clusters, "label").select(
            "digest", "leader", "class_size"
        )
        return materialize(
            signatures.join(digest_clusters, "digest").select(
                "key", "leader", "class_size"
            )
        )


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    sketch: OrderMinHash = OrderMinHash(),
    tile_nodes: int = 512,
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (its cluster's minimum ID) and ``class_size``.

    Two texts match if they share a sketch and their shingle alignment has an identity of at least
    ``threshold``; a cluster is a connected component of matches. Case and spacing are ignored, so
    null, empty and blank texts form one cluster. Texts shorter than a shingle match only their
    duplicates. Duplicate rows are each counted, and a null ID sorts first. Other columns are dropped.
    ``tile_nodes`` bounds memory per task and never changes the result.
    """
    return _cluster_documents(docs, _Matcher(threshold, sketch, tile_nodes)).select(
        "key.doc_id", col("leader.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    sketch: OrderMinHash = OrderMinHash(),
    tile_nodes: int = 512,
) -> DataFrame:
    """Keep one unchanged row, with the minimum ID, per ``near_duplicate_classes`` cluster."""
    key_col = unique_column_name(docs, "key")
    representatives = _cluster_documents(
        docs, _Matcher(threshold, sketch, tile_nodes)
    ).filter("key = leader")
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(representatives.select(col("key").alias(key_col)).distinct(), key_col)
        .drop(key_col)
    )
