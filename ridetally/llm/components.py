"""Distributed connected components using iterative graph contraction."""

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from ridetally.llm.arrays import splitmix64_finalize
from ridetally.llm.runtime import Batches, map_batches, store

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame,
    work_dir: str | None = None,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node as its `component`.

    Each iteration repartitions the edges round-robin, so high-degree nodes do not cause skew.
    Each task finds the local components of its partition. Each node then merges into the
    lowest-ranked node across its local components. Ranks are re-randomised on every iteration,
    so even a long chain shrinks by a constant fraction each time.
    """
    labels_df = edges_df.sparkSession.range(0).selectExpr(
        "id AS node", "id AS component"
    )
    for seed in count():
        n_partitions = math.ceil(edges_df.count() / links_per_task)
        if not n_partitions:
            return labels_df
        local_labels_df = map_batches(
            edges_df.repartition(n_partitions),
            partial(_label_partition_components, seed),
            "node long, leader long, rank long",
        )
        merges_df = local_labels_df.groupBy("node").agg(
            min_by("leader", "rank").alias("component")
        )
        merges_df = store(merges_df, "merges", work_dir)
        labels_df = (
            store(relabel(labels_df, "component", merges_df), "labels", work_dir)
            if seed
            else merges_df
        )
        contracted_df = relabel(
            relabel(edges_df, "a", merges_df), "b", merges_df
        ).filter("a != b")
        canonical_df = contracted_df.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges_df = store(canonical_df.distinct(), "links", work_dir)


def relabel(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component, leaving unlabelled nodes unchanged.

    Both sides of the join are plain shuffles, so AQE can split partitions skewed by hot keys.
    """
    lookup_df = labels_df.select(
        col("node").alias(node_col), col("component").alias("_llm_label")
    )
    joined_df = df.join(lookup_df, node_col, "left")
    return joined_df.withColumn(node_col, coalesce("_llm_label", node_col)).drop(
        "_llm_label"
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the smallest node in its component."""
    parent = np.arange(n_nodes)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent


def _label_partition_components(seed: int, batches: Batches) -> Batches:
    """Label each node in a partition with the lowest-ranked node in its local component."""
    endpoints = [
        np.array([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    hashes = splitmix64_finalize(
        splitmix64_finalize(endpoints.view(np.uint64)) + np.uint64(seed)
    ).view(np.int64)
    ranks, first_idx, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    roots = local_connected_components(*local_ids.reshape(2, -1), len(ranks))
    nodes = endpoints[first_idx]
    yield pa.record_batch({"node": nodes, "leader": nodes[roots], "rank": ranks[roots]})
