"""Near-duplicate detection using MinHash LSH, odd-sketch filtering and exact set verification.

Documents with identical shingle sets collapse into one node. Each member of an LSH bucket is first
compared with a pivot, the bucket's most representative node, which connects large duplicate
clusters in linear time. Buckets that still span multiple components are then searched exhaustively
in bounded-size tiles. Pairs stay local to their tile, which emits at most one edge per node.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ridetally.llm import arrays
from ridetally.llm.bloom import bloom_prefilter
from ridetally.llm.columns import DOC_KEY_COL, ceil_div, document_key
from ridetally.llm.components import (
    connected_components,
    local_connected_components,
    relabel,
)
from ridetally.llm.runtime import Batches, add_text_columns, map_batches, store
from ridetally.llm.sketches import Sketcher
from ridetally.llm.skew import salted_join
from ridetally.sources.storage import scratch_folder

# Approximate cost limit for one block of a bucket, in shingles. Each node adds `_NODE_COST`.
MAX_BLOCK_COST = 400_000
_NODE_COST = 800
_WORDS_PER_BATCH = 1 << 20
_EDGE_SCHEMA = "a long, b long"


def cluster_near_duplicates(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), block_load: int = MAX_BLOCK_COST
) -> DataFrame:
    """Cluster documents that are transitively connected by similar shingle sets.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a null
    text or one with no words has no shingles and matches nothing. Clustering uses the text only.
    A null ID is never the cluster ID if the cluster has a non-null one, and all rows with the
    smallest ID are marked `kept`. `block_load` only partitions the work and does not affect results.

    Adds or replaces `n_shingles`, `component_id` (the smallest ID in the cluster) and `kept`. Long
    texts are compared without truncation, the similarity threshold is inclusive, and empty input
    produces empty output.
    """
    return _assign_clusters(docs, sketcher, block_load).drop(DOC_KEY_COL)


def drop_near_duplicates(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks `kept`, deduplicated by ID and text."""
    kept_docs = _assign_clusters(docs, sketcher, MAX_BLOCK_COST).filter("kept")
    return kept_docs.dropDuplicates([DOC_KEY_COL]).drop(DOC_KEY_COL)


def _assign_clusters(docs: DataFrame, sketcher: Sketcher, block_load: int) -> DataFrame:
    with scratch_folder(docs.sparkSession, "near-dedup") as folder:
        texts = docs.select(document_key().alias(DOC_KEY_COL), "doc_id", "text")
        signatures = store(_compute_signatures(texts, sketcher), "signatures", folder)
        distinct_sets = signatures.groupBy("set_digest").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("n"),
        )
        distinct_sets = store(distinct_sets, "sets", folder)
        nodes = signatures.filter("n_shingles > 0").join(
            distinct_sets, "node", "left_semi"
        )
        labels = _Search.prepare(texts, nodes, sketcher, folder).run(block_load)
        clusters = store(
            _assign_cluster_ids(signatures, distinct_sets, labels, folder),
            "near-classes",
        )
    keyed_docs = docs.drop("n_shingles", "component_id").withColumn(
        DOC_KEY_COL, document_key()
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return keyed_docs.join(clusters, DOC_KEY_COL).withColumn("kept", is_representative)


@dataclass(frozen=True)
class _Search:
    """Similarity search over candidate `nodes`, LSH bucket `members` and full shingle `sets`."""

    nodes: DataFrame
    members: DataFrame
    sets: DataFrame
    sketcher: Sketcher
    folder: str

    @classmethod
    def prepare(
        cls, texts: DataFrame, nodes: DataFrame, sketcher: Sketcher, folder: str
    ) -> "_Search":
        """Bucket nodes by LSH band, building full shingle sets only for those sharing a bucket."""
        node_buckets = nodes.select("node", explode("bands").alias("bucket"))
        shared_buckets = store(
            node_buckets.groupBy("bucket").count().filter("count > 1"),
            "buckets",
            folder,
        )
        members = salted_join(
            node_buckets, shared_buckets, "bucket", "count", spread_by="node"
        )
        members = store(members.select("bucket", "node"), "members", folder)
        candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
        candidates = candidates.select(DOC_KEY_COL, "node", "n_shingles", "sketch")
        candidates = store(candidates, "contested", folder)
        with_text = bloom_prefilter(texts, candidates, DOC_KEY_COL).join(
            candidates, DOC_KEY_COL
        )
        with_shingles = add_text_columns(
            with_text.dropDuplicates([DOC_KEY_COL]),
            col("text"),
            partial(_compute_shingle_lists, sketcher),
            "shingles array<long>",
        )
        shingle_sets = store(
            with_shingles.select("node", "n_shingles", "sketch", "shingles"),
            "full-sets",
            folder,
        )
        eligible_nodes = store(
            _filter_by_shared_shingles(shingle_sets, sketcher), "nodes", folder
        )
        return cls(eligible_nodes, members, shingle_sets, sketcher, folder)

    def run(self, block_load: int) -> DataFrame:
        """Return the connected component label of each node."""
        labels = self.nodes.select("node", col("node").alias("component"))
        labels = self._merged(labels, self._pivot_links())
        sketcher = self.sketcher

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(sketcher, tile)

        pools = self._pools(labels, block_load)
        tiles = self._tiles(pools, block_load).groupBy(
            "bucket", "low_block", "high_block"
        )
        return self._merged(
            labels, tiles.applyInArrow(find_edges, _EDGE_SCHEMA).distinct()
        )

    def _pivot_links(self) -> DataFrame:
        unshared_count = (col("n_shingles") - col("shareable")).alias("own")
        members = self.members.join(self.nodes.select("node", unshared_count), "node")
        members = store(members, "members", self.folder)
        pivots = members.groupBy("bucket").agg(
            count("*").alias("n"), F.min(struct("own", "node")).node.alias("pivot")
        )
        pivots = store(pivots.filter("n > 1"), "pivots", self.folder)
        with_pivots = salted_join(
            members, pivots, "bucket", "n", spread_by="node"
        ).filter("node != pivot")
        pairs = with_pivots.selectExpr("node AS a", "pivot AS b").distinct()
        filter_pairs = partial(_filter_candidate_pairs, self.sketcher)
        candidate_pairs = map_batches(
            _join_pair_nodes(pairs, self.nodes), filter_pairs, _EDGE_SCHEMA
        )
        overlap = F.size(array_intersect("a_shingles", "b_shingles")).cast("long")
        is_similar = self.sketcher.is_enough(
            overlap, col("a_n_shingles"), col("b_n_shingles")
        )
        return (
            _join_pair_nodes(candidate_pairs, self.sets)
            .filter(is_similar)
            .select("a", "b")
        )

    def _pools(self, labels: DataFrame, block_load: int) -> DataFrame:
        """Pool unresolved buckets by largest component, with about one block of other nodes each.

        A cluster fills a bucket in every band. Pooling shuffles its sets per pool, not per bucket.
        """
        node_costs = self.nodes.select(
            "node", (col("n_shingles") + _NODE_COST).alias("load")
        )
        labeled_members = store(
            self.members.join(labels.join(node_costs, "node"), "node"),
            "placed",
            self.folder,
        )
        buckets = self._unsettled(labeled_members)
        pool_counts = buckets.groupBy("largest").agg(
            count("*").alias("buckets"),
            ceil_div(F.sum("outer"), block_load).alias("pools"),
        )
        pool_id = xxhash64("largest", pmod("bucket", "pools")).alias("pool")
        bucket_pools = salted_join(
            buckets, pool_counts, "largest", "buckets", spread_by="bucket"
        )
        bucket_pools = store(
            bucket_pools.select("bucket", "n", pool_id), "assigned", self.folder
        )
        pool_members = salted_join(
            labeled_members, bucket_pools, "bucket", "n", spread_by="node"
        )
        pool_members = pool_members.selectExpr(
            "pool AS bucket", "node", "component", "load"
        )
        return store(pool_members.distinct(), "pools", self.folder)

    def _unsettled(self, labeled_members: DataFrame) -> DataFrame:
        """Return multi-component buckets with the cost inside and outside the `largest` one."""
        component_stats = labeled_members.groupBy("bucket", "component").agg(
            count("*").alias("n"), F.sum("load").alias("load")
        )
        buckets = component_stats.groupBy("bucket").agg(
            F.sum("n").alias("n"),
            F.max(struct("load", "component")).component.alias("largest"),
            F.max("load").alias("inner"),
            (F.sum("load") - F.max("load")).alias("outer"),
        )
        return store(buckets.filter(col("outer") > 0), "unsettled", self.folder)

    def _tiles(self, labeled_members: DataFrame, block_load: int) -> DataFrame:
        """Replicate each member and its shingle set to every tile (pair of blocks) it belongs to.

        A bucket's largest component gets dedicated blocks, which need no comparison with each other.
        """
        inner_blocks, outer_blocks = (
            ceil_div(col(side), block_load) for side in ("inner", "outer")
        )
        is_inner = col("component") == col("largest")
        node_hash = xxhash64("node")
        block = when(is_inner, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
            pmod(node_hash, outer_blocks)
        )
        last_partner = (
            when(is_inner, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1
        )
        return (
            salted_join(
                labeled_members,
                self._unsettled(labeled_members),
                "bucket",
                "n",
                spread_by="node",
            )
            .join(self.nodes, "node")
            .join(self.sets.select("node", "shingles"), "node")
            .withColumn("block", block)
            .withColumn("partner", explode(sequence(lit(0).cast("long"), last_partner)))
            .withColumn("low_block", least("block", "partner"))
            .withColumn("high_block", greatest("block", "partner"))
        )

    def _merged(self, labels: DataFrame, edges: DataFrame) -> DataFrame:
        """Merge the components connected by `edges` and return the updated labels."""
        component_mapping = connected_components(
            store(edges, "links", self.folder), self.folder
        )
        return store(
            relabel(labels, "component", component_mapping), "labels", self.folder
        )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        column_names = (
            side if name == "node" else f"{side}_{name}" for name in nodes.columns
        )
        pairs = pairs.join(nodes.toDF(*column_names), side)
    return pairs


def _filter_by_shared_shingles(
    shingle_sets: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Count each node's shared shingles and keep nodes that could meet the similarity threshold.

    A widely quoted passage fills entire buckets with nodes that overlap but fall below the
    threshold. This exact upper bound prunes them in linear time, avoiding pairwise comparisons.
    """
    by_shingle = shingle_sets.select(
        "node", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("n")
    ).filter("n = 1")
    shared_count = col("shareable")
    size = col("n_shingles")
    return (
        shingle_sets.join(unshared.groupBy("node").count(), "node", "left")
        .withColumn("shareable", size - zeroifnull("count"))
        .filter(sketcher.is_enough(shared_count, size, shared_count))
        .select("node", "n_shingles", "shareable", "sketch")
    )


def _compute_signatures(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    schema = "n_shingles long, set_digest binary, bands array<long>, sketch binary"
    signatures = add_text_columns(
        texts, col("text"), partial(_compute_signature_batch, sketcher), schema
    )
    return signatures.drop("text").withColumn("node", monotonically_increasing_id())


def _assign_cluster_ids(
    signatures: DataFrame, distinct_sets: DataFrame, labels: DataFrame, folder: str
) -> DataFrame:
    """Return each document key with its shingle count and the smallest ID in its component."""
    labeled_sets = store(relabel(distinct_sets, "node", labels), "placed-sets", folder)
    cluster_ids = labeled_sets.groupBy("node").agg(
        F.min("first_id").alias("name"), count("*").alias("sets")
    )
    set_clusters = salted_join(
        labeled_sets, store(cluster_ids, "names", folder), "node", "sets", "set_digest"
    )
    set_clusters = store(
        set_clusters.select("set_digest", "n", "name"), "named-sets", folder
    )
    documents = salted_join(
        signatures, set_clusters, "set_digest", "n", spread_by="node"
    )
    cluster_id = when(col("n_shingles") > 0, col("name")).otherwise(col("doc_id"))
    return documents.select(
        DOC_KEY_COL, "n_shingles", cluster_id.alias("component_id")
    ).distinct()


def _compute_signature_batch(sketcher: Sketcher, texts: pa.Array) -> list[pa.Array]:
    shingles, offsets = sketcher.shingle_sets(texts)
    minhashes = sketcher.minhash(shingles, offsets)
    row_indices = np.arange(len(offsets))
    prefix_sums = np.zeros((2, len(shingles) + 1), np.uint64)
    np.cumsum(
        [shingles, arrays.splitmix64_finalize(shingles)], axis=1, out=prefix_sums[:, 1:]
    )
    return [
        pa.array(np.diff(offsets)),
        arrays.binary_array(
            np.diff(prefix_sums[:, offsets]).T.ravel(), 2 * row_indices
        ),
        arrays.list_array(
            sketcher.band_keys(minhashes).ravel(), sketcher.bands * row_indices
        ),
        arrays.binary_array(
            sketcher.odd_sketches(minhashes).ravel(), sketcher.bits // 64 * row_indices
        ),
    ]


def _compute_shingle_lists(sketcher: Sketcher, texts: pa.Array) -> list[pa.Array]:
    shingles, offsets = sketcher.shingle_sets(texts)
    return [arrays.list_array(shingles.view(np.int64), offsets)]


def _unpack_sketches(sketcher: Sketcher, sketches: pa.Array) -> np.ndarray:
    return arrays.unpack_binary_array(sketches, np.uint64)[0].reshape(
        -1, sketcher.bits // 64
    )


def _filter_candidate_pairs(sketcher: Sketcher, batches: Batches) -> Batches:
    for batch in batches:
        sketches = (
            _unpack_sketches(sketcher, batch[f"{side}_sketch"]) for side in "ab"
        )
        sizes = (batch[f"{side}_n_shingles"].to_numpy() for side in "ab")
        max_overlap = np.minimum(
            *(batch[f"{side}_shareable"].to_numpy() for side in "ab")
        )
        is_candidate = sketcher.similarity(*sketches) >= sketcher.least_estimate()
        yield batch.select(["a", "b"]).filter(
            is_candidate & sketcher.is_enough(max_overlap, *sizes)
        )


def _find_tile_edges(sketcher: Sketcher, tile: pa.Table) -> pa.Table:
    """Return edges with the same component connectivity as all similar pairs between two blocks."""
    component, size, shared_count, block = (
        tile[name].to_numpy()
        for name in ("component", "n_shingles", "shareable", "block")
    )
    a, b = np.nonzero(component[:, None] < component)
    is_eligible = sketcher.is_enough(
        np.minimum(shared_count[a], shared_count[b]), size[a], size[b]
    )
    if tile["low_block"][0] != tile["high_block"][0]:
        is_eligible &= block[a] != block[b]
    a, b = a[is_eligible], b[is_eligible]
    sketches = _unpack_sketches(sketcher, tile["sketch"].combine_chunks())
    is_candidate = (
        _compare_pairs(sketcher.similarity, sketches, a, b) >= sketcher.least_estimate()
    )
    a, b = a[is_candidate], b[is_candidate]
    if len(a):
        bitmaps = _build_shingle_bitmaps(
            tile["shingles"].combine_chunks().flatten().to_numpy(), size
        )
        overlap = _compare_pairs(
            lambda x, y: np.bitwise_count(x & y).sum(axis=1), bitmaps, a, b
        )
        is_similar = sketcher.is_enough(overlap, size[a], size[b])
        a, b = a[is_similar], b[is_similar]
    component_ids, inverse = np.unique(component, return_inverse=True)
    roots = component_ids[
        local_connected_components(inverse[a], inverse[b], len(component_ids))
    ]
    return pa.table(
        {"a": component_ids[component_ids != roots], "b": roots[component_ids != roots]}
    )


def _build_shingle_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitmap row, with one bit per shingle found in at least two sets."""
    _, inverse, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    bit_offsets = arrays.lengths_to_offsets(counts > 1)
    is_shared = counts[inverse] > 1
    word, bit = np.divmod(bit_offsets[inverse[is_shared]], 64)
    bitmaps = np.zeros((len(sizes), bit_offsets[-1] // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (arrays.lengths_to_segment_ids(sizes)[is_shared], word),
        1 << bit.astype(np.uint64),
    )
    return bitmaps


def _compare_pairs(
    compare: Callable, rows: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Evaluate `compare(rows[a], rows[b])` in batches to bound memory use."""
    num_batches = len(a) * rows.shape[1] // _WORDS_PER_BATCH + 1
    pairs = zip(np.array_split(a, num_batches), np.array_split(b, num_batches))
    return np.concatenate([compare(rows[left], rows[right]) for left, right in pairs])
