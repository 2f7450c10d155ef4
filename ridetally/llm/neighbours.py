"""Top-k search for unused documents across all shards of a BM25 index.

Each query-document score is bounded or estimated using small integers with a known error bound.
Only pairs that could be in the top k are scored exactly. Results match exhaustive scoring.
"""

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ridetally.llm import arrays
from ridetally.llm.estimates import Shard, score_error_bound, estimate_tile_scores
from ridetally.llm.runtime import (
    UNCOMPRESSED_WRITE_OPTIONS,
    Batches,
    collect_as_arrow,
    map_batches,
    coalesce_to_cores,
    store,
)

# Parallel arrays holding the query ID, document ID and score of each hit.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

# Number of hits requested per Spark job, and per merge bucket.
_JOB_HITS, _BUCKET_HITS = 1 << 20, 1 << 14
# Hits per merge task, sized to justify the task startup overhead.
_MERGED_HITS = 1 << 20
# Per-task buffer limits: index bytes in memory, and near-tied candidates beyond the requested hits.
_HELD_BYTES, _HELD_TIES = 32 << 20, 1 << 18


def best_unused(
    shards: DataFrame, queries: np.ndarray, top_k: np.ndarray, used: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each query's `top_k` unused documents and their scores, breaking ties by lowest ID.

    `shards` holds each shard's pickled `index` and the ID of its `first` document. Every task emits
    `top_k` hits per query, so shards are coalesced to one task per core regardless of their count.
    Duplicate queries are searched only once.
    """
    sc, matches = shards.sparkSession.sparkContext, []
    shards = coalesce_to_cores(shards)
    unique_queries, inverse = np.unique(queries, axis=0, return_inverse=True)
    fallback_ids = np.flatnonzero(~used)[: top_k.max()]
    max_k = np.ones(len(unique_queries), np.int64)
    np.maximum.at(max_k, inverse, np.minimum(top_k, len(fallback_ids)))
    for query_slice in arrays.weighted_slices(max_k, _JOB_HITS):
        request = sc.broadcast(
            (unique_queries[query_slice], max_k[query_slice], np.packbits(used))
        )
        hits = map_batches(
            shards, partial(_search_partition, request), "bucket long, hits binary"
        )
        query_ids, doc_ids, scores = _merge_top_hits(hits, max_k[query_slice])
        request.destroy()
        split_indices = np.searchsorted(
            query_ids, np.arange(1, len(max_k[query_slice]))
        )
        matches += zip(
            np.split(doc_ids, split_indices), np.split(scores, split_indices)
        )
    return [_pad_hits(*matches[i], fallback_ids[:k]) for i, k in zip(inverse, top_k)]


def prune_used_documents(shards: DataFrame, used: np.ndarray, folder: str) -> DataFrame:
    """Return a copy of the shards, stored under `folder`, without postings for used documents."""
    used_bitmap = shards.sparkSession.sparkContext.broadcast(np.packbits(used))
    prune_batches = partial(_prune_shard_batches, used_bitmap)
    pruned_shards = map_batches(
        coalesce_to_cores(shards), prune_batches, "first long, index binary"
    )
    stored_shards = store(pruned_shards, "unused", folder, **UNCOMPRESSED_WRITE_OPTIONS)
    used_bitmap.destroy()
    return stored_shards


def _prune_shard_batches(used: Broadcast, batches: Batches) -> Batches:
    unused = np.unpackbits(used.value) == 0
    for shards in _iter_shard_batches(batches, unused):
        for doc_offset, index, _ in shards:
            index.retain(unused[doc_offset : doc_offset + index.documents])
            yield pa.record_batch(
                {"first": [doc_offset], "index": [pickle.dumps(index)]}
            )


def _pad_hits(
    documents: np.ndarray, scores: np.ndarray, fallback_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `len(fallback_ids)` hits, truncating or padding with zero-score fallback documents."""
    if len(documents) < len(fallback_ids):
        padding = np.setdiff1d(fallback_ids, documents, assume_unique=True)
        documents = np.append(documents, padding)
        scores = np.append(scores, np.zeros(len(padding)))
    return documents[: len(fallback_ids)], scores[: len(fallback_ids)]


def _merge_top_hits(hits: DataFrame, top_k: np.ndarray) -> Hits:
    """Merge per-task hits by query bucket in Spark and collect each query's top k."""

    def merge_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        top_hits = _select_top_hits(_deserialize_hits(bucket), top_k)
        return pa.table({"bucket": key, "hits": [pickle.dumps(top_hits)]})

    max_hits = int(top_k.sum()) * hits.sparkSession.sparkContext.defaultParallelism
    merged = hits.groupBy("bucket").applyInArrow(merge_bucket, hits.schema)
    merged = merged.coalesce(-(-max_hits // _MERGED_HITS))
    return _deserialize_hits(collect_as_arrow(merged).sort_by("bucket"))


def _search_partition(request: Broadcast, batches: Batches) -> Batches:
    """Search a partition's shards and yield the top hits as one row per query bucket."""
    queries, top_k, used = request.value
    hits, thresholds = _joined(), np.ones(len(queries), np.int64)
    for shards in _iter_shard_batches(batches, np.unpackbits(used) == 0):
        for query_ids, doc_ids in _iter_candidates(shards, queries, top_k, thresholds):
            hits = _select_top_hits(
                _joined(hits, *_score_candidates(shards, queries, query_ids, doc_ids)),
                top_k,
            )
    for bucket, query_slice in enumerate(arrays.weighted_slices(top_k, _BUCKET_HITS)):
        hit_slice = slice(
            *np.searchsorted(
                hits[0], np.array([query_slice.start, query_slice.stop], np.int32)
            )
        )
        serialized = pickle.dumps([column[hit_slice] for column in hits])
        yield pa.record_batch({"bucket": [bucket], "hits": [serialized]})


def _iter_shard_batches(batches: Batches, unused: np.ndarray) -> Iterator[list[Shard]]:
    """Yield shards that contain unused documents, in batches of about `_HELD_BYTES`."""
    shards, buffered_bytes = [], 0
    for row in (row for batch in batches for row in batch.to_struct_array()):
        doc_offset = row["first"].as_py()
        serialized = row["index"].as_buffer()
        index = pickle.loads(serialized)
        if len(
            documents := np.flatnonzero(
                unused[doc_offset : doc_offset + index.documents]
            )
        ):
            shards.append((doc_offset, index, documents))
            buffered_bytes += serialized.size
        if buffered_bytes >= _HELD_BYTES:
            yield shards
            shards.clear()
            buffered_bytes = 0
    if shards:
        yield shards


def _iter_candidates(
    shards: list[Shard], queries: np.ndarray, top_k: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs whose estimates meet `thresholds`, which are raised in place."""
    pending = []
    num_added = 0
    num_requested = top_k.sum()
    error_bound = score_error_bound(queries)
    for query_ids, doc_ids, estimates in estimate_tile_scores(
        shards, queries, thresholds
    ):
        flat_indices = _sparse_flatnonzero(
            _filter_by_threshold(estimates, query_ids, top_k, thresholds, error_bound)
        )
        row = flat_indices // estimates.shape[1]
        column = flat_indices - row * estimates.shape[1]
        pending.append(
            (
                query_ids.astype(np.int32)[row],
                doc_ids[column],
                estimates.take(flat_indices),
            )
        )
        if (num_added := num_added + len(flat_indices)) >= num_requested:
            pending = [_raise_thresholds(pending, top_k, thresholds, error_bound)]
            num_added = 0
            if len(pending[0][0]) > num_requested + _HELD_TIES:
                yield pending.pop()[:2]
    if pending:
        yield _raise_thresholds(pending, top_k, thresholds, error_bound)[:2]


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` for a sparse boolean mask whose size is a multiple of eight."""
    words = mask.ravel().view(np.uint64)
    word_indices = np.flatnonzero(words != 0)
    byte_indices = np.flatnonzero(words[word_indices].view(bool))
    return word_indices[byte_indices >> 3] << 3 | byte_indices & 7


def _filter_by_threshold(
    estimates: np.ndarray,
    query_ids: np.ndarray,
    top_k: np.ndarray,
    thresholds: np.ndarray,
    error_bound: int,
) -> np.ndarray:
    """Return a mask of estimates meeting `thresholds`, first raised in place if too many pass."""
    mask = estimates >= thresholds[query_ids, None].astype(estimates.dtype)
    if np.count_nonzero(mask) > 2 * len(query_ids):
        (overfull_rows,) = np.nonzero(
            np.bitwise_count(mask.view(np.uint64)).sum(1) > top_k[query_ids]
        )
        row_query_ids = query_ids[overfull_rows]
        row_estimates = estimates[overfull_rows].astype(np.int32)
        kth_estimates = np.sort(row_estimates)[
            np.arange(len(row_query_ids)), -top_k[row_query_ids]
        ]
        thresholds[row_query_ids] = np.maximum(
            thresholds[row_query_ids], kth_estimates - error_bound
        )
        mask[overfull_rows] = row_estimates >= thresholds[row_query_ids, None].astype(
            np.int32
        )
    return mask


def _raise_thresholds(
    pending: list[Hits], top_k: np.ndarray, thresholds: np.ndarray, error_bound: int
) -> Hits:
    """Raise each threshold to the k-th best estimate minus `error_bound` and drop hits below it.

    Pruning is safe because at least k documents have a higher exact score than any dropped hit.
    """
    query_ids, doc_ids, estimates = (np.concatenate(column) for column in zip(*pending))
    pending.clear()
    stride = int(estimates.max(initial=0)) + 1
    key_dtype = np.int32 if len(top_k) * stride < 1 << 31 else np.int64
    sort_keys = query_ids * key_dtype(stride) + estimates
    sort_keys.sort()
    offsets = np.searchsorted(
        sort_keys, np.arange(len(top_k) + 1, dtype=key_dtype) * stride
    )
    (filled_queries,) = np.nonzero(np.diff(offsets) >= top_k)
    thresholds[filled_queries] = np.maximum(
        thresholds[filled_queries],
        sort_keys[offsets[filled_queries + 1] - top_k[filled_queries]] % stride
        - error_bound,
    )
    keep_indices = np.flatnonzero(
        estimates >= thresholds.astype(estimates.dtype).take(query_ids)
    )
    return (
        query_ids.take(keep_indices),
        doc_ids.take(keep_indices),
        estimates.take(keep_indices),
    )


def _score_candidates(
    shards: list[Shard], queries: np.ndarray, query_ids: np.ndarray, doc_ids: np.ndarray
) -> Iterator[Hits]:
    """Yield candidate pairs with their exact scores, one shard at a time."""
    pair_keys = np.sort(doc_ids * len(queries) + query_ids)
    doc_ids = pair_keys // len(queries)
    query_ids = pair_keys - doc_ids * len(queries)
    for doc_offset, index, _ in shards:
        shard_slice = slice(
            *np.searchsorted(doc_ids, [doc_offset, doc_offset + index.documents])
        )
        scores = index.pair_scores(
            queries, query_ids[shard_slice], doc_ids[shard_slice] - doc_offset
        )
        yield query_ids[shard_slice].astype(np.int32), doc_ids[shard_slice], scores


def _select_top_hits(hits: Hits, top_k: np.ndarray) -> Hits:
    """Return each query's `top_k` hits, sorted by query and then by descending score."""
    query_ids, doc_ids, scores = hits
    counts = np.bincount(query_ids, minlength=len(top_k))
    top_positions = arrays.concat_ranges(
        arrays.lengths_to_offsets(counts)[:-1], np.minimum(counts, top_k)
    )
    doc_order = arrays.stable_argsort(doc_ids)
    top_indices = doc_order.take(
        arrays.grouped_argsort(query_ids.take(doc_order), -scores.take(doc_order)).take(
            top_positions
        )
    )
    return (
        query_ids.take(top_indices),
        doc_ids.take(top_indices),
        scores.take(top_indices),
    )


def _joined(*parts: Hits) -> Hits:
    empty_hits = (np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))
    return tuple(np.concatenate(column) for column in zip(empty_hits, *parts))


def _deserialize_hits(rows: pa.Table) -> Hits:
    return _joined(*(pickle.loads(part.as_buffer()) for part in rows["hits"]))
