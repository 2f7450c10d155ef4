"""Approximate BM25 scoring of a batch of queries against a task's shards.

Similar documents are grouped into tiles, and each tile is inverted into a table with one row per
term. The maximum term weights of a small group of documents give an upper bound on their scores,
so a query can skip low-scoring tiles (block-max pruning). Document order affects only performance.
"""

from collections.abc import Iterator

import numpy as np

from ridetally.llm import arrays
from ridetally.llm.bm25 import BLOCK_CELLS, QUANTIZATION_STEPS, ShardIndex

# A shard's document offset, its index, and the shard-local indices of its unused documents.
Shard = tuple[int, ShardIndex, np.ndarray]
# A tile's documents, and the flat table index and quantised weight of each of their postings.
Tile = tuple[np.ndarray, np.ndarray, np.ndarray]

# Documents per tile (sized to fit in the CPU cache) and per group sharing an upper bound.
_WIDTH, _GROUP = 128, 16
_CACHE_LINE = 64


def score_error_bound(queries: np.ndarray) -> int:
    """Return the margin, in steps, beyond which two estimates rank the same as their exact scores.

    Each term is rounded up by at most one step, and float32 error is under 1/1024 of a step.
    """
    return queries.shape[1] + queries.shape[1] // 512


def estimate_tile_scores(
    shards: list[Shard], queries: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each tile, yield the queries that may reach their threshold, its documents, and scores.

    Scores are quantised, with one zero-padded row per query. A pair scores zero only if it shares
    no terms. The caller may increase `thresholds` in place between tiles.
    """
    is_query_term = np.bincount(queries.ravel()) > 0
    terms = np.flatnonzero(is_query_term)
    rows = arrays.lengths_to_offsets(is_query_term).take(queries)
    dtype = np.min_scalar_type(rows.shape[1] * (QUANTIZATION_STEPS + 1))
    table = _allocate_aligned_rows(len(terms) + 1, dtype)
    buffer = _allocate_aligned_rows(max(BLOCK_CELLS // _WIDTH, rows.shape[1]), dtype)
    for tiles in _tiles(shards, terms):
        upper_bounds = _bounds(tiles, table, rows, buffer)
        table.fill(0)
        for (docs, flat_idx, weights), upper_bound in zip(
            tiles, upper_bounds, strict=True
        ):
            if len(active_queries := np.flatnonzero(upper_bound >= thresholds)):
                flat_idx = flat_idx.astype(np.intp)
                table.ravel()[flat_idx] = weights
                yield active_queries, docs, _sums(
                    table, rows.take(active_queries, axis=0), buffer
                )
                _reset_table(table, flat_idx)


def _tiles(shards: list[Shard], terms: np.ndarray) -> Iterator[list[Tile]]:
    """Yield tiles in batches whose upper bounds fit in one table.

    Tile order is randomised so that every query finds good matches early and raises its threshold.
    """
    order = np.argsort(
        np.concatenate([index.likeness[local_docs] for _, index, local_docs in shards])
    )
    docs = np.concatenate(
        [doc_offset + local_docs for doc_offset, _, local_docs in shards]
    )[order]
    shard_ranks = np.split(
        np.argsort(order), np.cumsum([len(local_docs) for _, _, local_docs in shards])
    )
    starts = np.arange(0, len(order) + _WIDTH, _WIDTH)
    shard_postings = []
    for (_, index, local_docs), ranks in zip(shards, shard_ranks):
        by_rank = np.argsort(ranks)
        rows, weights, lengths = index.steps(local_docs[by_rank], terms)
        flat_idx = rows * _WIDTH + (ranks[by_rank] % _WIDTH).astype(rows.dtype).repeat(
            lengths
        )
        offsets = arrays.lengths_to_offsets(lengths)[
            np.searchsorted(ranks[by_rank], starts)
        ].tolist()
        shard_postings.append((flat_idx, weights, offsets))

    def build_tile(i: int) -> Tile:
        chunks = [
            (flat_idx[indptr[i] : indptr[i + 1]], weights[indptr[i] : indptr[i + 1]])
            for flat_idx, weights, indptr in shard_postings
        ]
        return docs[starts[i] : starts[i + 1]], *map(np.concatenate, zip(*chunks))

    tile_order = np.random.default_rng(0).permutation(len(starts) - 1).tolist()
    for start in range(0, len(tile_order), _GROUP):
        yield [build_tile(i) for i in tile_order[start : start + _GROUP]]


def _bounds(
    tiles: list[Tile], table: np.ndarray, rows: np.ndarray, buffer: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the estimated score for each tile and query. Overwrites `table`."""
    by_tile = table.reshape(len(table), _GROUP, -1)
    for i, (_, flat_idx, weights) in enumerate(tiles):
        max_weights = np.zeros(table.size // _GROUP, weights.dtype)
        np.maximum.at(max_weights, flat_idx // _GROUP, weights)
        by_tile[:, i] = max_weights.reshape(len(table), -1)
    upper_bounds = _sums(table, rows, buffer).ravel()
    while len(upper_bounds) > len(rows) * _GROUP:
        upper_bounds = np.maximum(upper_bounds[::2], upper_bounds[1::2])
    return upper_bounds.reshape(-1, _GROUP).T[: len(tiles)]


def _sums(table: np.ndarray, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """Sum the table rows that `rows` selects for each query."""
    sums = _allocate_aligned_rows(len(rows), table.dtype)
    block_size = len(buffer) // rows.shape[1]
    for start in range(0, len(sums), block_size):
        block = rows[start : start + block_size].T
        gathered = buffer[: block.size].reshape(*block.shape, _WIDTH)
        # Use "clip" because the default mode makes `take` write to a temporary buffer first.
        table.take(block, axis=0, out=gathered, mode="clip")
        np.add.reduce(gathered, out=sums[start : start + block_size], initial=None)
    return sums


def _reset_table(table: np.ndarray, flat_idx: np.ndarray) -> None:
    """Zero the entries at `flat_idx`, or the whole table if they span many of its cache lines."""
    if 4 * _CACHE_LINE * len(flat_idx) < table.nbytes:
        table.ravel()[flat_idx] = 0
    else:
        table.fill(0)


def _allocate_aligned_rows(n_rows: int, kind: np.dtype) -> np.ndarray:
    """Allocate uninitialised rows of tile width, aligned to cache lines for faster access."""
    memory = np.empty(n_rows * _WIDTH + _CACHE_LINE, kind)
    start = -memory.ctypes.data % _CACHE_LINE // kind.itemsize
    return memory[start : start + n_rows * _WIDTH].reshape(n_rows, _WIDTH)
