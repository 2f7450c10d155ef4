"""A single shard of a BM25 index over token IDs.

Postings are stored by document (a forward index), so a search reads only the documents it needs.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from ridetally.llm import arrays

# Standard BM25 parameters: term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75
# Score estimates use quantised weights. The maximum possible weight maps to this many steps.
QUANTIZATION_STEPS = 2048
# Array elements processed per block, sized to fit in the CPU cache.
BLOCK_CELLS = 1 << 18
# Each posting stores its count in one byte. Counts at or above this value are stored separately.
_LARGE_COUNT = 255
# The binary columns that hold a document's postings.
POSTING_COLUMNS = ("terms", "counts", "large_counts")


@dataclass(frozen=True)
class CorpusStatistics:
    """Statistics shared by all shards: inverse document frequencies and mean document length."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, n_docs: int, n_tokens: int
    ) -> "CorpusStatistics":
        """Compute the statistics from per-term document frequencies and corpus totals."""
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf, n_tokens / max(n_docs, 1))


def term_counts(
    token_ids: np.ndarray, offsets: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document, term and count of each distinct pair, sorted by document and term."""
    bases = (np.arange(len(offsets)) * n_terms).astype(
        np.min_scalar_type(len(offsets) * n_terms)
    )
    pair_keys = np.repeat(bases[:-1], np.diff(offsets)) + token_ids
    pair_keys.sort()
    starts = arrays.run_starts(pair_keys)
    docs = arrays.lengths_to_segment_ids(np.diff(np.searchsorted(starts, offsets)))
    terms = (pair_keys[starts] - bases[docs]).astype(token_ids.dtype)
    return docs, terms, np.diff(starts, append=len(pair_keys))


def build_posting_columns(
    token_ids: np.ndarray, offsets: np.ndarray, n_terms: int
) -> list[pa.Array]:
    """Encode token IDs as `POSTING_COLUMNS`, a compact form sufficient to build the index."""
    docs, terms, counts = term_counts(token_ids, offsets, n_terms)
    offsets = np.searchsorted(docs, np.arange(len(offsets)))
    clipped, large_postings, large = _encode_counts(counts)
    columns = (
        (terms, offsets),
        (clipped, offsets),
        (large, np.searchsorted(large_postings, offsets)),
    )
    return [arrays.binary_array(*column) for column in columns]


def _weight(idf: np.ndarray, tf: np.ndarray, length_norm: np.ndarray) -> np.ndarray:
    weight = idf * tf
    weight *= K1 + 1
    weight /= tf + length_norm
    return weight


def _encode_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the counts clipped to one byte, plus the indices and values of the large counts."""
    large_idx = np.flatnonzero(counts >= _LARGE_COUNT)
    return (
        np.minimum(counts, _LARGE_COUNT).astype(np.uint8),
        large_idx,
        counts[large_idx].astype(np.int64),
    )


class ShardIndex:
    """Postings for one shard of documents, weighted with corpus-wide statistics.

    `likeness` is a sort key that orders documents by dominant term (count times rarity), then length.
    """

    def __init__(
        self,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        stats: CorpusStatistics,
        counts: np.ndarray | None = None,
    ):
        """`token_ids` holds each document's tokens or, with `counts`, its sorted distinct terms."""
        self.documents = len(offsets) - 1
        self._absent = len(stats.idf)
        if counts is None:
            docs, token_ids, counts = term_counts(token_ids, offsets, self._absent)
            offsets = np.searchsorted(docs, np.arange(len(offsets)))
        lengths = np.diff(arrays.lengths_to_offsets(counts)[offsets])
        self._terms = np.flatnonzero(np.bincount(token_ids)).astype(token_ids.dtype)
        self._idf = stats.idf[self._terms]
        self._step = stats.idf.max() * (K1 + 1) / QUANTIZATION_STEPS
        self._damping = K1 * (1 - B + B * lengths / stats.mean_length)
        self._bounds, self._posted_rows = offsets, self._rows(token_ids)
        self._posted_counts, self._large_postings, self._large_counts = _encode_counts(
            counts
        )
        rarity_pct = np.rint(-100 * np.expm1(-stats.idf)).astype(np.int64)
        term_keys = np.append(
            counts * rarity_pct.take(token_ids) * self._absent + token_ids, 0
        )
        self.likeness = (
            np.maximum.reduceat(term_keys, offsets[:-1]) % self._absent << 32 | lengths
        )

    @classmethod
    def of_postings(
        cls, table: pa.Table, id_dtype: np.dtype, stats: CorpusStatistics
    ) -> "ShardIndex":
        """Build an index from a table that contains `POSTING_COLUMNS`."""
        terms, clipped, large = (
            table[name].combine_chunks() for name in POSTING_COLUMNS
        )
        counts = arrays.unpack_binary_array(clipped)[0].astype(np.int64)
        counts[counts == _LARGE_COUNT] = arrays.unpack_binary_array(large, np.int64)[0]
        return cls(*arrays.unpack_binary_array(terms, id_dtype), stats, counts)

    def retain(self, keep_mask: np.ndarray) -> None:
        """Drop the postings of documents outside `keep_mask`. Document indices are unchanged."""
        postings, _ = self._postings(np.flatnonzero(keep_mask))
        self._bounds = arrays.lengths_to_offsets(np.diff(self._bounds) * keep_mask)
        self._posted_rows = self._posted_rows[postings]
        counts = self._counts(postings, np.int64)
        self._posted_counts, self._large_postings, self._large_counts = _encode_counts(
            counts
        )

    def queries(self, query_terms: int) -> np.ndarray:
        """Return a row of top-weighted terms per document, padded with an out-of-vocabulary ID."""
        term_idx = self._posted_rows
        length_norm = self._damping.repeat(np.diff(self._bounds))
        weights = _weight(
            self._idf.take(term_idx),
            self._counts(np.arange(len(term_idx)), float),
            length_norm,
        )
        shape = (self.documents, query_terms)
        queries = np.full(shape, self._absent, np.min_scalar_type(self._absent))
        lengths = np.diff(self._bounds)
        order = arrays.grouped_argsort(arrays.lengths_to_segment_ids(lengths), weights)
        query_lengths = np.minimum(lengths, query_terms)
        top_idx = order[
            arrays.concat_ranges(self._bounds[1:] - query_lengths, query_lengths)
        ]
        queries[np.arange(query_terms) < query_lengths[:, None]] = self._terms[
            term_idx[top_idx]
        ]
        return queries

    def steps(self, docs: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each posting's index in `terms` and quantised weight, and postings per document.

        Terms not in `terms` get index `len(terms)`. Weights are rounded up to whole steps.
        """
        postings, lengths = self._postings(docs)
        term_idx = self._posted_rows.take(postings).astype(np.intp)
        weights = self._counts(postings, np.float32)
        weights /= weights + self._damping[docs].astype(np.float32).repeat(lengths)
        weights *= (self._idf * (K1 + 1) / self._step).astype(np.float32).take(term_idx)
        lookup = np.full(self._absent + 1, len(terms), np.uint32)
        lookup[terms] = np.arange(len(terms))
        return (
            lookup[self._terms].take(term_idx),
            weights.astype(np.uint16) + 1,
            lengths,
        )

    def pair_scores(
        self, queries: np.ndarray, query_idx: np.ndarray, doc_idx: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each (query, document) pair. `doc_idx` must be ascending."""
        term_idx = self._rows(queries)
        scores = np.empty(len(query_idx))
        offsets = np.append(arrays.run_starts(doc_idx), len(doc_idx))
        width = len(self._terms) + 1
        block_size = max(1, BLOCK_CELLS // (8 * term_idx.shape[1]))
        dtype = np.min_scalar_type(self._large_counts.max(initial=0))
        height = max(1, 2 * BLOCK_CELLS // width)
        idf = np.append(self._idf, 0)
        tf_table = np.zeros(min(len(offsets), height) * width, dtype)
        for tile_start in range(0, len(offsets) - 1, height):
            tile = offsets[tile_start : tile_start + height + 1]
            postings, lengths = self._postings(doc_idx[tile[:-1]])
            bases = np.arange(len(lengths)) * width
            tf_table.fill(0)
            flat_idx = bases.repeat(lengths) + self._posted_rows.take(postings)
            tf_table[flat_idx] = self._counts(postings, dtype)
            bases, pairs = bases.repeat(np.diff(tile)), slice(tile[0], tile[-1])
            for block in (
                slice(i, i + block_size) for i in range(0, len(bases), block_size)
            ):
                block_terms = term_idx.take(query_idx[pairs][block], axis=0).T.astype(
                    np.intp, order="C"
                )
                tf = tf_table.take(block_terms + bases[block]).astype(float)
                weights = _weight(
                    idf.take(block_terms), tf, self._damping[doc_idx[pairs][block]]
                )
                # Sum term by term so floating-point rounding does not depend on the block shape.
                scores[pairs][block] = reduce(np.add, weights)
        return scores

    def scores(self, seed_doc: int, query_terms: int) -> np.ndarray:
        """Score every document against a query of the seed document's top-weighted terms."""
        docs = np.arange(self.documents)
        return self.pair_scores(
            self.queries(query_terms), np.full_like(docs, seed_doc), docs
        )

    def _rows(self, terms: np.ndarray) -> np.ndarray:
        """Map term IDs to shard-local indices. Missing terms map to `len(self._terms)`."""
        n_terms = len(self._terms)
        lookup = np.full(self._absent + 1, n_terms, np.min_scalar_type(n_terms))
        lookup[self._terms] = np.arange(n_terms)
        return lookup.take(terms)

    def _postings(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting indices of `docs` and the number of postings per document."""
        starts = self._bounds[docs]
        lengths = self._bounds[1:][docs] - starts
        return arrays.concat_ranges(starts, lengths), lengths

    def _counts(self, postings: np.ndarray, dtype: type) -> np.ndarray:
        clipped = self._posted_counts.take(postings)
        counts = clipped.astype(dtype)
        large_idx = np.flatnonzero(clipped == _LARGE_COUNT)
        counts[large_idx] = self._large_counts[
            np.searchsorted(self._large_postings, postings[large_idx])
        ]
        return counts
