"""Pack documents into training sequences, grouping similar documents by BM25 score.

The index is sharded by document, and each seed's query fans out to all shards. Sequences form
chains, in which the remainder of a split document seeds the next sequence. Many chains are built at
once, so one index scan serves a batch of seeds. Search cost is O(seeds * documents).
"""

import pickle
from collections import deque
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ridetally.llm import arrays
from ridetally.llm.bm25 import (
    POSTING_COLUMNS,
    CorpusStatistics,
    ShardIndex,
    build_posting_columns,
)
from ridetally.llm.columns import text_hash
from ridetally.llm.neighbours import best_unused, prune_used_documents
from ridetally.llm.runtime import (
    SLICE_BYTES,
    UNCOMPRESSED_WRITE_OPTIONS,
    Batches,
    add_text_columns,
    map_batches,
    coalesce_to_cores,
    store,
)
from ridetally.llm.tokens import Vocabulary
from ridetally.sources.storage import scratch_folder

CHUNK_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, score double"
)
_PLACEMENT_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("document", "start", "length", "sequence_id", "offset")
    ]
    + [("score", pa.float64())]
)
_KEY_COLUMNS = ("doc_id", "draw", "row_no")
_SORT_ORDER = [(name, "ascending") for name in _KEY_COLUMNS]
# Fixed per-document overhead, in tokens, which caps the number of documents in a shard.
_DOCUMENT_COST = 128
_TOKENIZE_BATCH_BYTES = 6 << 20
# Approximate number of searches per chain, and therefore the number of index scans.
_CHAIN_SEARCHES = 32
# Initial number of neighbours fetched per seed. More are fetched if they do not fill the sequence.
_INITIAL_SEARCH_DEPTH = 16
# Compact the index once its unused fraction drops below this, provided that saves a full shard.
_UNUSED_FRACTION = 0.5


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and shard size in tokens, and the number of query terms per seed."""

    sequence_tokens: int = 2048
    shard_tokens: int = 2_000_000
    query_terms: int = 25


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split each document's token ids into chunks and assign each chunk to a sequence.

    A sequence starts with a seed document and is filled with its unused neighbours from the whole
    corpus, by descending score with ties broken by lowest id. A document that does not fit is
    split, and its remainder seeds the next sequence. Once all documents are used, partial sequences
    are merged so that at most one is not full. A null or empty text encodes to just the end token.
    Every row is packed, including duplicates and rows with a null id. A long text spans multiple
    sequences. Other columns are ignored regardless of name, and empty input produces no chunks.
    Shard size does not affect the result.

    Returns rows of `CHUNK_SCHEMA`: `start` is the position in the document, `offset` is the
    position in the sequence, `ids` holds little-endian uint32 token ids, and `score` is the BM25
    score the chunk was selected with (null for a seed or a chunk moved from a partial sequence).
    Sequence ids are unique but not consecutive.
    """
    spark = docs.sparkSession
    id_type = vocabulary.id_type
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("doc_id", text_hash()).alias("draw"),
        "text",
    )
    encode = partial(_tokenize, vocabulary)
    schema = ", ".join(
        [
            "doc_tokens long",
            *(f"{name} binary" for name in ("tokens", *POSTING_COLUMNS)),
        ]
    )
    encoded = add_text_columns(
        texts, col("text"), encode, schema, _TOKENIZE_BATCH_BYTES
    ).drop("text")
    numbered = encoded.withColumn("row_no", monotonically_increasing_id())
    tokenized = store(numbered, "tokens", **UNCOMPRESSED_WRITE_OPTIONS)
    doc_metadata = (
        tokenized.select(*_KEY_COLUMNS, "doc_tokens").toArrow().sort_by(_SORT_ORDER)
    )
    if not len(doc_metadata):
        return spark.createDataFrame([], CHUNK_SCHEMA)
    row_ids = doc_metadata["row_no"].to_numpy()
    lengths = doc_metadata["doc_tokens"].to_numpy()
    doc_frequencies = _compute_document_frequencies(tokenized, vocabulary)
    corpus_stats = CorpusStatistics.of(
        doc_frequencies, len(lengths), int(lengths.sum())
    )

    with scratch_folder(spark, "packing") as temp_dir, ExitStack() as cleanup:
        index = _build_sharded_index(
            tokenized, doc_metadata, id_type, corpus_stats, config
        )
        shards = store(index, "index", temp_dir, **UNCOMPRESSED_WRITE_OPTIONS)
        pickled_queries = (
            shards.select("first", "queries").toArrow().sort_by("first")["queries"]
        )
        queries = np.concatenate(
            [pickle.loads(blob.as_buffer()) for blob in pickled_queries]
        )
        placement_iter = _fill_sequences(
            shards.select("first", "index"), queries, lengths, config, cleanup
        )
        batches = iter(lambda: list(islice(placement_iter, 1 << 16)), [])
        placements = pa.Table.from_struct_array(
            pa.chunked_array(pa.array(b, _PLACEMENT_TYPE) for b in batches)
        )

    placements = placements.set_column(
        0, "row_no", pa.array(row_ids[placements["document"].to_numpy()])
    )
    placement_list = collect_list(struct(*placements.column_names[1:])).alias("places")
    doc_placements = store(
        spark.createDataFrame(placements).groupBy("row_no").agg(placement_list),
        "places",
    )
    id_bytes = np.dtype(id_type).itemsize
    ids = expr(f"substring(tokens, start * {id_bytes} + 1, length * {id_bytes})").alias(
        "ids"
    )
    chunks = (
        tokenized.join(doc_placements, "row_no")
        .select("doc_id", "doc_tokens", "tokens", inline("places"))
        .select(
            "doc_id",
            "start",
            "length",
            ids,
            "doc_tokens",
            "sequence_id",
            "offset",
            "score",
        )
    )
    return map_batches(chunks, partial(_widen_ids, id_type), CHUNK_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, sequence_tokens: int = PackingConfig.sequence_tokens
) -> DataFrame:
    """Concatenate chunks into one row per sequence: `sequence_id`, `length`, `padding` and `ids`.

    A sequence is padded to full length with id 0, unless its length is a power of two.
    """
    chunk_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(chunk_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    length = col("length")
    padding = when(bit_count(length) == 1, 0).otherwise(sequence_tokens - length)
    padded_bytes = (4 * (length + col("padding"))).cast("int")
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), concatenated_ids.alias("ids"))
        .withColumn("padding", padding)
        .select(
            "sequence_id",
            "length",
            "padding",
            rpad("ids", padded_bytes, lit(b"\0")).alias("ids"),
        )
    )


def _tokenize(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
    ids, offsets = vocabulary.encode(texts)
    postings = build_posting_columns(ids, offsets, vocabulary.size)
    return [pa.array(np.diff(offsets)), arrays.binary_array(ids, offsets), *postings]


def _compute_document_frequencies(
    tokenized: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the number of documents in the corpus that contain each term."""
    count_terms = partial(_count_terms, vocabulary.size, vocabulary.id_type)
    terms = coalesce_to_cores(tokenized).select("terms")
    partial_counts = map_batches(terms, count_terms, "term long, documents long")
    counts = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    return np.bincount(
        counts["term"].to_numpy(), counts["documents"].to_numpy(), vocabulary.size
    )


def _count_terms(n_terms: int, id_type: np.dtype, batches: Batches) -> Batches:
    doc_counts = np.zeros(n_terms, np.int64)
    for batch in batches:
        for row_slice in arrays.text_slices(batch["terms"], SLICE_BYTES):
            term_ids, _ = arrays.unpack_binary_array(batch["terms"][row_slice], id_type)
            doc_counts += np.bincount(term_ids, minlength=n_terms)
    (term_ids,) = doc_counts.nonzero()
    yield pa.record_batch({"term": term_ids, "documents": doc_counts[term_ids]})


def _widen_ids(id_type: np.dtype, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in arrays.text_slices(batch["ids"], SLICE_BYTES):
            ids, offsets = arrays.unpack_binary_array(batch["ids"][row_slice], id_type)
            uint32_ids = arrays.binary_array(ids.astype("<u4"), offsets)
            yield batch[row_slice].set_column(
                batch.schema.get_field_index("ids"), "ids", uint32_ids
            )


def _build_sharded_index(
    tokenized: DataFrame,
    doc_metadata: pa.Table,
    id_type: np.dtype,
    corpus_stats: CorpusStatistics,
    config: PackingConfig,
) -> DataFrame:
    """Number documents in `doc_metadata` order and range-partition them into index shards by size.

    Each row's shard is looked up from the boundary keys, so its postings are shuffled only once.
    """
    cumulative_cost = arrays.lengths_to_offsets(
        doc_metadata["doc_tokens"].to_numpy() + _DOCUMENT_COST
    )[:-1]
    shard_starts = arrays.run_starts(cumulative_cost // config.shard_tokens)
    boundary_keys = _build_sort_keys(
        *doc_metadata.select(_KEY_COLUMNS).take(shard_starts).columns
    )

    def find_shard_start(
        doc_id: pa.Array, doc_hash: pa.Array, row_no: pa.Array
    ) -> pa.Array:
        shard = (
            np.searchsorted(
                boundary_keys, _build_sort_keys(doc_id, doc_hash, row_no), "right"
            )
            - 1
        )
        return pa.array(shard_starts[shard])

    def build_shard(shard_docs: pa.Table) -> pa.Table:
        index = ShardIndex.of_postings(
            shard_docs.sort_by(_SORT_ORDER), id_type, corpus_stats
        )
        fields = {"index": index, "queries": index.queries(config.query_terms)}
        pickled = {name: [pickle.dumps(value)] for name, value in fields.items()}
        return pa.table({"first": shard_docs["first"][:1], **pickled})

    shard_start = arrow_udf(find_shard_start, "long")(*_KEY_COLUMNS).alias("first")
    sharded = coalesce_to_cores(tokenized).select(
        shard_start, *_KEY_COLUMNS, *POSTING_COLUMNS
    )
    return sharded.groupBy("first").applyInArrow(
        build_shard, "first long, index binary, queries binary"
    )


def _build_sort_keys(doc_id: pa.Array, *other_keys: pa.Array) -> np.ndarray:
    """Build NumPy records that sort in the same order as the Arrow columns, with null ids last."""
    return np.rec.fromarrays(
        map(np.asarray, (doc_id.is_null(), doc_id.fill_null(0), *other_keys))
    )


class _Chunk(NamedTuple):
    document: int
    start: int
    length: int
    score: float | None


@dataclass
class _SequenceChain:
    """A chain of consecutive sequences that buffers the chunks of the current one."""

    sequence_id: int
    size: int
    depth: int = _INITIAL_SEARCH_DEPTH
    filled: int = 0
    pieces: list[_Chunk] = field(default_factory=list)

    def add(self, chunk: _Chunk) -> Iterator[tuple]:
        """Append a chunk, splitting as needed, and yield the placements of completed sequences."""
        document, start, remaining, score = chunk
        while remaining:
            length = min(remaining, self.size - self.filled)
            self.pieces.append(
                _Chunk(document, start, length, score if self.filled else None)
            )
            start, remaining, self.filled = (
                start + length,
                remaining - length,
                self.filled + length,
            )
            if self.filled == self.size:
                yield from self.close()

    def take(self, max_tokens: int) -> _Chunk:
        """Remove and return up to `max_tokens` tokens from the end of the last chunk."""
        last = self.pieces.pop()
        length = min(max_tokens, last.length)
        if length < last.length:
            self.pieces.append(last._replace(length=last.length - length))
        self.filled -= length
        return _Chunk(last.document, last.start + last.length - length, length, None)

    def close(self) -> Iterator[tuple]:
        """Yield a `_PLACEMENT_TYPE` tuple for each buffered chunk and start the next sequence."""
        offset = 0
        for document, start, length, score in self.pieces:
            yield document, start, length, self.sequence_id, offset, score
            offset += length
        self.sequence_id, self.filled, self.pieces = self.sequence_id + 1, 0, []


def _fill_sequences(
    shards: DataFrame,
    queries: np.ndarray,
    lengths: np.ndarray,
    config: PackingConfig,
    cleanup: ExitStack,
) -> Iterator[tuple]:
    """Fill sequences greedily and yield a `_PLACEMENT_TYPE` tuple for each chunk.

    Chains select documents in turn, skipping those already used. A chain that exhausts its
    neighbours waits for the next search, so it always selects the best currently unused document.
    The index is compacted as documents are used; `cleanup` owns the latest copy's temp directory.
    """
    seq_len = config.sequence_tokens
    # A long document needs only one search, regardless of how many sequences it spans.
    n_chains = -(
        -int(np.minimum(lengths, seq_len).sum()) // (seq_len * _CHAIN_SEARCHES)
    )
    chains = [_SequenceChain(n << 32, seq_len) for n in range(n_chains)]
    used = np.zeros(len(lengths), bool)
    seeds = (document for document in range(len(lengths)) if not used[document])
    indexed_tokens = lengths.sum()
    while True:
        for chain in chains:
            while not chain.pieces and (seed := next(seeds, None)) is not None:
                used[seed] = True
                yield from chain.add(_Chunk(seed, 0, int(lengths[seed]), None))
        if used.all():
            break
        unused_tokens = lengths[~used].sum()
        if unused_tokens < min(
            _UNUSED_FRACTION * indexed_tokens, indexed_tokens - config.shard_tokens
        ):
            with cleanup.pop_all():
                temp_dir = cleanup.enter_context(
                    scratch_folder(shards.sparkSession, "unused")
                )
                shards, indexed_tokens = (
                    prune_used_documents(shards, used, temp_dir),
                    unused_tokens,
                )
        seed_queries = queries[[chain.pieces[0].document for chain in chains]]
        neighbours = best_unused(
            shards, seed_queries, np.array([chain.depth for chain in chains]), used
        )
        for chain, (documents, scores) in zip(chains, neighbours, strict=True):
            sequence_id = chain.sequence_id
            depth_reached = len(documents)
            for rank in np.flatnonzero(~used[documents]).tolist():
                document = int(documents[rank])
                used[document] = True
                yield from chain.add(
                    _Chunk(document, 0, int(lengths[document]), scores[rank])
                )
                if chain.sequence_id != sequence_id:
                    depth_reached = rank
                    break
            chain.depth = max(_INITIAL_SEARCH_DEPTH, 4 * depth_reached)
    yield from _merge_partial_sequences(chains)


def _merge_partial_sequences(chains: list[_SequenceChain]) -> Iterator[tuple]:
    """Merge partial sequences by moving tokens from the shortest into the longest."""
    pending = deque(
        sorted((c for c in chains if c.pieces), key=lambda chain: -chain.filled)
    )
    while len(pending) > 1:
        longest, shortest = pending[0], pending[-1]
        yield from longest.add(shortest.take(longest.size - longest.filled))
        if not longest.pieces:
            pending.popleft()
        if not shortest.pieces:
            pending.pop()
    for chain in pending:
        yield from chain.close()
