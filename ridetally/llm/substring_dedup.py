"""Substring deduplication using Rabin-Karp hashes of sliding word windows.

Each window gets two independent hashes. One selects the shuffle partition, and only the other
(64 bits) is shuffled. A false match requires both to collide, so with a few million windows per
partition the false positive rate is about 1 in 10 ** 13 windows, regardless of corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    rank,
    sort_array,
    struct,
    zip_with,
)

from ridetally.llm import arrays
from ridetally.llm.columns import DOC_KEY_COL, document_key, text_hash, text_or_empty
from ridetally.llm.runtime import (
    SLICE_BYTES,
    Batches,
    map_batches,
    get_shuffle_partitions,
    store,
    ship_package,
)

WINDOW_WORDS = 20
_HASH_BASE = 0x9E3779B97F4A7C15
_PARTITION_HASH_BASE = 0xD6E8FEB86659FD93
_HASH_BATCH_BYTES = 4 << 20
_BLOCK_SCHEMA = (
    "partition int, settled boolean, digest array<long>, "
    "doc_id array<long>, text_hash array<long>, start array<int>"
)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a window of `window` words that has an earlier occurrence.

    Occurrences are ordered by document id (nulls first), then text hash, then word position. Rows
    with the same id and text count as one document and are not deduplicated against each other.
    Duplicates are detected on the original text, before any removal. Nothing is removed from a
    text shorter than one window.

    Adds `removed_spans` (maximal half-open intervals of word positions, `start` to `stop`),
    `n_words`, `n_removed` and `kept_text` (the remaining words joined by single spaces), replacing
    any existing columns with those names. Null or empty texts have no words, long texts are not
    truncated, and empty input returns an empty DataFrame.
    """
    spans = find_removal_intervals(docs, window).select(
        document_key(col("text_hash")).alias(DOC_KEY_COL), "removed_spans"
    )
    ship_package(docs.sparkSession)
    remove_udf = arrow_udf(
        _remove_spans_batched, "n_words long, n_removed long, kept_text string"
    )
    return (
        docs.drop("removed_spans")
        .withColumn(DOC_KEY_COL, document_key())
        .join(store(spans, "repeated-spans"), DOC_KEY_COL, "left")
        .withColumn("removed_spans", coalesce("removed_spans", array()))
        .withColumn(
            "_llm_cut",
            remove_udf.asNondeterministic()(text_or_empty(), "removed_spans"),
        )
        .withColumns(
            {name: col("_llm_cut")[name] for name in remove_udf.returnType.names}
        )
        .drop(DOC_KEY_COL, "_llm_cut")
    )


def find_removal_intervals(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Merge overlapping or adjacent duplicate windows into spans.

    Returns `doc_id`, `text_hash` and `removed_spans`.
    """
    starts = col("starts")

    def boundary_starts(offset: int) -> Column:
        def has_gap(start: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get(starts, index + offset) - start) > window, lit(True)
            )

        return F.filter(starts, has_gap)

    def build_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + window).alias("stop"))

    return (
        _find_duplicate_windows(docs, window)
        .groupBy("text_hash", "doc_id")
        .agg(sort_array(collect_list("start")).alias("starts"))
        .withColumn(
            "removed_spans",
            zip_with(boundary_starts(-1), boundary_starts(1), build_span),
        )
        .drop("starts")
    )


def _find_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the windows that have at least one earlier occurrence.

    Windows are shuffled as arrays, which takes half the space of one row per window. Texts are
    sorted first so that partition assignment is deterministic across task retries.
    """
    partitions = get_shuffle_partitions(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        text_or_empty().alias("text"),
    ).sortWithinPartitions("doc_id", "text_hash")
    blocks = map_batches(
        texts, partial(_iter_window_blocks, window, partitions), _BLOCK_SCHEMA
    )
    windows = blocks.repartitionById(partitions, "partition").select(
        "partition",
        "settled",
        inline(arrays_zip("digest", "doc_id", "text_hash", "start")),
    )
    by_digest = Window.partitionBy("digest", "partition", "settled")
    n_earlier = rank().over(by_digest.orderBy("doc_id", "text_hash", "start")) - 1
    ranked = windows.withColumn("earlier", n_earlier)
    duplicates = ranked.filter(col("settled") | (col("earlier") > 0))
    return duplicates.select("doc_id", "text_hash", "start")


def _iter_window_blocks(window: int, partitions: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"], _HASH_BATCH_BYTES):
            yield _hash_windows(_deduplicate_rows(batch[chunk]), window, partitions)


def _deduplicate_rows(docs: pa.RecordBatch) -> pa.RecordBatch:
    has_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    keys = (
        has_id,
        docs["doc_id"].fill_null(0).to_numpy(),
        docs["text_hash"].to_numpy(),
    )
    return docs.take(arrays.run_starts(*keys))


def _hash_windows(docs: pa.RecordBatch, window: int, partitions: int) -> pa.RecordBatch:
    """Hash every window in a batch of documents and group them into blocks by partition.

    Duplicates within the batch are flagged as `settled` and partitioned by their source document
    instead of their window hash, so that very frequent passages do not cause partition skew.
    """
    words, offsets = arrays.split_words(docs["text"])
    word_hashes = arrays.hash_words(words)
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    doc_idx = arrays.lengths_to_segment_ids(counts)
    first_word = arrays.concat_ranges(offsets[:-1], counts)
    start = (first_word - offsets[doc_idx]).astype(np.int32)
    digest = arrays.rabin_karp(word_hashes, first_word, window, _HASH_BASE).view(
        np.int64
    )
    partition_key = (
        arrays.rabin_karp(word_hashes, first_word, window, _PARTITION_HASH_BASE) >> 32
    ).view(np.int64)

    by_digest = np.argsort(digest)
    is_duplicate = np.ones(len(digest), bool)
    is_duplicate[
        np.minimum.reduceat(by_digest, arrays.run_starts(digest[by_digest]))
    ] = False
    partition_key[is_duplicate] = docs["text_hash"].to_numpy()[doc_idx[is_duplicate]]
    partition_key[is_duplicate] ^= (
        docs["doc_id"].fill_null(0).to_numpy()[doc_idx[is_duplicate]]
    )
    digest[is_duplicate] = partition_key[is_duplicate]

    block_ids = (partition_key % partitions * 2 + is_duplicate).astype(
        np.min_scalar_type(2 * partitions)
    )
    order = np.argsort(block_ids, kind="stable")
    block_starts = arrays.run_starts(block_ids[order])
    partition, duplicate_flag = np.divmod(
        block_ids[order[block_starts]].astype(np.int32), 2
    )
    doc_keys = docs.select(["doc_id", "text_hash"]).take(doc_idx[order])
    fields = dict(zip(doc_keys.schema.names, doc_keys.columns))
    fields = {"digest": digest[order], **fields, "start": start[order]}
    block_offsets = np.append(block_starts, len(order))
    list_columns = {
        name: arrays.list_array(field, block_offsets) for name, field in fields.items()
    }
    return pa.record_batch(
        {"partition": partition, "settled": duplicate_flag > 0, **list_columns}
    )


def _remove_spans_batched(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = arrays.text_slices(texts, SLICE_BYTES)
    return pa.concat_arrays(
        [_remove_spans(texts[chunk], spans[chunk]) for chunk in chunks]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, offsets = arrays.split_words(texts)
    start, stop = (field.to_numpy() for field in spans.flatten().flatten())
    doc_idx = arrays.lengths_to_segment_ids(spans.value_lengths().to_numpy())
    keep_mask = np.ones(len(words), bool)
    keep_mask[arrays.concat_ranges(offsets[doc_idx] + start, stop - start)] = False
    kept_offsets = arrays.lengths_to_offsets(keep_mask)[offsets]
    kept_text = pc.binary_join(
        arrays.list_array(words.filter(keep_mask), kept_offsets), " "
    )
    columns = [np.diff(offsets), np.diff(offsets - kept_offsets), kept_text]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])
