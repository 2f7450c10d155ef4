"""Language identification using a byte-level recurrent network."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    greatest,
    lit,
    pmod,
    row_number,
    substring,
    when,
)

from ridetally.llm import arrays
from ridetally.llm.columns import text_hash, text_or_empty
from ridetally.llm.gru import ByteNetwork, train
from ridetally.llm.runtime import add_text_columns

UNDETERMINED = "und"
SEGMENT_BYTES = 128
_SEGMENTS_PER_BATCH = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Network size, sampling limits and training hyperparameters.

    The sample has up to `documents_per_language` documents per language and `max_documents` in
    total, each cropped to a random excerpt of `excerpt_chars`. More languages need more `hidden` units.
    """

    hidden: int = 8
    documents_per_language: int = 800
    max_documents: int = 20_000
    excerpt_chars: int = 1000
    steps: int = 300
    batch_sequences: int = 96
    sequence_bytes: int = 48
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each output class."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def document_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all of its bytes.

        Texts are split into segments of `SEGMENT_BYTES`, which gives each byte enough context and
        allows texts of different lengths to be batched together.
        """
        data, offsets = _to_lowercase_bytes(texts)
        lengths = np.diff(offsets)
        segment_counts = -(-lengths // SEGMENT_BYTES)
        doc_indices = arrays.lengths_to_segment_ids(segment_counts)
        starts = offsets[doc_indices] + SEGMENT_BYTES * arrays.concat_ranges(
            0, segment_counts
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(doc_indices), _SEGMENTS_PER_BATCH):
            batch = slice(batch_start, batch_start + _SEGMENTS_PER_BATCH)
            byte_ids, mask = _build_padded_segments(
                data, starts[batch], offsets[doc_indices[batch] + 1], SEGMENT_BYTES
            )
            np.add.at(
                totals,
                doc_indices[batch],
                (self.network.probabilities(byte_ids) * mask).sum(axis=1).T,
            )
        return totals / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's most likely language and its probability, or `und` and 0 if empty."""
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            probabilities[:, 1:] = self.document_probabilities(texts)
        labels = pa.array([UNDETERMINED, *self.languages])
        return [
            labels.take(probabilities.argmax(axis=1)),
            pa.array(probabilities.max(axis=1).clip(0, 1)),
        ]


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on a bounded sample of `text` and `lang`, drawing each language with equal probability.

    Rows with a null `lang` or no letters are ignored. If no rows remain, the model has no languages
    and predicts `und` for every text. Sampling is based on text hashes, so the same rows produce
    the same model regardless of partitioning.
    """
    sample = _sample_training_data(labelled_df, config)
    languages, lang_counts = np.unique(
        np.array(sample["lang"].to_pylist(), str), return_counts=True
    )
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.initial(config.hidden, len(languages), rng)
    if len(languages):
        batches = _iter_training_batches(
            sample["excerpt"].combine_chunks(), lang_counts, config, rng
        )
        train(
            network, batches, np.linspace(config.learning_rate, 0, config.steps, False)
        )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, using only the text and without a shuffle.

    Texts that are null or have no letters get `und` and 0. Ties are broken alphabetically by
    language. Long texts are processed in full, duplicate rows get identical results, and empty
    input yields empty output. Existing `lang_pred` and `score` columns are overwritten.
    """
    valid_text = when(_has_letter(), col("text"))
    return add_text_columns(
        docs, valid_text, model.predict, "lang_pred string, score double"
    )


def held_out(num_folds: int = 5) -> Column:
    """Return whether a document's id hashes to the test fold. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_training_data(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return excerpts sorted by language, downsampling frequent languages before ranking rows."""
    valid_df = labelled_df.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    lang_counts_df = valid_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    with_counts_df = valid_df.join(
        broadcast(lang_counts_df.limit(config.max_documents)), "lang"
    )
    is_candidate = pmod("draw", "count") < 4 * config.documents_per_language
    candidates_df = with_counts_df.withColumn("draw", text_hash()).filter(
        is_candidate & _has_letter()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    max_offset = greatest(F.length("text") - config.excerpt_chars, lit(0))
    start = (pmod("draw", max_offset + 1) + 1).cast("int")
    sample_df = (
        candidates_df.withColumn(
            "excerpt", substring("text", start, config.excerpt_chars)
        )
        .select("lang", "excerpt", rank.alias("rank"))
        .filter(col("rank") <= config.documents_per_language)
        .orderBy("rank", "lang")
        .limit(config.max_documents)
    )
    return sample_df.toArrow().sort_by("lang")


def _iter_training_batches(
    excerpts: pa.Array,
    lang_counts: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    data, offsets = _to_lowercase_bytes(excerpts)
    lang_offsets = arrays.lengths_to_offsets(lang_counts)
    while True:
        labels = rng.integers(len(lang_counts), size=config.batch_sequences)
        rows = rng.integers(lang_offsets[labels], lang_offsets[labels + 1])
        max_starts = np.maximum(
            offsets[rows + 1] - config.sequence_bytes, offsets[rows]
        )
        starts = rng.integers(offsets[rows], max_starts, endpoint=True)
        byte_ids, mask = _build_padded_segments(
            data, starts, offsets[rows + 1], config.sequence_bytes
        )
        yield byte_ids, labels, mask


def _to_lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return arrays.unpack_binary_array(pc.ascii_lower(texts))


def _build_padded_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return space-padded byte segments, one per column, and a mask of non-padding positions."""
    positions = starts + np.arange(length)[:, None]
    mask = positions < ends
    return np.where(mask, data.take(positions, mode="clip"), ord(" ")), mask
