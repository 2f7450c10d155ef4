"""Queries that run each operator with default settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, inline_outer, sha2

from ridetally.llm.exact_dedup import DigestIndex
from ridetally.llm.html_text import extract_main_text
from ridetally.llm.language import fit_language_model, held_out, identify_languages
from ridetally.llm.licenses import scan_licenses
from ridetally.llm.mixing import compute_capped_weights, mix_sources
from ridetally.llm.near_dedup import cluster_near_duplicates
from ridetally.llm.packing import pack_documents
from ridetally.llm.quality import STATISTICS, apply_quality_rules
from ridetally.llm.substring_dedup import remove_repeated_passages
from ridetally.llm.tokens import Vocabulary
from ridetally.sources.storage import new_temp_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus into a new digest index and return each document's exact-duplicate group."""
    index = DigestIndex(spark, new_temp_path(spark, "digest-index"))
    flagged_docs = index.add(read_documents(spark, data_dir), batch="corpus")
    return flagged_docs.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality flags, using `source` as the host."""
    flagged_docs = apply_quality_rules(read_documents(spark, data_dir), host="source")
    return flagged_docs.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "removed_chars",
        "depleted",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and cleaned text hash."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (5-word shingles, 75% Jaccard threshold)."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix with source weights capped at twice the mean."""
    docs = read_documents(spark, data_dir)
    schedule_cols = ("block", "release", "deadline", "slot", "position", "selected")
    mixed = mix_sources(docs, compute_capped_weights(docs))
    return mixed.select("doc_id", "source", "target_weight", *schedule_cols)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice, or one with null notice fields if a document has none."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    notices = scanned.select(
        "doc_id", col("license").alias("document_license"), inline_outer("notices")
    )
    return notices.withColumns(
        {name: array_join(name, " ") for name in notices.columns[-2:]}
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_pages(spark, data_dir))
    return extracted.select("page_id", "url", "text", "n_chars")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the placement of each chunk."""
    chunks = pack_documents(read_documents(spark, data_dir), Vocabulary.load(tokenizer))
    return with_checksums(chunks).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed chunk's token ids."""
    trailing_cols = ("doc_tokens", "sequence_id", "offset", "score", "ids")
    return chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *trailing_cols
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
