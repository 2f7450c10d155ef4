"""Document quality rules based on text statistics and per-host boilerplate removal."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from ridetally.llm.columns import (
    DOC_KEY_COL,
    WORD_PATTERN,
    document_key,
    let,
    text_hash,
    text_or_empty,
)
from ridetally.llm.runtime import store
from ridetally.llm.skew import salted_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base quality checks, boilerplate detection and the `depleted` flag.

    A text fails if it has fewer than `min_words` words, or if over `max_repeat_percent` of them are
    in repeated trigrams. A line is boilerplate for a host if it appears in more than
    `max_line_documents` of the host's documents, or in at least `min_line_documents` that make up
    over `max_line_share` of them. A document with removed lines is flagged as `depleted` if it
    retains less than `min_left_share` of its characters or fewer than `min_left_chars`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 50
    min_line_documents: int = 4
    max_line_share: float = 0.01
    min_left_share: float = 0.5
    min_left_chars: int = 100


def apply_quality_rules(
    docs: DataFrame, host: str = "host", limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Flag documents based on their text statistics and the text left after boilerplate removal.

    Adds the columns from `with_text_statistics` and `remove_frequent_lines`, plus `base_failed` and
    `kept`, overwriting existing columns with those names. Null or empty text gets zero counts and
    fails; long text is not truncated. A document exactly at a threshold passes. Rows with null ids
    are evaluated normally, duplicate rows get the same result, and empty input gives empty output.
    """
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    return (
        remove_frequent_lines(with_text_statistics(docs), host, limits)
        .withColumn("base_failed", (col("n_words") < limits.min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns without a shuffle.

    These count words, code points in words, `SYMBOL_PATTERN` matches, non-blank lines that
    duplicate an earlier line, and words in a trigram that occurs more than once in the text.
    """
    text = text_or_empty()
    words = col("_llm_words")
    lines = col("_llm_lines")
    temp_cols = {
        "_llm_words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
        "_llm_lines": F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        ),
    }
    counts = (
        size(words),
        length(concat_ws("", words)),
        regexp_count(text, lit(SYMBOL_PATTERN)),
        size(lines) - size(array_distinct(lines)),
        when(size(words) > 3, let(words, _count_repeated_ngram_words)).otherwise(0),
    )
    output_cols = {name: count.cast("long") for name, count in zip(STATISTICS, counts)}
    return docs.withColumns(temp_cols).withColumns(output_cols).drop(*temp_cols)


def remove_frequent_lines(
    docs: DataFrame, host: str = "host", limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove boilerplate lines that appear in many documents from the same host.

    Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace; blank
    lines are always kept. Documents with identical text count once, so a duplicated page's content
    is not mistaken for boilerplate. Documents with a null host are treated as one host. Only hashes
    are shuffled, unless `clean_text` or other wide columns are read from the result.

    Adds `clean_text`, `n_removed_lines`, `removed_chars` and `depleted`.
    """
    doc_key = document_key(xxhash64(text_hash(), host))
    lines = store(_hash_lines(docs, doc_key, host), "lines")
    boilerplate = store(_find_boilerplate_lines(lines, limits), "boilerplate")
    removals = (
        salted_join(lines, boilerplate, "line", "occurrences", spread_by=DOC_KEY_COL)
        .groupBy(DOC_KEY_COL)
        .agg(collect_set(struct("line_no", "chars")).alias("_llm_removed"))
    )
    keyed_docs = docs.withColumns(
        {DOC_KEY_COL: doc_key, "_llm_chars": length(text_or_empty())}
    )
    joined = keyed_docs.drop("_llm_removed").join(removals, DOC_KEY_COL, "left")

    removed_indices = coalesce(col("_llm_removed.line_no"), array())
    removed_chars = aggregate(
        "_llm_removed.chars", lit(0).cast("long"), lambda acc, n: acc + n
    )
    remaining_chars = col("_llm_chars") - removed_chars
    min_chars = greatest(
        col("_llm_chars") * limits.min_left_share, lit(limits.min_left_chars)
    )
    output_cols = {
        "clean_text": let(
            split(text_or_empty(), "\n"),
            lambda all_lines: _concat_remaining_lines(all_lines, removed_indices),
        ),
        "n_removed_lines": size(removed_indices).cast("long"),
        "removed_chars": coalesce(removed_chars, lit(0)),
        "depleted": coalesce(remaining_chars < min_chars, lit(False)),
    }
    return joined.withColumns(output_cols).drop(
        DOC_KEY_COL, "_llm_chars", "_llm_removed"
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting by hash to avoid quadratic comparisons."""

    def hash_trigram(start: Column) -> Column:
        digest = xxhash64(words[start], words[start + 1], words[start + 2])
        return struct(digest.alias("digest"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def get_word_positions(rank: Column) -> Column:
            return array(
                *(trigrams[rank - lag].start + n for lag in (0, 1) for n in range(3))
            )

        ranks = sequence(lit(1), size(trigrams) - 1)
        duplicate_ranks = F.filter(
            ranks, lambda rank: trigrams[rank].digest == trigrams[rank - 1].digest
        )
        return size(
            array_distinct(flatten(transform(duplicate_ranks, get_word_positions)))
        )

    starts = sequence(lit(0), size(words) - 3)
    return let(sort_array(transform(starts, hash_trigram)), count_covered_words)


def _hash_lines(docs: DataFrame, doc_key: Column, host: str) -> DataFrame:
    """Return one narrow row per non-blank line. `line` hashes its host and normalised text."""
    lines = docs.select(
        doc_key.alias(DOC_KEY_COL),
        xxhash64(host).alias("host"),
        text_hash().alias("document"),
        "text",
    ).select(
        DOC_KEY_COL,
        "host",
        "document",
        posexplode(split("text", "\n")).alias("line_no", "raw"),
    )
    collapsed = trim(regexp_replace(lower("raw"), r"\s{2,}|[\t-\r]", " "))
    normalised = regexp_replace(collapsed, "[0-9]+", "0")
    return lines.filter(col("raw").rlike(WORD_PATTERN)).select(
        DOC_KEY_COL,
        "host",
        "document",
        "line_no",
        length("raw").alias("chars"),
        xxhash64("host", normalised).alias("line"),
    )


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the line hashes that exceed a frequency threshold, with their occurrence counts."""
    doc_count = col("documents")
    candidates = (
        lines.groupBy("host", "line")
        .agg(
            count_distinct("document").alias("documents"),
            F.count("*").alias("occurrences"),
        )
        .filter(doc_count >= min(limits.min_line_documents, limits.max_line_documents))
    )
    host_counts = lines.groupBy("host").agg(
        count_distinct("document").alias("host_documents")
    )
    joined = salted_join(
        candidates,
        store(host_counts, "hosts"),
        "host",
        "host_documents",
        spread_by="line",
    )
    exceeds_host_share = (doc_count >= limits.min_line_documents) & (
        doc_count > limits.max_line_share * col("host_documents")
    )
    boilerplate = joined.filter(
        (doc_count > limits.max_line_documents) | exceeds_host_share
    )
    return boilerplate.select("line", "occurrences")


def _concat_remaining_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
