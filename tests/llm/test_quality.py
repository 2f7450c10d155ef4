import random
from collections import Counter

from ridetally.llm.quality import (
    STATISTICS,
    QualityThresholds,
    apply_quality_rules,
    remove_frequent_lines,
    with_text_statistics,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    assert_no_python_udfs_or_cross_joins,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import values

TEXT_WITH_HOST_SCHEMA = f"{TEXT_SCHEMA}, host string"


def brute_force_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b\n",
        "a\t",
        "😀# ",
        "\xa0\x0b",
        "\r\n",
        "<>\x0c",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in [*range(40), 100_000]]
    rows = list(enumerate([None, "a a a", "a a a a", "ab c d a bc d", *texts]))
    actual = values(with_text_statistics(table(spark, rows)), "doc_id", *STATISTICS)
    assert actual == [(doc_id, *brute_force_statistics(text)) for doc_id, text in rows]


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark, capsys):
    footer = random_text(0, 60)
    duplicate_text = random_text(9, 50)
    rows = [
        (1, f"{random_text(1, 70)}\n\n{footer} 1", None),
        (2, f"  {footer.upper()}\t 22\r\n{random_text(2, 70)}", None),
        (3, f"{random_text(3, 20)}\n{footer} 3", None),
        (3, f"{random_text(3, 20)}\n{footer} 3", None),
        (None, f"{footer} 4\n{footer} 4", None),
        (5, f"{random_text(5, 20)}\n{footer} 5", "elsewhere"),
        (6, None, None),
        (7, random_text(7, 49), None),
        *((doc_id, duplicate_text, None) for doc_id in range(10, 15)),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, TEXT_WITH_HOST_SCHEMA), "kept", "line", "n_words"
    )
    result_df = apply_quality_rules(docs)

    assert values(
        result_df, "doc_id", "clean_text", "n_removed_lines", "depleted", "kept"
    ) == [
        (None, "", 2, True, False),
        (1, f"{random_text(1, 70)}\n", 1, False, True),
        (2, random_text(2, 70), 1, False, True),
        *[(3, random_text(3, 20), 1, True, False)] * 2,
        (5, rows[5][1], 0, False, True),
        (6, "", 0, False, False),
        (7, random_text(7, 49), 0, False, False),
        *((doc_id, duplicate_text, 0, False, True) for doc_id in range(10, 15)),
    ]
    assert_no_python_udfs_or_cross_joins(result_df, capsys)


def test_keeps_line_at_frequency_threshold(spark):
    rows = [
        (n, f"{random_text(n, 3)}\n{'twice' if n < 2 else 'thrice'}", "h")
        for n in range(5)
    ]
    thresholds = QualityThresholds(max_line_documents=2, max_line_share=1.0)
    cleaned_df = remove_frequent_lines(
        table(spark, rows, TEXT_WITH_HOST_SCHEMA), limits=thresholds
    )
    assert values(cleaned_df, "doc_id", "removed_chars") == [
        (0, 0),
        (1, 0),
        (2, 6),
        (3, 6),
        (4, 6),
    ]


def test_empty_input(spark):
    assert apply_quality_rules(table(spark, [], TEXT_WITH_HOST_SCHEMA)).collect() == []
