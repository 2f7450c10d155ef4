import random

import pytest

from ridetally.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import random_text, table, with_conflicting_columns, split_words
from tests.support import values


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), kept_text))
    return results


@pytest.mark.parametrize("window, partitions", [(4, 1), (4, 7), (20, 3)])
def test_matches_brute_force(spark, window, partitions):
    rng = random.Random(window)
    long_text = random_text(1, 30_000)
    fragments = ["a ", "b\n", "A\t", "ü  ", "\xa0 ", "c\x0b"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(60)]
    rows = list(
        enumerate(
            [None, " ", long_text, *texts, f"x {long_text[-700:]} y", "ha " * 500],
            start=-5,
        )
    )
    deduped_df = remove_repeated_passages(
        table(spark, rows, partitions=partitions), window
    )
    assert values(
        deduped_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == brute_force(rows, window)


@pytest.mark.parametrize("partitions", [1, 5])
def test_handles_null_and_duplicate_ids_and_merges_adjacent_spans(spark, partitions):
    rows = [
        (None, "a b"),
        (-1, "a b"),
        (2, "c d"),
        (2, "c d"),
        (2, "e f"),
        (3, "a b c d x e f"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, partitions=partitions), "removed_spans", "text_hash"
    )
    deduped_df = remove_repeated_passages(docs, window=2)
    assert values(deduped_df, "doc_id", "kept_text", "removed_spans") == [
        (None, "a b", []),
        (-1, "", [(0, 2)]),
        (2, "c d", []),
        (2, "c d", []),
        (2, "e f", []),
        (3, "x", [(0, 4), (5, 7)]),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text(spark, rows):
    deduped_df = remove_repeated_passages(table(spark, rows))
    assert values(deduped_df, "n_words", "kept_text") == [(0, "")] * len(rows)
