from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest

from ridetally.llm.mixing import compute_capped_weights, mix_sources, to_integer_weights
from tests.llm.support import (
    TEXT_SCHEMA,
    assert_no_python_udfs_or_cross_joins,
    table,
    with_conflicting_columns,
)
from tests.support import values

TEXT_WITH_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source string"


def corpus(spark, sizes: dict, partitions: int = 3):
    rows = [
        (n, f"text {n}", source) for n, source in enumerate(Counter(sizes).elements())
    ]
    return table(spark, rows, TEXT_WITH_SOURCE_SCHEMA, partitions)


def earliest_deadline_first(weights: dict, block_counts: dict) -> list[tuple]:
    """Return (source, block, release, deadline) for each slot until a source is exhausted."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    scheduled, slots = Counter(), []
    while True:
        next_blocks = [
            (
                name,
                scheduled[name],
                floor(scheduled[name] / share),
                ceil((scheduled[name] + 1) / share),
            )
            for name, share in shares.items()
        ]
        selected = min(
            (block for block in next_blocks if block[2] <= len(slots)),
            key=lambda block: block[3],
        )
        if selected[1] == block_counts[selected[0]]:
            return slots
        slots.append(selected)
        scheduled[selected[0]] += 1
        assert all(
            abs(scheduled[name] - share * len(slots)) < 1
            for name, share in shares.items()
        )


def test_mix_matches_sequential_reference_schedule(spark, capsys):
    weights = {"a": 13, "b": 1, "c": 1, "d": 2}
    sizes = {"a": 600, "b": 40, "c": 90, "d": 70}
    mixed_df = mix_sources(corpus(spark, sizes), weights, block_documents=2)
    columns = ("position", "source", "block", "release", "deadline", "doc_id")
    actual = values(mixed_df.filter("selected"), *columns)

    slots = earliest_deadline_first(
        weights, {name: size // 2 for name, size in sizes.items()}
    )
    assert [row[:-1] for row in actual] == [
        (n, *slots[n // 2]) for n in range(2 * len(slots))
    ]
    rerun_df = mix_sources(
        corpus(spark, sizes, partitions=1), weights, block_documents=2
    )
    assert values(rerun_df.filter("selected"), *columns) == actual
    assert_no_python_udfs_or_cross_joins(mixed_df, capsys)


def test_long_period_schedule_stays_within_one_block_of_targets(spark):
    slot_counts = [1201, 0, 397, 211, 97, 53, 1, 1, 3]
    scheduled = Counter()
    sizes = {str(n): count for n, count in enumerate(slot_counts)}
    mixed_df = mix_sources(corpus(spark, sizes), sizes, block_documents=1)
    for slot, source_id, block in values(
        mixed_df.selectExpr("slot", "int(source) AS stream", "block")
    ):
        assert block == scheduled[source_id]
        scheduled[source_id] += 1
        assert all(
            abs(scheduled[n] - count * (slot + 1) / sum(slot_counts)) < 1
            for n, count in enumerate(slot_counts)
        )
    assert [scheduled[n] for n in range(len(slot_counts))] == slot_counts


def test_follows_weights_exactly_regardless_of_period(spark):
    sizes = {"big": 4001, "rare": 1, **{f"s{n}": 2 + n * n % 97 for n in range(30)}}
    weights = {name: size * 10**18 + 1 for name, size in sizes.items()}
    mixed_df = mix_sources(corpus(spark, sizes), weights, block_documents=1)
    actual = values(
        mixed_df.filter("selected"), "slot", "source", "block", "release", "deadline"
    )
    assert actual == [
        (n, *slot) for n, slot in enumerate(earliest_deadline_first(weights, sizes))
    ]
    assert {row[1] for row in actual} == set(sizes)


def test_size_proportional_weights_select_every_document(spark):
    sizes = {"a": 2000, "b": 1501, "c": 703, "d": 6, None: 1}
    mixed_rows = mix_sources(corpus(spark, sizes), sizes).collect()
    assert all(
        row.selected and row.release <= row.slot < row.deadline for row in mixed_rows
    )
    assert len({row.position for row in mixed_rows}) == sum(sizes.values())


def test_handles_edge_case_rows(spark):
    rows = [(1, "x", "a"), (1, "x", "a"), (None, None, None)]
    rows += [(2, "y" * 10**6, "new"), (3, "", "off")]
    docs_df = with_conflicting_columns(
        table(spark, rows, TEXT_WITH_SOURCE_SCHEMA), "slot", "block", "selected"
    )
    mixed_df = mix_sources(
        docs_df, {"a": 0.2, "off": 0, "absent": 0.6, None: 0.2}, block_documents=1
    )
    actual = values(mixed_df, "slot", "target_weight", "selected", "source")
    assert [row[:3] for row in actual] == [
        (None, 0.0, False),
        *((n, 0.5, True) for n in range(4)),
    ]
    assert [row[3] for row in actual[1::2]] == ["a", "a"]


def test_handles_empty_input(spark):
    docs_df = corpus(spark, {})
    assert mix_sources(docs_df, compute_capped_weights(docs_df)).collect() == []


def test_caps_dominant_source_and_preserves_small_source_weights(spark):
    docs_df = corpus(spark, {"hot": 800, "a": 100, "b": 94, "tiny": 4, None: 2})
    weights = dict(compute_capped_weights(docs_df).collect())
    assert weights == {"hot": 400, "a": 100, "b": 94, "tiny": 4, None: 2}


def test_small_sources_are_not_capped_as_a_group(spark):
    sizes = {"hot": 300, **{f"s{n}": 3 + n % 3 for n in range(250)}}
    docs_df = corpus(spark, sizes)
    cap = Fraction(2 * sum(sizes.values()), len(sizes))
    selected_rows = (
        mix_sources(docs_df, compute_capped_weights(docs_df))
        .filter("selected")
        .collect()
    )
    weights = {name: min(sizes[name], cap) for name in sorted(sizes)}
    slots = earliest_deadline_first(
        weights, {name: ceil(n / 4) for name, n in sizes.items()}
    )
    hot_count = 4 * sum(name == "hot" for name, *_ in slots)
    assert Counter(row.source for row in selected_rows) == {**sizes, "hot": hot_count}
    targets = {
        name: float(weight / sum(weights.values())) for name, weight in weights.items()
    }
    assert {row.source: row.target_weight for row in selected_rows} == pytest.approx(
        targets
    )


def test_converts_weights_to_integers():
    assert to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_weights([10**6, 10**6 + 1, 1]) == [10**6, 10**6 + 1, 1]
    with pytest.raises(ValueError, match="negative"):
        to_integer_weights([1, -1])
