import random
import zlib

import numpy as np
import pytest

from ridetally.llm.gru import ByteNetwork
from ridetally.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from ridetally.llm.queries import predicted_languages, read_documents
from tests.llm.support import TEXT_SCHEMA, table, with_conflicting_columns
from tests.support import values

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"


def synthetic_language_text(direction: int, seed: int, n_words: int = 40) -> str:
    """Generate text in one of two synthetic languages that differ only in letter order."""
    starts = random.Random(seed).choices(range(5), k=n_words)
    return " ".join(
        "".join("abcde"[(s + direction * n) % 5] for n in range(6)) for s in starts
    )


@pytest.fixture(scope="module")
def model(spark):
    directions = {"up": 1, "down": -1}
    rows = [
        (n, synthetic_language_text(direction, n), lang)
        for n in range(20)
        for lang, direction in directions.items()
    ]
    rows += [
        (None, None, "void"),
        (50, "123", "digits"),
        (51, synthetic_language_text(1, 51), None),
    ]
    return fit_language_model(
        table(spark, rows, LABELLED_SCHEMA),
        TrainingConfig(steps=120, sequence_bytes=24),
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(weights.astype(float) for weights in ByteNetwork.initial(3, 4, rng))
    )
    batch = (
        rng.integers(256, size=(7, 5)),
        rng.integers(4, size=5),
        rng.random((7, 5)) < 0.8,
    )
    loss, grads = network.gradients(*batch)
    for name, weights in network._asdict().items():
        delta = 1e-7 * rng.normal(size=weights.shape)
        perturbed_loss, _ = network._replace(**{name: weights + delta}).gradients(
            *batch
        )
        assert perturbed_loss - loss == pytest.approx(
            (getattr(grads, name) * delta).sum(), rel=1e-3
        )


def test_held_out_accuracy(spark, sample_dir):
    labelled_df = read_documents(spark, sample_dir)
    predictions_df = predicted_languages(spark, sample_dir).join(labelled_df, "doc_id")
    rows = values(predictions_df, "doc_id", "held_out", "lang", "lang_pred")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean(
            [lang == lang_pred for _, held_out, lang, lang_pred in rows if held_out]
        )
        > 0.98
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    mixed_text = f"{synthetic_language_text(1, 0, 10_000)} {synthetic_language_text(-1, 0, 30_000)}"
    rows = [
        (None, synthetic_language_text(1, 90)),
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, mixed_text),
        (4, mixed_text),
    ]
    docs_df = with_conflicting_columns(table(spark, rows), "score", "lang_pred", "lang")
    assert model.languages == ("down", "up")
    assert values(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    ) == [
        (None, "up", pytest.approx(1, abs=0.05)),
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
        *[(4, "down", pytest.approx(0.75, abs=0.05))] * 2,
    ]


def test_predicts_undetermined_without_training_labels(spark):
    untrained_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert values(identify_languages(table(spark, [(1, "a")]), untrained_model)) == [
        (1, "a", "und", 0.0)
    ]


def test_handles_empty_input(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
