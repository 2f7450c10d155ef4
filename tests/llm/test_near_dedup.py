import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, sort_array

from ridetally.execution import configured
from ridetally.llm.components import connected_components
from ridetally.llm.near_dedup import cluster_near_duplicates
from ridetally.llm.runtime import store
from ridetally.llm.sketches import Sketcher
from tests.llm.support import random_text, table, with_conflicting_columns, split_words
from tests.support import values

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles_of(text: str | None) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingles = {doc_id: shingles_of(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(clusters[n]), n == min(clusters[n])) for n in shingles
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_transitive_and_near_threshold_clusters_match_brute_force(spark):
    rng = random.Random(3)
    words = random_text(1, 400).split()
    chain = [" ".join(words[start : start + 74]) for start in (*range(0, 200, 10), 201)]
    variants = [
        apply_random_edits(random_text(2, 120), rng.randint(2, 3), rng)
        for _ in range(80)
    ]
    long_text = random_text(3, 30_000)
    texts = [
        *chain,
        *variants,
        *variants[:3],
        long_text,
        apply_random_edits(long_text, 800, rng),
        long_text[:140_000],
    ]
    texts += [
        f"{random_text(4, 64)} {random_text(100 + n_extra, n_extra)}"
        for n_extra in (0, 20, *range(21, 40))
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(table(spark, rows), block_load=8000)
    assert values(clusters_df, *RESULT_COLUMNS) == brute_force(rows)


def test_handles_null_blank_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (4, "One two"),
        (5, "one\tTWO"),
    ]
    rows += [(None, "one two"), (None, "alone"), (6, "É"), (7, "é"), (7, "one two")]
    docs = with_conflicting_columns(
        table(spark, rows), "component_id", "kept", "node", "n_shingles"
    )
    assert values(cluster_near_duplicates(docs), *RESULT_COLUMNS) == [
        (None, 1, None, True),
        (None, 1, 4, False),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        *[(4, 1, 4, True)] * 2,
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 4, False),
        (7, 1, 7, True),
    ]


def test_empty_input(spark):
    assert values(cluster_near_duplicates(table(spark, [])), *RESULT_COLUMNS) == []


@pytest.mark.parametrize(
    "shift, similarity, spread", [(50, 0.75, 0.035), (5, 345 / 355, 0.013)]
)
def test_odd_sketches_are_unbiased_with_lower_variance_for_similar_pairs(
    shift, similarity, spread
):
    sketcher = Sketcher()
    word_lists = [random_text(seed, 354 + shift).split() for seed in range(300)]

    def build_sketches(window: slice) -> np.ndarray:
        texts = pa.array([" ".join(words[window]) for words in word_lists])
        return sketcher.odd_sketches(sketcher.minhash(*sketcher.shingle_sets(texts)))

    estimates = sketcher.similarity(
        build_sketches(slice(354)), build_sketches(slice(shift, None))
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.006)
    assert estimates.std() < spread
    assert estimates.min() > sketcher.least_estimate()


def test_connected_components_with_edges_split_across_tasks(spark, out_dir):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, -n) for n in range(2, 100)]
        + [(500, 500)]
    )
    labels_df = connected_components(
        table(spark, edges, "a long, b long"), out_dir, links_per_task=60
    )
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == [
        ([*range(-99, 0)],),
        ([*range(201)],),
        ([500],),
    ]


def count_shuffled_text_rows(plan) -> int:
    """Count the shuffle records written by an executed plan's exchanges with a `text` column."""
    children = plan.children()
    descendant_rows = sum(
        count_shuffled_text_rows(children.apply(n)) for n in range(children.size())
    )
    if plan.nodeName() == "Exchange" and "text" in list(plan.schema().fieldNames()):
        return descendant_rows + plan.metrics().apply("shuffleRecordsWritten").value()
    return descendant_rows


def test_only_texts_that_share_a_bucket_are_shuffled(spark):
    texts = [random_text(n, 60) for n in range(200)]
    rows = list(enumerate([*texts, *(f"{text} more" for text in texts[:3])]))
    no_auto_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    docs = store(table(spark, rows), "documents")
    shuffled_row_counts = []

    def store_spy(df, purpose, *args):
        if purpose == "full-sets":
            with configured(spark, no_auto_broadcast_conf):
                df.collect()
            shuffled_row_counts.append(
                count_shuffled_text_rows(df._jdf.queryExecution().executedPlan())
            )
        return store(df, purpose, *args)

    with patch("ridetally.llm.near_dedup.store", store_spy):
        clusters_df = cluster_near_duplicates(docs)
    assert values(clusters_df, *RESULT_COLUMNS) == brute_force(rows)
    assert shuffled_row_counts == [6]
