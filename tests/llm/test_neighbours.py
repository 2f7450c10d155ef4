import pickle
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ridetally.llm import arrays, estimates, neighbours
from ridetally.llm.bm25 import CorpusStatistics, ShardIndex
from ridetally.llm.runtime import map_batches


def test_hits_emitted_per_query_do_not_grow_with_shard_count(spark):
    cores = spark.sparkContext.defaultParallelism
    n_shards, hit_counts = 3 * cores, []
    corpus = CorpusStatistics.of(np.array([n_shards]), n_shards, n_shards)
    index = pickle.dumps(ShardIndex(np.zeros(1, np.uint16), np.array([0, 1]), corpus))
    shards = (
        spark.range(0, n_shards, 1, n_shards)
        .toDF("first")
        .withColumn("index", lit(index))
    )

    def map_batches_spy(*args):
        hits_df = map_batches(*args)
        hit_counts.append(hits_df.count())
        return hits_df

    query = np.zeros((1, 1), np.uint16)
    used_mask = np.arange(n_shards) == 0
    with patch.object(neighbours, "map_batches", map_batches_spy):
        ((doc_ids, _),) = neighbours.best_unused(
            shards, query, np.array([1]), used_mask
        )
    assert doc_ids.tolist() == [1]
    assert hit_counts == [cores]


def build_indexes(
    documents: list, n_terms: int, shard_size: int
) -> tuple[ShardIndex, pa.Table]:
    """Build a full index and an equivalent table of pickled shards in reverse order."""
    doc_frequencies = np.bincount(
        [t for terms in documents for t in set(terms)], minlength=n_terms
    )
    corpus = CorpusStatistics.of(
        doc_frequencies, len(documents), sum(map(len, documents))
    )

    def build_index(docs: list) -> ShardIndex:
        offsets = arrays.lengths_to_offsets([len(terms) for terms in docs])
        return ShardIndex(np.concatenate(docs).astype(np.uint16), offsets, corpus)

    shard_starts = list(range(0, len(documents), shard_size))[::-1]
    shards = [
        pickle.dumps(build_index(documents[start : start + shard_size]))
        for start in shard_starts
    ]
    return build_index(documents), pa.table({"first": shard_starts, "index": shards})


def test_hits_match_brute_force_scoring(spark):
    rng = np.random.default_rng(0)
    documents = [rng.integers(0, 60, 1 + n % 40) for n in range(800)]
    documents += [[1, 2, 3]] * 300 + [[60], [61], [60, 62]]
    full_index, shards = build_indexes(documents, 63, 150)
    seeds = [5, 39, 39, 400, 900, 1100, 1101, 7]
    depths = np.array([1, 16, 90, 16, 16, 9, 4, 5000])
    used_mask = rng.random(len(documents)) < 0.3
    queries = full_index.queries(25)[seeds]
    unused_ids = np.flatnonzero(~used_mask)
    results = neighbours.best_unused(
        spark.createDataFrame(shards), queries, depths, used_mask
    )
    for seed, depth, (hits, scores) in zip(seeds, depths, results, strict=True):
        all_scores = full_index.scores(seed, 25)
        expected_ids = unused_ids[
            np.argsort(-all_scores[unused_ids], kind="stable")[:depth]
        ]
        assert (hits.tolist(), scores.tolist()) == (
            expected_ids.tolist(),
            all_scores[expected_ids].tolist(),
        )


@pytest.mark.parametrize("held_bytes, held_ties", [(32 << 20, 1 << 18), (1, 0)])
def test_few_pairs_are_scored_exactly_regardless_of_buffer_limits(
    held_bytes, held_ties
):
    rng = np.random.default_rng(1)
    full_index, shards = build_indexes(
        [rng.integers(0, 200, 30 + n % 50) for n in range(4000)], 200, 1100
    )
    request = (
        full_index.queries(25)[:10],
        np.full(10, 16),
        np.packbits(np.zeros(4000, bool)),
    )
    pair_scores_patch = patch.object(
        ShardIndex, "pair_scores", autospec=True, side_effect=ShardIndex.pair_scores
    )
    limits = {"_HELD_BYTES": held_bytes, "_HELD_TIES": held_ties, "_BUCKET_HITS": 50}
    with patch.multiple(neighbours, **limits), pair_scores_patch as pair_scores_spy:
        batches = list(
            neighbours._search_partition(
                SimpleNamespace(value=request), shards.to_batches()
            )
        )
    _, doc_ids, _ = neighbours._deserialize_hits(pa.Table.from_batches(batches))
    expected_ids = [
        np.argsort(-full_index.scores(seed, 25), kind="stable")[:16]
        for seed in range(10)
    ]
    assert doc_ids.tolist() == np.concatenate(expected_ids).tolist()
    assert sum(len(call.args[2]) for call in pair_scores_spy.call_args_list) < 1000


@pytest.mark.parametrize("query_terms", [1, 25, 40])
def test_search_prunes_dissimilar_documents_without_losing_hits(query_terms):
    rng = np.random.default_rng(2)
    topic_terms = [
        50 * (n % 4) + np.append([0] * 9, rng.integers(0, 50, 30))
        for n in range(12_000)
    ]
    documents = [np.append(terms, rng.integers(200, 205, 2)) for terms in topic_terms]
    # Add a near-duplicate of the first seed document that is indexed under a different topic.
    documents.append(np.append(documents[0], [50] * 15))
    full_index, shards = build_indexes(documents, 205, 1100)
    used_mask = np.zeros(len(documents), bool)
    request = (
        full_index.queries(query_terms)[:8],
        np.full(8, 16),
        np.packbits(used_mask),
    )
    with patch.object(estimates, "_sums", wraps=estimates._sums) as sums_spy:
        batches = list(
            neighbours._search_partition(
                SimpleNamespace(value=request), shards.to_batches()
            )
        )
    _, doc_ids, _ = neighbours._deserialize_hits(pa.Table.from_batches(batches))
    expected_ids = [
        np.argsort(-full_index.scores(seed, query_terms), kind="stable")[:16]
        for seed in range(8)
    ]
    assert doc_ids.tolist() == np.concatenate(expected_ids).tolist()
    n_pairs = sum(
        call.args[0].shape[1] * len(call.args[1]) for call in sums_spy.call_args_list
    )
    assert n_pairs < 0.6 * 8 * len(documents)


def test_hits_are_ranked_by_full_precision_score_then_document_id():
    rng = np.random.default_rng(3)
    query_ids = rng.integers(0, 7, 5000, np.int32)
    doc_ids = rng.permutation(5000) << 20
    scores = rng.choice([1e-12, 0.5, 3.0, 170.0], 5000) * (
        1 + rng.integers(0, 3, 5000) * 2.0**-52
    )
    _, ranked_ids, _ = neighbours._select_top_hits(
        (query_ids, doc_ids, scores), np.full(7, 5000)
    )
    assert (
        ranked_ids.tolist()
        == doc_ids[np.lexsort((doc_ids, -scores, query_ids))].tolist()
    )
