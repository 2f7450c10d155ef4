import math
import os
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridetally.llm import arrays
from ridetally.llm.bm25 import (
    K1,
    POSTING_COLUMNS,
    B,
    CorpusStatistics,
    ShardIndex,
    build_posting_columns,
)
from ridetally.llm.neighbours import best_unused
from ridetally.llm.packing import PackingConfig, assemble_sequences, pack_documents
from ridetally.llm.runtime import store
from ridetally.llm.tokens import Vocabulary
from tests.llm.support import (
    physical_plan,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def reference_token_ids(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(file):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], file))
    fragments = [*"ab Z.,'!1\n\t\xa0\u0301Σİ😀\x1c\0", "'s", "'LL", "the "]
    fragments += ["<|endoftext|>", "<|startoftext|>"]
    texts = [
        "".join(random.Random(size).choices(fragments, k=size)) for size in range(300)
    ]
    for _ in range(2):
        token_ids, offsets = vocabulary.encode(pa.array(texts))
        actual = [chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])]
        assert actual == reference_token_ids(vocabulary, texts)


def test_chunks_reconstruct_documents_and_fill_sequences(spark, vocabulary):
    texts = [
        None,
        "",
        random_text(0, 20_000),
        *(random_text(n, n) for n in range(1, 120)),
    ]
    docs = with_conflicting_columns(
        table(spark, list(enumerate(texts))), "tokens", "shard", "length", "draw"
    )
    config = PackingConfig(sequence_tokens=64, shard_tokens=9000)
    chunks = pack_documents(docs, vocabulary, config).collect()

    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, 4 * chunk.length) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(chunk.ids),
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert tokens_by_doc == dict(enumerate(reference_token_ids(vocabulary, texts)))
    shard_ids = {sequence_id >> 32 for sequence_id in sequence_lengths}
    assert max(sequence_lengths.values()) == 64 and len(shard_ids) > 2
    assert sum(length < 64 for length in sequence_lengths.values()) <= len(shard_ids)
    assert set(pack_documents(docs.coalesce(1), vocabulary, config).collect()) == set(
        chunks
    )


def test_documents_on_same_topic_share_a_sequence(spark, vocabulary):
    topics = ["cat dog horse cow", "red green blue yellow", "one two three four"]
    rows = [
        (n, " ".join(random.Random(n).sample(topics[n % 3].split(), 3)))
        for n in range(12)
    ]
    chunks_df = pack_documents(
        table(spark, rows), vocabulary, PackingConfig(sequence_tokens=16)
    )
    sequence_topics = {
        (sequence_id, n % 3)
        for sequence_id, n in values(chunks_df, "sequence_id", "doc_id")
    }
    assert sequence_topics == {(0, 0), (1, 1), (2, 2)}


def test_neighbours_are_top_scoring_unused_documents_across_shards(spark, vocabulary):
    words = "cat dog horse cow red green blue yellow one two three four".split()
    texts = [" ".join(random.Random(n).choices(words, k=1 + n % 4)) for n in range(70)]
    docs = table(spark, list(enumerate(texts)))
    chunks_df = pack_documents(
        docs, vocabulary, PackingConfig(sequence_tokens=80, shard_tokens=600)
    )
    placements = values(chunks_df, "sequence_id", "offset", "doc_id", "score")

    token_ids, offsets = vocabulary.encode(pa.array(texts))
    terms = [
        term
        for document in reference_token_ids(vocabulary, texts)
        for term in set(document)
    ]
    corpus = CorpusStatistics.of(
        np.bincount(terms, minlength=vocabulary.size), 70, len(token_ids)
    )
    full_index = ShardIndex(token_ids, offsets, corpus)
    unused_ids = set(range(70))
    for _, offset, doc_id, score in placements:
        if offset == 0:
            scores = full_index.scores(doc_id, query_terms=25)
        else:
            assert doc_id == min(
                unused_ids, key=lambda candidate: (-scores[candidate], candidate)
            )
            assert score == pytest.approx(scores[doc_id])
        unused_ids.discard(doc_id)
    assert not unused_ids


@pytest.mark.parametrize("extra, length, padding", [([], 8, 0), ([(2, None)], 9, 2039)])
def test_duplicate_rows_are_all_packed_and_padded(
    spark, vocabulary, extra, length, padding
):
    docs = table(spark, [(1, "cat"), (1, "cat"), (1, "dog"), (None, "cat"), *extra])
    (sequence,) = assemble_sequences(pack_documents(docs, vocabulary)).collect()
    assert (sequence.length, sequence.padding) == (length, padding)
    assert sequence.ids[4 * length - 4 :] == b"\1\0\0\0" + bytes(4 * padding)


def test_empty_input(spark, vocabulary):
    assert pack_documents(table(spark, []), vocabulary).collect() == []


def test_index_scores_match_bm25_formula():
    documents = [
        random.Random(size).choices(range(30), k=size) for size in range(1, 40)
    ]
    doc_frequencies = np.array(
        [sum(term in document for document in documents) for term in range(30)]
    )
    token_ids = np.concatenate(documents).astype(np.uint16)
    offsets = arrays.lengths_to_offsets(np.arange(1, 40))
    index = ShardIndex(
        token_ids, offsets, CorpusStatistics.of(doc_frequencies, 39, len(token_ids))
    )

    def score_term(term: int, document: list) -> float:
        idf = math.log(40 / (doc_frequencies[term] + 0.5))
        tf = document.count(term)
        return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(document) / 20))

    expected = [
        sum(score_term(term, document) for term in set(documents[9]))
        for document in documents
    ]
    assert index.scores(9, query_terms=25) == pytest.approx(expected)


def test_each_token_is_packed_once_when_chains_contend_for_duplicates(
    spark, vocabulary
):
    docs = table(spark, [(n, "cat dog horse cow") for n in range(700)])
    chunks_df = pack_documents(
        docs, vocabulary, PackingConfig(sequence_tokens=8, shard_tokens=9000)
    )
    rows = chunks_df.collect()
    source_positions = sorted(
        (row.doc_id, row.start + n) for row in rows for n in range(row.length)
    )
    assert source_positions == [(doc_id, n) for doc_id in range(700) for n in range(5)]
    packed_positions = {
        (row.sequence_id, row.offset + n) for row in rows for n in range(row.length)
    }
    assert (
        sorted(Counter(sequence_id for sequence_id, _ in packed_positions).values())
        == [4] + [8] * 437
    )


def test_sharding_uses_one_shuffle_regardless_of_document_ids(
    spark, vocabulary, capsys
):
    doc_ids = [None, 3, -(2**63), 3, None, 2**63 - 1, 0, 3]
    docs = table(
        spark, [(doc_id, random_text(n, 5)) for n, doc_id in enumerate(doc_ids)] * 2
    )
    with patch("ridetally.llm.packing.store", wraps=store) as store_spy:
        chunks = pack_documents(
            docs, vocabulary, PackingConfig(shard_tokens=200)
        ).collect()
    assert Counter(chunks) == Counter(pack_documents(docs, vocabulary).collect())
    (index_df,) = (
        call.args[0] for call in store_spy.call_args_list if call.args[1] == "index"
    )
    assert physical_plan(index_df, capsys).count("Exchange") == 1


def test_search_index_shrinks_as_documents_are_packed(spark, vocabulary):
    words = random_text(0, 60).split()
    index_sizes = []
    docs = table(
        spark, [(n, " ".join(random.Random(n).sample(words, 30))) for n in range(60)]
    )

    def best_unused_spy(shards, *args):
        index_sizes.append(shards.selectExpr("sum(length(index))").first()[0])
        return best_unused(shards, *args)

    with patch("ridetally.llm.packing.best_unused", best_unused_spy):
        chunks = pack_documents(
            docs, vocabulary, PackingConfig(512, shard_tokens=4000)
        ).collect()
    assert index_sizes[-1] < 0.75 * index_sizes[0]
    assert Counter(chunks) == Counter(
        pack_documents(docs, vocabulary, PackingConfig(512)).collect()
    )


def test_index_is_built_without_rescanning_tokens(spark, vocabulary, capsys):
    with patch("ridetally.llm.packing.store", wraps=store) as store_spy:
        pack_documents(table(spark, [(1, "cat dog")]), vocabulary)
    (index_df,) = (
        call.args[0] for call in store_spy.call_args_list if call.args[1] == "index"
    )
    assert "tokens#" not in physical_plan(index_df, capsys)


def test_term_frequencies_above_uint8_are_exact_in_stored_and_pruned_postings():
    counts = np.array([254, 255, 1, 256, 70_000, 300])
    token_ids = np.concatenate([[0] * count + [1] for count in counts]).astype(
        np.uint16
    )
    corpus = CorpusStatistics.of(np.array([6, 6]), 6, len(token_ids))
    postings = pa.table(
        build_posting_columns(token_ids, arrays.lengths_to_offsets(counts + 1), 2),
        POSTING_COLUMNS,
    )
    index = ShardIndex.of_postings(postings, token_ids.dtype, corpus)
    length_norm = K1 * (1 - B + B * (counts + 1) / corpus.mean_length)
    expected = corpus.idf[0] * counts * (K1 + 1) / (counts + length_norm)
    for retain_mask in (counts > 0, counts != 255, counts > 256):
        index.retain(retain_mask)
        doc_ids = np.flatnonzero(retain_mask)
        scores = index.pair_scores(np.array([[0]]), np.zeros_like(doc_ids), doc_ids)
        assert scores.tolist() == expected[retain_mask].tolist()
