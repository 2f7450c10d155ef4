"""Tests for the tokenizer's fast path for simple words. All texts are synthetic."""

import json
import random
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridetally.llm import tokens
from ridetally.llm.tokens import Vocabulary


def assert_ids_match_tokenizer(vocabulary: Vocabulary, *batches: list[str]) -> None:
    encoder = tokens._CachingEncoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for texts in batches:
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            chunk.tolist() for chunk in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_only_complex_words_fall_back_to_full_tokenizer():
    encoder_cls = tokens._CachingEncoder
    with patch.object(
        encoder_cls, "_learn", autospec=True, side_effect=encoder_cls._learn
    ) as learn_spy:
        assert_ids_match_tokenizer(
            Vocabulary.load(), ["Bikes, it's RIDDEN?! ... café a.b 42"]
        )
    words = [
        word for call in learn_spy.call_args_list for word in call.args[1].to_pylist()
    ]
    assert words == ["it's", "café", "a.b", "42"]


def test_mixed_simple_and_complex_words_match_tokenizer_after_cache_eviction():
    rng = random.Random(0)
    alphabet = "abcXYZthe  .,;:!?'1éK\n"
    batches = [
        ["".join(rng.choices(alphabet, k=n)) for n in range(300)] for _ in range(3)
    ]
    with patch.object(tokens, "_REMEMBERED_WORDS", 2000):
        assert_ids_match_tokenizer(Vocabulary.load(), [""], *batches, batches[0], [" "])


def test_supports_case_sensitive_tokenizer():
    vocabulary = Vocabulary.load()
    definition = json.dumps(json.loads(vocabulary.definition) | {"normalizer": None})
    assert_ids_match_tokenizer(
        replace(vocabulary, definition=definition), ["Bikes, RIDDEN"]
    )


def test_matches_added_token_inside_simple_word():
    vocabulary = Vocabulary.load()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.add_tokens(["iddenq"])
    extended = replace(
        vocabulary, definition=tokenizer.to_str(), size=vocabulary.size + 1
    )
    assert_ids_match_tokenizer(extended, ["Bikes riddenquickly."])


def test_word_is_encoded_once_regardless_of_case_and_trailing_punctuation():
    encoder_cls = tokens._CachingEncoder
    with patch.object(
        encoder_cls, "_learn", autospec=True, side_effect=encoder_cls._learn
    ) as learn_spy:
        assert_ids_match_tokenizer(
            Vocabulary.load(), ["Été, été. ÉTÉ"], ["(été) été)* Été"]
        )
    words = [
        word for call in learn_spy.call_args_list for word in call.args[1].to_pylist()
    ]
    assert words == ["été", "(été)"]


def test_latin_characters_match_tokenizer_at_any_position_in_word():
    templates = [
        "{0}",
        "{0}{0}",
        "{0}ab",
        "Ab{0}",
        "a{0}b.",
        "ab{0}!",
        "ab<{0}",
        "É{0}s",
    ]
    texts = [
        template.format(chr(code_point))
        for code_point in range(0x370)
        for template in templates
    ]
    special_token_texts = ["a<|endoftext|>", "<|ENDOFTEXT|>", "a<| endoftext|>"]
    assert_ids_match_tokenizer(Vocabulary.load(), texts, special_token_texts)
