"""Turning texts into token ids with a tokenizer file of the `tokenizers` library."""

import json
import os
import re
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, normalizers

from ridetally.llm import arrays

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_CALL = 500
_PROBE_TEXT = " It's  12 o'clock,\tand\r\n\nall\x0bis\x0cwell . . 3 4 é "
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_SIMPLE_WORD_PATTERN = f"^[{_LETTERS}]*[{re.escape(_PUNCTUATION)}]*$"
# What the tokenizer's model gets just as it is.
_PLAIN_PART_PATTERN = f"^(?:[a-z]*|[{re.escape(_PUNCTUATION)}]*)$"
# These steps do nothing to a simple word but lower-case it, part its letters from its marks, and
# respell the bytes that are not ASCII.
_EXPECTED_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_EXPECTED_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_LEVEL_TRANSLATION = {
    ord(letter): normalizers.ByteLevel().normalize_str(letter) for letter in _LETTERS
}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition. It travels with the tasks, so only the caller needs the file."""

    definition: str
    size: int
    end_id: int

    @classmethod
    def load(
        cls, path: str | None = None, end_id: int = END_OF_DOCUMENT
    ) -> "Vocabulary":
        """Read a tokenizer file, by default `DEFAULT_FILE` in the folder `TOKENIZER_DIR`."""
        file = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text(encoding="utf-8")
        size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
        return cls(definition, size, end_id)

    @property
    def id_type(self) -> np.dtype:
        """The narrowest type that holds every id."""
        return np.min_scalar_type(self.size - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each text followed by `end_id`, and their bounds."""
        ids, bounds = _get_encoder(self).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _CachingEncoder:
    """Encodes each distinct word only once, if the tokenizer ignores the space between words.

    Simple words are remembered without their capitals, and apart from their closing marks. When the
    memory of words is full, its later half is forgotten. Frequent words come early.
    """

    def __init__(self, vocabulary: Vocabulary):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = vocabulary.id_type
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.binary())
        self.by_word = np.array_equal(
            self._plain([_PROBE_TEXT])[0], self._plain(_PROBE_TEXT.split())[0]
        )
        self.has_shortcut = _supports_simple_word_fast_path(
            json.loads(vocabulary.definition)
        )
        if self.by_word:
            # No word holds a line feed, so as a token of its own it can end each word in a call.
            self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            ids, bounds = self._plain(texts.to_pylist())
            return ids.astype(self.id_type), bounds
        words, word_bounds = _split_after_whitespace(texts)
        numbered = words.dictionary_encode()
        bare = pc.ascii_rtrim_whitespace(numbered.dictionary)
        packed = self._by_parts(bare).take(numbered.indices)
        _, offsets, content = packed.buffers()
        bounds = np.frombuffer(offsets, np.int32)[word_bounds] // self.id_type.itemsize
        return np.frombuffer(content or b"", self.id_type, bounds[-1]), bounds.astype(
            np.int64
        )

    def _by_parts(self, words: pa.Array) -> pa.Array:
        """The ids of each word as bytes. A simple word has those of its letters and its marks."""
        rest = pc.utf8_ltrim(words, _LETTERS)
        simple = pc.and_(
            pc.equal(pc.ascii_ltrim(rest, _PUNCTUATION), ""), self.has_shortcut
        )
        stems = pc.if_else(
            simple, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        marks = pc.if_else(simple, rest, "")
        parts = pa.concat_arrays([stems, marks]).dictionary_encode()
        ids = self._recall(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _recall(self, distinct: pa.Array) -> pa.Array:
        """The ids of each word as bytes, encoding only the words that are new."""
        if len(self.words) > _REMEMBERED_WORDS:
            half = _REMEMBERED_WORDS // 2
            self.words, self.word_ids = self.words[:half], self.word_ids[:half]
        wanted = pc.index_in(self.words, distinct)
        places = np.full(len(distinct), -1)
        places[wanted.drop_null().to_numpy()] = pc.indices_nonzero(
            wanted.is_valid()
        ).to_numpy()
        unknown = np.flatnonzero(places < 0)
        matches = pc.match_substring_regex(distinct.take(unknown), _PLAIN_PART_PATTERN)
        simple = matches.to_numpy(zero_copy_only=False) & self.has_shortcut
        unknown = (unknown[simple], unknown[~simple])
        learned = []
        for learn, new in zip(
            (self._learn_simple, self._learn), map(distinct.take, unknown)
        ):
            starts = range(0, len(new), _WORDS_PER_CALL)
            learned += (learn(new[start : start + _WORDS_PER_CALL]) for start in starts)
        order = np.concatenate(unknown)
        places[order] = len(self.words) + np.arange(len(order))
        self.word_ids = pa.concat_arrays([self.word_ids, *learned])
        self.words = pa.concat_arrays([self.words, distinct.take(order)])
        return self.word_ids.take(places)

    def _learn_simple(self, words: pa.Array) -> pa.Array:
        """Hand letters or marks straight to the model, which costs less than the steps before."""
        found = list(
            map(self.tokenizer.model.tokenize, words.to_numpy(zero_copy_only=False))
        )
        ids = np.array([token.id for tokens in found for token in tokens], self.id_type)
        return arrays.binary_array(
            ids, arrays.lengths_to_offsets(list(map(len, found)))
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode what the model cannot take as it is. Small letters only need to be respelled."""
        small = pc.and_(
            pc.equal(pc.utf8_ltrim(words, _LETTERS.lower()), ""), self.has_shortcut
        )
        stems = words.filter(small).to_numpy(zero_copy_only=False)
        respelled = pa.array(
            [stem.translate(_BYTE_LEVEL_TRANSLATION) for stem in stems], pa.string()
        )
        ids = [
            self._learn_simple(respelled),
            self._learn_any(words.filter(pc.invert(small))),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(pc.array_sort_indices(small, "descending"))
        )

    def _learn_any(self, words: pa.Array) -> pa.Array:
        ids, _ = self._plain(
            ["\n".join(["", *words.to_numpy(zero_copy_only=False), ""])]
        )
        is_end = ids == self.tokenizer.token_to_id("\n")
        bounds = np.flatnonzero(is_end) - np.arange(len(words) + 1)
        return arrays.binary_array(ids[~is_end].astype(self.id_type), bounds)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = (
            self.tokenizer.encode_batch_fast([t], add_special_tokens=False)
            for t in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for (encoding,) in encoded]
        return np.concatenate(ids), arrays.lengths_to_offsets(
            [len(part) for part in ids]
        )


def _split_after_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut after each ASCII white space, without copying them, and the pieces' bounds."""
    content, bounds = arrays.unpack_binary_array(texts)
    is_cut = np.empty(len(content) + 1, bool)
    np.logical_or(
        content == 0x20, content - np.uint8(0x09) <= 0x0D - 0x09, out=is_cut[1:]
    )
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    return arrays.binary_array(content, cuts).view(pa.string()), np.searchsorted(
        cuts, bounds
    )


def _supports_simple_word_fast_path(definition: dict) -> bool:
    """Whether a tokenizer has just those steps, and no added token that a simple word can hold."""
    added = (token["content"] for token in definition.get("added_tokens", []))
    return (
        definition.get("normalizer")
        == {"type": "Sequence", "normalizers": _EXPECTED_NORMALIZERS}
        and definition.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _EXPECTED_PRE_TOKENIZERS}
        and not any(re.match(_SIMPLE_WORD_PATTERN, token) for token in added)
    )


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)
