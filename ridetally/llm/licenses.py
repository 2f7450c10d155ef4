"""License notice detection using conditional compression.

The text around a license keyword forms a candidate block. Each block is compressed once without a
dictionary and once with each template as a raw zstandard dictionary; a matching template reduces
the compressed size. Templates are ranked by bytes saved, then verified by word-level alignment.
Templates too long for a candidate block use a separate block, from the anchor to the end of the match.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, array_position, col, get, lit, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ridetally.llm.license_templates import (
    CATEGORIES,
    LicenseTemplate,
    standard_templates,
)
from ridetally.llm.runtime import add_text_columns

LICENSE_KEYWORD_PATTERN = (
    r"licen[cs]|rights\s+reserved|permission|redistribut|public\s+domain"
    r"|commons|\bcc[-\s]?(by|0)|gplv"
)
CONTEXT_CHARS = 200
MAX_BLOCK_CHARS = 2000
MIN_COMPRESSION_GAIN = 0.2
MIN_SIMILARITY = 0.7
NOTICES_SCHEMA = (
    "array<struct<license: string, category: string, start: long, stop: long, saved_bytes: long, "
    "similarity: double, missing_words: array<string>, added_words: array<string>>>"
)

_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
# Minimum number of consecutive template words needed to rule out a coincidental match.
_MIN_MATCH_WORDS = 6


class LicenseNotice(NamedTuple):
    """A verified license match spanning code points `start` (inclusive) to `stop` (exclusive)."""

    license: str
    category: str
    start: int
    stop: int
    saved_bytes: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = standard_templates(),
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Add each document's license `notices` in order of appearance, without a shuffle.

    Matching ignores case, punctuation and line breaks. Each notice lists the words missing from or
    added to its template, which distinguishes modified licenses from verbatim ones. `license` and
    `license_category` come from the most restrictive notice, or the first on a tie. Texts without
    notices, including null or empty texts, get an empty list and nulls. Duplicate rows get identical
    results, long texts are scanned in full, and empty input yields empty output. The three output
    columns are overwritten if present. Every template should match the `cues` keyword regex.
    """
    notices_type = to_arrow_type(DataType.fromDDL(NOTICES_SCHEMA))
    scan_batch = partial(_scan_texts, tuple(templates), cues, notices_type)
    scanned_df = add_text_columns(
        docs, col("text"), scan_batch, f"notices {NOTICES_SCHEMA}"
    )
    category_order = lit(list(CATEGORIES))
    ranks = transform(
        "notices", lambda notice: array_position(category_order, notice.category)
    )
    strictest = get(
        "notices", (array_position(ranks, array_min(ranks)) - 1).cast("int")
    )
    license_cols = {
        "license": strictest.license,
        "license_category": strictest.category,
    }
    return scanned_df.withColumns(license_cols)


class LicenseScanner:
    """License matcher with a prebuilt compressor and token list for each template."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = standard_templates(),
        cues: str = LICENSE_KEYWORD_PATTERN,
    ):
        self.cues = re.compile(cues, re.IGNORECASE)
        self.plain = _build_compressor()
        self.wordings = {template: _tokenize(template.text) for template in templates}
        self.conditional = {
            template: _build_compressor(_words_to_bytes(words))
            for template, words in self.wordings.items()
        }
        self.short = [
            template for template in templates if len(template.text) <= CONTEXT_CHARS
        ]
        self.long = defaultdict(list)
        for template in templates:
            if template not in self.short:
                self.long[tuple(_tokenize(template.anchor))].append(template)

    def notices(self, text: str) -> list[LicenseNotice]:
        """Return all notices in a text. On overlap, prefer long templates, then most bytes saved."""
        notices, match_mask = [], bytearray(len(text))
        blocks = [
            (start, stop, _tokenize(text[start:stop]))
            for start, stop in self._blocks(text)
        ]
        if any(
            _words_to_bytes(anchor) in _words_to_bytes(words)
            for *_, words in blocks
            for anchor in self.long
        ):
            notices += self._long_notices(text, match_mask)
        for start, stop, words in blocks:
            spans = [word.span() for word in _WORD_PATTERN.finditer(text, start, stop)]
            for saved_bytes, template in self.ranking(words):
                for first, last, *diff in self._quotations(template, words):
                    begin, end = spans[first][0], spans[last][1]
                    if match_mask.find(1, begin, end) < 0:
                        match_mask[begin:end] = b"\1" * (end - begin)
                        notices.append(
                            LicenseNotice(*template[:2], begin, end, saved_bytes, *diff)
                        )
        return sorted(notices, key=lambda notice: notice.start)

    def ranking(
        self, words: list[str], templates: Sequence[LicenseTemplate] = ()
    ) -> list[tuple[int, LicenseTemplate]]:
        """Rank `templates` (by default, the short templates) by bytes saved, in descending order.

        Templates that save less than `MIN_COMPRESSION_GAIN` times their length are excluded.
        """
        block = _words_to_bytes(words)
        baseline_size = len(self.plain.compress(block))
        gains = (
            (baseline_size - len(self.conditional[template].compress(block)), template)
            for template in templates or self.short
        )
        candidates = [
            pair
            for pair in gains
            if pair[0] >= MIN_COMPRESSION_GAIN * len(pair[1].text)
        ]
        return sorted(candidates, key=lambda pair: -pair[0])

    def _blocks(self, text: str) -> list[list[int]]:
        """Return the context span around each keyword, merging overlaps up to `MAX_BLOCK_CHARS`."""
        blocks = []
        for match in self.cues.finditer(text):
            start = max(match.start() - CONTEXT_CHARS, 0)
            stop = match.end() + CONTEXT_CHARS
            if (
                blocks
                and start <= blocks[-1][1]
                and stop - blocks[-1][0] <= MAX_BLOCK_CHARS
            ):
                blocks[-1][1] = stop
            else:
                blocks.append([start, stop])
        return blocks

    def _quotations(
        self, template: LicenseTemplate, words: list[str]
    ) -> Iterator[tuple]:
        """Yield (first index, last index, similarity, missing words, added words) per fuzzy match."""
        template_words = self.wordings[template]
        anchor = _tokenize(template.anchor)
        anchor_offset = next(_find_phrase_positions(anchor, template_words))
        margin = 2 + len(template_words) // 5
        for position in _find_phrase_positions(anchor, words):
            offset = max(position - anchor_offset - margin, 0)
            window = words[
                offset : position - anchor_offset + len(template_words) + margin
            ]
            alignment = _align_words(template_words, window)
            if len(alignment) / len(template_words) >= MIN_SIMILARITY:
                first = min(alignment.values())
                last = max(alignment.values())
                yield offset + first, offset + last, *_diff_against_template(
                    template_words, window, alignment
                )

    def _long_notices(
        self, text: str, match_mask: bytearray
    ) -> Iterator[LicenseNotice]:
        """Yield the best long-template match at each anchor, scored as matched minus missing words.

        Only matched words are set in `match_mask`, so a notice inside an added clause is still found.
        """
        words = _tokenize(text)
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        anchors = sorted(
            (i, phrase)
            for phrase in self.long
            for i in _find_phrase_positions(list(phrase), words)
        )
        for (position, anchor), (next_position, _) in pairwise(
            [*anchors, (len(words), ())]
        ):
            candidates = []
            for template in self.long[anchor]:
                template_words = self.wordings[template]
                offset = max(
                    position
                    - 2 * next(_find_phrase_positions(list(anchor), template_words)),
                    0,
                )
                block = _trim_to_match(template_words, words[offset:next_position])
                for saved_bytes, _ in self.ranking(block, [template]):
                    alignment = _align_words(template_words, block)
                    if len(alignment) / len(template_words) >= MIN_SIMILARITY:
                        matched_spans = [spans[offset + i] for i in alignment.values()]
                        diff = _diff_against_template(template_words, block, alignment)
                        notice = LicenseNotice(
                            *template[:2],
                            matched_spans[0][0],
                            matched_spans[-1][1],
                            saved_bytes,
                            *diff,
                        )
                        candidates.append(
                            (
                                len(alignment) - len(notice.missing_words),
                                notice,
                                matched_spans,
                            )
                        )
            if candidates:
                _, notice, matched_spans = max(
                    candidates, key=lambda candidate: candidate[0]
                )
                for begin, end in matched_spans:
                    match_mask[begin:end] = b"\1" * (end - begin)
                yield notice


_get_scanner = lru_cache(maxsize=1)(LicenseScanner)


def _scan_texts(
    templates: tuple[LicenseTemplate, ...],
    cues: str,
    notices_type: pa.DataType,
    texts: pa.Array,
) -> list[pa.Array]:
    scanner = _get_scanner(templates, cues)
    keyword_mask = pc.match_substring_regex(texts, cues, ignore_case=True).to_pylist()
    notices = [
        scanner.notices(texts[i].as_py()) if has_keyword else []
        for i, has_keyword in enumerate(keyword_mask)
    ]
    return [pa.array(notices, notices_type)]


def _tokenize(text: str) -> list[str]:
    return [
        word.lower().replace("licence", "license")
        for word in _WORD_PATTERN.findall(text)
    ]


def _words_to_bytes(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _find_phrase_positions(phrase: list[str], words: list[str]) -> Iterator[int]:
    starts = (i for i, word in enumerate(words) if word == phrase[0])
    return (i for i in starts if words[i : i + len(phrase)] == phrase)


def _trim_to_match(template_words: list[str], words: list[str]) -> list[str]:
    """Truncate `words` after the last significant match, leaving room for the rest of the template."""
    matches = SequenceMatcher(
        None, template_words, words, autojunk=False
    ).get_matching_blocks()
    ends = [
        (match.a + match.size, match.b + match.size)
        for match in matches
        if match.size >= _MIN_MATCH_WORDS
    ]
    template_end, text_end = max(ends, default=(0, 0))
    return words[
        : text_end + len(template_words) - template_end + 2 + len(template_words) // 5
    ]


def _align_words(template_words: list[str], words: list[str]) -> dict[int, int]:
    """Map the index of each matched template word to its index in `words`, in order."""
    matches = SequenceMatcher(
        None, template_words, words, autojunk=False
    ).get_matching_blocks()
    return {match.a + i: match.b + i for match in matches for i in range(match.size)}


def _diff_against_template(
    template_words: list[str], words: list[str], alignment: dict[int, int]
) -> tuple:
    """Return a match's similarity to the template, its missing words and its added words."""
    matched_indices = set(alignment.values())
    missing = [word for i, word in enumerate(template_words) if i not in alignment]
    added = [
        words[i]
        for i in range(min(matched_indices), max(matched_indices))
        if i not in matched_indices
    ]
    return len(alignment) / len(template_words), missing, added


def _build_compressor(template: bytes | None = None) -> zstandard.ZstdCompressor:
    dictionary = template and zstandard.ZstdCompressionDict(
        template, zstandard.DICT_TYPE_RAWCONTENT
    )
    # This mode leaves unmatched bytes uncompressed, so the bytes saved approximate the match length.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=6, hash_log=14
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
