"""Main-text extraction from web pages based on line-block text density.

Markup is stripped first. Each text block becomes a line and each layout element boundary becomes a
blank line, so the result does not depend on line breaks in the HTML source. Text density is the sum
of text lengths over a sliding window of lines. An article appears as a high-density region that
ends where the density drops to zero.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache, partial
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from ridetally.llm.runtime import add_text_columns

# HTML tags grouped by their role on a page.
_HIDDEN_TAGS = "script style title textarea noscript template iframe".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "nav menu header footer aside form dialog button select svg".split()
)
_LAYOUT_TAGS = set(
    "html body main article section div table nav menu header footer aside form".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | set(
    "p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd tr td th caption figure figcaption "
    "address details summary hr".split()
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe".split()
)

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (?P<unshown>{"|".join(_HIDDEN_TAGS)})(?=[\s/>]).*?(?:</(?P=unshown)\b[^>]*+>?|\Z)
        | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size, thresholds and weighting for text density.

    Lengths are summed over `window` lines. The density threshold is the larger of `surge_chars`
    (capped at the page's peak density) and `surge_share` times that peak. If a page marks its
    content with `article` or `main`, text outside that element is weighted by `outside_weight`.
    """

    window: int = 3
    surge_chars: int = 100
    surge_share: float = 0.1
    outside_weight: float = 0.05


class Line(NamedTuple):
    """A block of text. `marked` is 2 inside an `article` element, 1 inside `main`, otherwise 0."""

    text: str = ""
    marked: int = 0


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add `text` extracted from `html` and its code point count `n_chars`, without a shuffle.

    Blocks are joined in page order with a blank line between them, with HTML entities decoded and
    whitespace collapsed. Null, empty or boilerplate-only HTML yields an empty string. Unclosed and
    unmatched tags are tolerated, and regions tied on density are all kept. Each row is processed
    independently and in full, so duplicate rows get identical results and empty input yields empty
    output. Existing `text` and `n_chars` columns are overwritten.
    """
    extracted_df = add_text_columns(
        pages, col("html"), partial(_extract_text_batch, blocks), "text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    """Return the text of every nonzero-density region whose peak reaches the threshold."""
    lines = _BoilerplateStripper(blocks.window).lines_of(html)
    max_priority = max(line.marked for line in lines)
    weighted_lengths = [
        len(line.text) * (1 if line.marked == max_priority else blocks.outside_weight)
        for line in lines
    ]
    densities = [
        sum(weighted_lengths[start : start + blocks.window])
        for start in range(len(lines))
    ]
    peak = max(densities)
    threshold = max(min(blocks.surge_chars, peak), blocks.surge_share * peak)
    paragraphs = []
    for _, region in groupby(zip(densities, lines), key=lambda pair: pair[0] > 0):
        region_densities, region_lines = zip(*region)
        if max(region_densities) >= threshold:
            paragraphs += [line.text for line in region_lines if line.text]
    return "\n\n".join(paragraphs)


def _extract_text_batch(blocks: LineBlockConfig, pages: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [extract_page_text(html, blocks) for html in pages.to_pylist()], pa.string()
        )
    ]


class _BoilerplateStripper:
    """Single-pass HTML parser that splits a page into lines and drops boilerplate elements."""

    def __init__(self, gap: int):
        self.gap = gap
        self.lines = [Line()]
        self.stack, self.open = [], Counter()
        self.furniture_depth = None
        self.pieces, self.has_plain_text = [], False

    def lines_of(self, html: str) -> list[Line]:
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_line("html")
        return self.lines

    def _add_text(self, text: str) -> None:
        if self.furniture_depth is None:
            self.pieces.append(unescape(text))
            self.has_plain_text |= not self.open["a"] and not self._is_separator(
                self.pieces[-1]
            )

    def _is_separator(self, text: str) -> bool:
        return not any(map(str.isalnum, text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            if self.open["p"]:
                self._close("p")
            if tag in ("li", "td", "dd") and self.stack[-1:] == [tag]:
                self._close(tag)
            self._end_line(tag)
        if tag == "br":
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        in_article = self.open["article"] > 0
        if tag == "main":
            self.furniture_depth = None
        elif self.furniture_depth is None and _is_boilerplate(
            tag, attributes, in_article
        ):
            self.furniture_depth = len(self.stack)
        self.stack.append(tag)
        self.open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line(tag)
        if not self.open[tag]:
            return
        remaining = self.open[tag] - 1
        while self.open[tag] > remaining:
            self.open[self.stack.pop()] -= 1
        if self.furniture_depth is not None and len(self.stack) <= self.furniture_depth:
            self.furniture_depth = None

    def _end_line(self, tag: str) -> None:
        """Flush the current block. Drop link-only blocks as navigation, except in article prose."""
        priority = 2 if self.open["article"] else min(self.open["main"], 1)
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text and (self.has_plain_text or priority == 2 and not self.open["li"]):
                self.lines.append(Line(text, priority))
            elif text and priority < 2:
                self.lines.append(Line())
            self.pieces, self.has_plain_text = [], False
        if self.furniture_depth is None and tag in ("article", "main"):
            self.lines += [Line()] * self.gap
        elif self.furniture_depth is None and tag in _LAYOUT_TAGS and priority < 2:
            self.lines.append(Line())


@lru_cache(maxsize=1024)
def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Return whether an element's tag or attributes mark it as hidden or boilerplate.

    A header inside an article is kept because it holds the title. Classes like `has-sidebar` are
    ignored because they describe another element.
    """
    markers = {tag} & _BOILERPLATE_TAGS
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if (
            attribute == "hidden"
            or attribute == "style"
            and re.search(r"display:\s*none", value)
        ):
            return True
        if attribute in ("class", "id", "role") and tag not in ("html", "body"):
            cleaned_value = re.sub(r"\b(?:has|with|no|tag|category)-\S+", "", value)
            markers |= _BOILERPLATE_KEYWORDS.intersection(
                re.findall("[a-z]+", cleaned_value)
            )
    return bool(markers - {"header"} if in_article else markers)
