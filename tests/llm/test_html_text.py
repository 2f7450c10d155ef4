"""Tests for HTML main text extraction. The pages defined here are synthetic."""

import re
from html import unescape

import pytest

from ridetally.llm.html_text import extract_main_text, extract_page_text
from ridetally.llm.queries import main_texts, read_pages
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import values

PAGE_SCHEMA = "page_id long, html string"
FIRST = random_text(1, 60)
SECOND = random_text(2, 40)
OTHER = random_text(3, 50)


def test_finds_article_by_text_distribution_without_semantic_markup():
    html = f"""<div><div><a href=/>Home</a> | <a href=/x>News</a></div><div>Welcome!</div></div>
        <div><h1>Title</h1><div><p>{FIRST}<p>Short.</div></div>
        <div><div>Buy now</div></div><div><div>{SECOND}</div></div>
        <div><div>Made in a hurry</div></div>"""
    assert extract_page_text(html) == f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}"


def test_removes_boilerplate_regardless_of_length():
    html = f"""<head><title>T</title><script>let a = "</p><p>{OTHER}";</script>
        <body class="has-sidebar"><header>{OTHER}</header><div id=cookie-notice>{OTHER}</div>
        <div>{OTHER}</div><main><article><header><h1>Title</h1></header><p>{FIRST}</p>
        <div class="inline ad"><div>{OTHER}</div>{OTHER}</div><!-- <p>{OTHER} -->
        <ul><li><a href="/a">More</a><li>An <a title="a > b">item</a></ul><p hidden>{OTHER}<p>End.
        <section class="comments"><article><p>{OTHER}</p></article></section>
        <form><p>{OTHER}</form></article><aside>{OTHER}</aside></main><footer>{OTHER}"""
    assert extract_page_text(html) == f"Title\n\n{FIRST}\n\nAn item\n\nEnd."


@pytest.mark.parametrize(
    "html, text",
    [
        ("<P>a&amp;lt;b &lt;i&gt; &#233;&#x1F600;", "a&lt;b <i> é😀"),
        ("<p> in<b>line</b>\n\t and<br>broken </i></p>", "inline and broken"),
        ("1 < 2, and no markup", "1 < 2, and no markup"),
        ("<p>cut<a href='never closed", "cut"),
        ("<p>cut<!-- never closed <p>more", "cut"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_handles_short_and_malformed_pages(html, text):
    assert extract_page_text(html) == text


def test_handles_edge_case_rows(spark):
    nested_html = f"{'<div>' * 20_000}{'<p>one more line' * 20_000}"
    rows = [(None, "<p>a"), (1, None), (2, ""), (3, nested_html), (3, nested_html)]
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, rows, PAGE_SCHEMA), "text", "n_chars")
    )
    full_text = "\n\n".join(["one more line"] * 20_000)
    expected = [
        (None, "a", 1),
        (1, "", 0),
        (2, "", 0),
        *[(3, full_text, len(full_text))] * 2,
    ]
    assert values(extracted_df, "page_id", "text", "n_chars") == expected
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    corrupted_df = spark.sql("SELECT concat('<p>caf', string(X'E9')) AS html")
    assert values(extract_main_text(corrupted_df), "text") == [("caf\ufffd",)]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = values(read_pages(spark, sample_dir), "page_id", "html")
    actual = values(main_texts(spark, sample_dir), "page_id", "text")
    assert actual == [(page_id, extract_article(html)) for page_id, html in pages]
