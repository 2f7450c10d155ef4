"""Column expressions shared by the LLM operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    lit,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY_COL = "_llm_key"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_hash() -> Column:
    """Return a 64-bit hash of the document text."""
    return xxhash64(text_or_empty())


def document_key(content_hash: Column | None = None) -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    hash_expr = text_hash() if content_hash is None else content_hash
    return concat_ws(":", col("doc_id"), hash_expr)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact floor division of non-negative integers."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact ceiling division of non-negative integers."""
    return floor_div(dividend + divisor - 1, divisor)
