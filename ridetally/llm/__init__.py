"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Rows with the same ID and text get the same result.
- Other columns are passed through, but are overwritten by output columns of the same name. The
  `_llm_` prefix is reserved for temporary columns.
- Empty input produces an empty result with the usual schema.
"""
