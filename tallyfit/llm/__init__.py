"""Prepare a text corpus for language-model training.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns and
follow these conventions:

- Text is never truncated. Null text is treated as an empty string, and invalid UTF-8 bytes as
  U+FFFD.
- Each input row produces one output row, even if its id is null or duplicated. Empty input yields
  empty output.
- Other input columns are ignored, regardless of their names.

Nothing else in ``tallyfit`` depends on this package.
"""
