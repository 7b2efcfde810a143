"""Operators that prepare a text corpus for training language models.

All take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Invalid UTF-8 bytes are decoded as the replacement character.
- Every row is treated as a document, even if its id is null or duplicated.
- Other columns pass through, but are overwritten if their name collides with an output column.
- Empty input produces an empty result.
"""
