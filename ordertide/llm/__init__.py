"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- ``doc_id`` may be null or duplicated. Each input row produces one output row, and empty input produces empty output.
- Other columns pass through unchanged, except that an output column overwrites an input column of the same name.

Nothing else in ``ordertide`` depends on this package.
"""
