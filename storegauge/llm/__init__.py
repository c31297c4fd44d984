"""Text corpus preprocessing for language model training.

The operators take ``documents``: any DataFrame with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, they all follow these rules:

- Null text is treated as empty, and each text is always processed in full.
- ``doc_id`` may be null or duplicated. When ordering by id, nulls sort last, and rows with the
  same id are ordered and distinguished by a 64-bit hash of their text.
- Empty input produces an empty result with the usual schema.
- A column added by an operator overwrites any input column of the same name. Operators that only
  filter rows return all input columns unchanged, regardless of their names.
"""
