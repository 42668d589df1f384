"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. The
following rules apply to all operators; see each docstring for operator-specific behaviour.

- Null text is treated as empty. Operators that rewrite text leave it null.
- Texts are processed whole. Task memory scales with the longest text, not the total input size.
- A null `doc_id` is preserved and sorts after every other id.
- Rows with the same id and text are one document. Each row gets that document's result, and
  deduplication operators keep only one. Rows with the same id but different text are distinct
  documents that tie in the ordering.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. When they are passed through, a result column overwrites
  an input column of the same name.
"""
