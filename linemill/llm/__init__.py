"""Operators that prepare text for language model training.

They take *documents*: a DataFrame with ``doc_id`` and ``text`` columns. In every operator:

- Null text is treated as an empty string, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Filters pass them through unchanged, and reports omit them.

Each operator documents how it handles null ids, duplicate rows and ties. Nothing else in the
library depends on this package.
"""
