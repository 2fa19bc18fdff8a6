"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them.

Document operators take a DataFrame with ``doc_id`` and ``text`` and handle edge cases consistently:

- Null text is treated as empty, and text is never truncated.
- Rows with a null id are dropped, since results cannot be attributed to them.
- Rows are deduplicated by id. If their texts differ, the lexicographically greatest is kept.
- Other columns are ignored unless listed in ``carry``. A result column replaces a passthrough column of the same name.
- Empty input produces an empty result with the usual schema.
"""
