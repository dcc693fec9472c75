"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize it.

Every operator takes a DataFrame of documents and the names of its key and text columns. The
following conventions apply to all operators; see each docstring for operator-specific behaviour.

- Null text is treated as an empty string, and text is never truncated.
- Keys may be null or duplicated. Per-document results have one row per input row.
- Empty input produces an empty result with the usual schema.
- Other columns may have any name. An added column overwrites an existing one of the same name.
- Words and n-grams are compared by 64-bit hashes, unless documented otherwise.
"""
