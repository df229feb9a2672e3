"""Operators that prepare text for language model training.

Most take a DataFrame of documents with `doc_id` and `text` columns and return its rows with result
columns added. Other columns pass through, unless a result column of the same name overwrites them.
Empty input always produces an empty result with the usual schema, and texts are never truncated.
Nothing else in the library depends on this package.
"""
