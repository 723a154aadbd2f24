"""Operators that turn a text corpus into training data for language models. See ``README.md`` in this directory.

Documents have a ``text`` column and, where order or identity matters, an integer ``doc_id``. Unless documented
otherwise, an operator returns one row per input row, including duplicates and null ids, and preserves the other
columns. An input column with the same name as a result column is overwritten. Empty input produces an empty result.
"""
