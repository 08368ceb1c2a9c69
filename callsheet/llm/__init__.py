"""Operators that turn a corpus into training data for language models.

Operators take a DataFrame of documents with a ``text`` column and, where required, ``doc_id``,
``lang`` and ``source``. Other columns are passed through, but any that share a name with an output
column are overwritten. Empty input produces empty output.
"""
