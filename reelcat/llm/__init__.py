"""Operators that prepare text corpora for training language models.

Each module works on DataFrames of documents, pages or conversations and
offers a general operator plus a job that applies it to a folder of tables.
Operators select the columns they need first, so further columns of any name
never clash with theirs.  Unless an operator says otherwise, a NULL text counts
as an empty one, and rows that repeat both ``doc_id`` and text count as one
document: each of them gets the same result.
"""
