"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames. A corpus has ``doc_id`` and ``text`` columns. An operator that
adds columns overwrites input columns with the same names and passes the rest through unchanged.
Empty input produces empty output. Offsets are zero-based, in code points, with exclusive ends.
"""
