"""Operators that prepare a text corpus for language model training.

Input documents must have ``doc_id`` (integer) and ``text`` columns. Null text is treated as empty,
additional columns may have any name, and empty input produces empty output.
Nothing else in the library depends on this subpackage.
"""
