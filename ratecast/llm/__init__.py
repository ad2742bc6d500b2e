"""Text corpus preprocessing for language model training.

Operators take DataFrames. ``jobs`` applies each operator to its source table, and ``corpus_pipeline.py``
chains five of them. Nothing else in the library depends on this package.

Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty, IDs may be
null or duplicated, and empty input produces empty output. Operators that return documents pass all
other columns through, regardless of their names.
"""
