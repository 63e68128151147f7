"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and packing.

Operators take a DataFrame with a ``text`` column, plus a ``doc_id`` column where documented. Annotation
operators preserve all rows and columns, overwriting any existing column with the same name as an output column.
"""
