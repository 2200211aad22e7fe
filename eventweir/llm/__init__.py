"""Text corpus preprocessing for language model training.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column, and ignore other
columns. Nothing else in the library depends on this package.
"""
