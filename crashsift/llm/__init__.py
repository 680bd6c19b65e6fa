"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; `jobs`
applies them to the tables in a data directory. Nothing else in the library depends on this package.
"""
