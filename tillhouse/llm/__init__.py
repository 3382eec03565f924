"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` column and a `text` column. They ignore all other
columns, regardless of name, and treat null text as empty. Nothing else in the library imports this package.
"""
