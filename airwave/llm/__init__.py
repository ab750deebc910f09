"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames of documents, conversations or
vectors; ``queries`` applies them to stored tables.  Nothing else in the
library imports this subpackage.
"""
