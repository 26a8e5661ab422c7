"""Corpus operators for language-model training data.

Every operator takes a table of documents (an id column and a text column) and gives back one row per
document or per match; ``jobs`` binds them to the stored tables with production parameters.
"""
