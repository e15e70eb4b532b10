"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages).
``jobs`` applies them to the stored tables with production settings.
Operators take DataFrames and column names, keep only the columns they
need, and so work whatever other columns a table carries.
"""
