"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or web pages, together
with the job that applies it to a folder of tables. Nothing outside this package
depends on it.
"""
