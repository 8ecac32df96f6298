"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents or web pages; the
functions of ``queries`` apply them to the tables of a data folder.
"""
