"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of documents (or conversations);
``jobs`` applies them to whole tables.
"""
