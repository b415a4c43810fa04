"""Preparing text corpora for language-model training: deduplication, quality, toxicity, mixing, tokens, shards.

Every operator takes a DataFrame of documents and works at any size; see the
module docstrings for what each returns for null, empty and repeated rows.
"""
