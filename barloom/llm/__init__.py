"""Prepare text corpora for language-model training: filtering, deduplication, mixing, sharding and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Other column names are passed as parameters.
"""
