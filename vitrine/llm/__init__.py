"""Preparing text corpora for language-model training: duplicates, quality, contamination, mixing and sharding.

Operators take and return DataFrames; :mod:`vitrine.llm.jobs` applies each to
the tables of a folder with production parameters.
"""
