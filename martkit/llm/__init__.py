"""Operators for preparing language-model training data at scale.

Filtering (perplexity bands, toxicity, near duplicates), scanning (secrets,
licences), encoding (byte-pair tokens, record files, packed sequences),
archive fixity and vector search. ``jobs`` holds the ready-made jobs over the
standard tables; every other module takes DataFrames and parameters.
"""
