"""Corpus preparation for language model training: filtering, deduplication, mixing, scoring and packaging.

Each module implements one DataFrame operator, ``kernels`` contains the numerical code that runs on executors, and
``jobs`` applies the operators to the corpus tables. Nothing outside this package depends on it.
"""
