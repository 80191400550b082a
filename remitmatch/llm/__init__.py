"""Preparation of language-model training data: language identification,
quality scoring, deduplication, decontamination, mixing, archives, url and
licence checks, and token counts. Nothing else in the library depends on it.
"""
