"""Corpus preparation for language model training: filtering, deduplication, privacy, mixing and tokenization.

Operators take a DataFrame with the columns listed in their docstrings, usually ``doc_id`` and ``text``.
`growthmart.llm.jobs` runs each operator on a directory of tables.
"""
