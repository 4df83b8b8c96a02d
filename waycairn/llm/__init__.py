"""Operators that turn raw documents, pages and conversations into training data for language models.

Nothing else in the library depends on this package.

Cleaning
    ``url_filter``, ``html_text``, ``quality``, ``secret_scan`` and ``decontamination``.
Deduplication
    ``near_dedup`` for documents, ``substring_dedup`` for passages, ``periodic_runs`` for repetition within a text,
    ``embedding_dedup`` for vectors.
Search
    ``lexical_index`` and ``lexical_search``.
Training data preparation
    ``curriculum``, ``chat`` and ``packing``.

``queries`` applies each operator to a directory of tables.
"""
