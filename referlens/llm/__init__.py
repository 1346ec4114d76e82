"""Preparing a text corpus for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ...); ``corpus_queries`` applies them to a folder of
tables with production settings.
"""
