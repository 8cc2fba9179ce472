"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``);
``queries`` applies them to the stored tables. Nothing else in the library imports this
subpackage.
"""
