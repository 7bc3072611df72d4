"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (``doc_id``, ``text`` and any other
columns) and the job that runs it over a folder of tables.
"""
