"""Preparation of large text corpora for language-model training.

Every operator takes a DataFrame of documents (an integer ``doc_id`` and a
string ``text``; other columns are ignored and may have any name) and returns
a DataFrame. Null texts count as empty texts.
"""
