"""Operators that prepare text corpora for language-model training.

Documents are rows of ``doc_id`` and ``text``.  Words are runs of characters
other than ASCII white space, texts are always used whole, and a NULL text
counts as an empty one.  Other columns may be present; operators read only the
columns that they name, so extra columns never clash with their own.
"""
