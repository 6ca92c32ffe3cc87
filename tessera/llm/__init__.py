"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; `queries.py`
applies them to the document, page and conversation tables with production
settings.  Nothing outside this subpackage imports it.
"""
