"""Operators that prepare text for training language models.

Each module is one operator on a table of documents (``doc_id``, ``text``, ...);
``queries`` applies them to the tables of a folder.  Nothing else in the
library depends on this package.

Rules that hold for every operator: a NULL text counts as an empty one, extra
columns of the input are ignored and never carried into results, and rows that
repeat a ``doc_id`` are treated as one document's copies and share its fate.
"""
