"""Preparation of text corpora for language-model training.

Every module holds one operator over a column or table of documents, and the query that
applies it to the ``documents`` or ``pages`` table below a root folder.

Operators that judge one text at a time are plain columns, so the other columns of the
table, whatever their names, stay as they are.  All of them read a NULL text as an empty one.
"""
