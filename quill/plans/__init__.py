"""Analytic jobs: each reads the tables under a root folder and returns a DataFrame.

``catalog`` (products), ``reviews``, ``credit``, ``models`` (credit and rating models) and
``text`` (title embeddings, category encodings).  ``quill.jobs`` lists them by name.
"""
