"""Operators for preparing language-model training text and embeddings.

Each module holds one operator with a general interface over DataFrames and
a thin ``run_...(spark, folder)`` job that applies it to the tables of a
folder (``documents``, ``labels``, ``embeddings``).  Input frames may carry
extra columns; the operators read the columns they name and nothing else.
"""
