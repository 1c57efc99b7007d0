"""Preparation of large text collections for language-model training.

Every operator takes a table with an id and a text column (or pages with an id,
an address and a body) and returns a new DataFrame.  Operators read only the
columns they name, so further columns, whatever they are called, never clash.
"""
