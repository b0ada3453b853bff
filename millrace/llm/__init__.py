"""Preparing text for language-model training: one module per operation.

Every operation takes and returns DataFrames and works on whole texts and whole tables.
Importing this package changes nothing else in the library.
"""
