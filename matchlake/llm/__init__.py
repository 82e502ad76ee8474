"""Preparation of text collections for training language models.

Each module holds one operator on whole tables; ``queries`` applies them to the tables
of a folder.  Nothing else in the library depends on this package.
"""
