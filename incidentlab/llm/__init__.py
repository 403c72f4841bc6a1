"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its general interface; ``jobs`` holds the
ready-made queries that apply them to the standard tables of a folder.  Nothing
outside this package imports it.
"""
