"""Preparation of text corpora and vectors for training language models.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.  ``text`` (byte-level hashing of words),
``tables`` (intermediate tables) and ``components`` (groups of linked rows) are
shared by the operators.
"""
