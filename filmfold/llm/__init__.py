"""Preparing text for training: scoring, cleaning, deduplicating and encoding documents.

Each module holds one operator with its own general interface, and a function of
``(spark, data_dir)`` that applies it to a whole table of that folder. Operators
read an id column and a text column; a null text counts as empty.
"""
