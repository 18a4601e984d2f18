"""Operators that prepare text collections for language-model training.

Each module holds one operator with its own general interface, and a thin
query function ``(spark, folder) -> DataFrame`` that applies it to a whole
table of the folder.
"""
