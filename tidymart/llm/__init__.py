"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface on DataFrames; ``reports`` has the
``(spark, source_dir)`` functions that run them on a folder of tables.
"""
