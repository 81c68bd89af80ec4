"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the tables of a
folder. Intermediate tables go to the shared folder that ``spark.checkpoint.dir`` names.
"""
