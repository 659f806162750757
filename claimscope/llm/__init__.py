"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to whole
tables. Python runs inside Spark tasks only, on Arrow batches of the text column.
"""
