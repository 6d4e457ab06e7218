"""Preparing text for language-model training: each module holds one operator.

Operators take and return DataFrames.  Functions that read the tables of a
folder and return one summary row per document take ``(spark, data_dir)``.
The package must be importable on the executors as well.
"""
