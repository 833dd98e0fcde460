"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents or archives, plus
a job function taking (spark, tables_dir).  Nothing outside this package
imports it.
"""
