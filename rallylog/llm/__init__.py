"""Preparing text corpora for language-model training with Spark.

Each module holds one operator that takes and returns DataFrames, and the job
that applies it to the tables of a folder.  Nothing outside this package
imports it.
"""
