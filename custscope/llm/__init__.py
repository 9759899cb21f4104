"""Cleaning and preparing text corpora and embeddings for model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a thin job of (spark, folder) that applies it to the delivered tables.  Work is
cut up and joined by Spark; inside tasks, texts are handled as Arrow batches
with numpy.  Nothing else in ``custscope`` imports this package.
"""
