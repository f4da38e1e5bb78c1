"""Operators for preparing language-model training data on Spark.

Every module holds one operator with its own interface and a thin job of
(spark, folder) that applies it to a whole table of that folder.
"""
