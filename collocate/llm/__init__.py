"""Operators for preparing text corpora for language-model training.

Every module offers one operator that takes DataFrames, and a job of
``(spark, base)`` that applies it to the tables below the folder ``base``.
"""
