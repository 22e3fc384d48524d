"""Operators that turn a raw text corpus into training data.

Each module holds one operator: a general function over DataFrames and a job
taking ``(spark, folder)`` that applies it to the folder's tables.
"""
