"""Operators that turn a corpus of texts into training data.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface and, at
its end, the functions of ``(spark, folder)`` that apply it to a folder of tables.
"""
