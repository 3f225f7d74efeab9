"""Operators that prepare documents for training language models.

Each module holds one operator over DataFrames with a text column;
``queries`` applies them to a folder of tables.
"""
