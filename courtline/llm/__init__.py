"""Operators that prepare text, pages, chats and vectors for model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a data folder.
"""
