"""Operators that prepare text, pages, chats and embeddings for model training.

Each module holds one operator: functions that take and return DataFrames and
make no assumption about where the rows come from.  ``jobs`` applies the
operators to the tables of one folder.
"""
