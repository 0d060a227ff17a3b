"""Operators for preparing text corpora to train language models on.

Each module holds one operator with its general interface and, below it, the
ready-made query over a folder of tables.  All operators take a DataFrame with
an id and a text column and select what they need from it, so other columns,
whatever their names, never get in the way.
"""
