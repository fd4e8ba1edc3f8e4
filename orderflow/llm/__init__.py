"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; `queries` applies them to the tables of a data folder.
A document is a row with a `doc_id` and a `text`; other columns are ignored. A null text counts as empty.
"""
