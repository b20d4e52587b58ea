"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; `queries` applies them to the
tables of a location, and `corpus_pipeline.py` at the top chains five of them.
"""
