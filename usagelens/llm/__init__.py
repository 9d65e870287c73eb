"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames and can run on its own. The
functions in :mod:`usagelens.llm.queries` apply them to stored tables.
"""
