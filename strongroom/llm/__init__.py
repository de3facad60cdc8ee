"""Operators that prepare text corpora for training language models.

Each module takes DataFrames of documents, pages or conversations and returns DataFrames; the
functions of ``queries`` read the tables of one folder and apply an operator to all of them.
"""
