"""Preparation of text corpora for language-model training, on Spark DataFrames.

Each module holds one operator; ``queries`` applies them to a folder of
tables. Every operator takes and returns DataFrames, runs on the executors
and keeps what the Spark driver holds bounded by a parameter or by the number
of files, never by the number of documents.
"""
