"""Operators of a training-data pipeline over tables of documents, conversations and vectors.

Each module holds one operator as functions of DataFrames, and a function of (session, folder)
that applies it to the tables of a folder.
"""
