"""Preparation of text corpora for training language models.

Each module holds one operator on a DataFrame of documents and the job that
applies it to the tables of a corpus folder.
"""
