"""Preparation of text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame;
``jobs`` applies them to the tables of a folder.
"""
