"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame;
``queries`` holds the jobs that apply them to a folder of tables.
"""
