"""Operators for preparing language-model training data: filters, scans, extraction,
tokenisation, classifiers, duplicate detection, vector search and decontamination.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies each to the
tables of a folder.
"""
