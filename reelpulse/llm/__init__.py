"""Preparation of text corpora for language-model training.

Each module holds one operator that works on any table with the columns it
names; ``jobs`` applies the operators to a folder of corpus tables.
"""
