"""Operators that prepare text and vectors for training language models.

Each module holds one operator that works on any DataFrame of the shape it
names; `queries` applies the operators to the tables of a folder.
"""
