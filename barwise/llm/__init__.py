"""Operators for preparing text corpora as language-model training data.

Nothing else in the library imports this package.  Operators work on a text
column or on narrow key tables, so other columns of the input, whatever their
names, pass by untouched.
"""
