"""Operators for preparing language-model training text from document tables.

Every operator takes and returns DataFrames.  Nothing else in the library imports this
subpackage, so it can be left out of an installation.
"""
