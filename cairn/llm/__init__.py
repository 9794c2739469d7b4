"""Operators that turn a raw text corpus into training data.

Every operator takes a DataFrame of documents and returns a DataFrame; the
``*_table`` functions apply an operator to the ``documents`` table of a data
folder.  Nothing else in the package imports this subpackage.
"""
