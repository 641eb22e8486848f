"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface over any DataFrame;
``queries`` applies them to a folder with the tables ``documents``, ``pages``
and ``labels``. Nothing else in the library imports this package.
"""
