"""Operators that turn a crawled text corpus into training data for language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the corpus tables of a folder
(``documents``, ``labels``, ``pages``). Nothing outside this subpackage depends on it.
"""
