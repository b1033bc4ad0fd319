"""Operators that prepare text, pages and vectors for language-model training.

Each module holds one operator with its own general interface;
``rectiflow.llm.queries`` applies them to the tables of a folder.  Nothing
outside this package imports it.
"""
