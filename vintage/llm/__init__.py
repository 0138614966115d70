"""Operators that prepare large text collections for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to a folder of tables.  Nothing outside this subpackage imports it.
"""
