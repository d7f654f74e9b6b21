"""Operators for preparing language-model training data.

Each module holds one operator with its own interface; ``queries`` applies them
to a folder of tables.  Nothing else in the package depends on this subpackage.
"""
