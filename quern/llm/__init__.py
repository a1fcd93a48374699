"""Operators for preparing language-model training data.

Nothing else in the library imports this package. Each module holds one
operator with its general interface; ``queries`` applies them to whole tables.
"""
