"""Operators that turn raw documents into language-model training data.

Each operator reads only its documented input columns, so extra columns never collide with its internal ones.
"""

from propense.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
