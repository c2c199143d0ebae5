"""Operators that turn a large text corpus into training data for language models."""

from tickertalk.workspace import register_pickle_by_value

# Models are pickled with their classes, whose methods reference helpers elsewhere in the package.
register_pickle_by_value("tickertalk")
