"""Text corpus preparation for language model training: filtering, deduplication, scoring and encoding.

Operators take and return DataFrames. They read only the columns listed in their docstrings, so other columns may
have any name. Operators that filter or rewrite documents preserve the input columns.
"""

from hearthbook.toolkit.workers import register_pickle_by_value

register_pickle_by_value(__name__)
