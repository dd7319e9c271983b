"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, operators follow these conventions:

* Documents have a ``text`` column. Null text is treated as empty, invalid UTF-8 bytes are treated
  as U+FFFD, and text is never truncated.
* Annotation operators return one row per input row, so duplicates are preserved and nulls in other
  columns pass through. Output columns replace input columns of the same name.
* Filter and rewrite operators return the input columns, regardless of their names.
* An empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library imports this package.
"""
