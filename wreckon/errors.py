"""Exceptions for invalid inputs and data quality failures."""

from collections.abc import Iterable


class InputError(Exception):
    """An input or a configuration table is missing, empty or has the wrong columns."""


class QualityError(Exception):
    """The data was readable but failed a check that downstream steps depend on."""


class BaseRejectedError(QualityError):
    """The quality gate rejected a base table; ``rules`` lists the critical rules responsible."""

    def __init__(self, rules: Iterable[str]):
        self.rules = tuple(rules)
        super().__init__(f"base rejected by critical rules: {', '.join(self.rules)}")


class TooFewClassesError(QualityError):
    """The examples contain fewer than two severity classes, so no classifier can be trained."""
