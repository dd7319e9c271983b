"""Ratios of counts with exact rounding."""


def ratio(numerator: str, denominator: str, places: int, factor: int = 1) -> str:
    """Compute ``factor * numerator / denominator``, rounded half up; null on division by zero.

    Both inputs are counts. Rounding uses integer arithmetic, so ties are exact at any row count.
    """
    doubled_numerator = (
        f"CAST({numerator} AS DECIMAL(19, 0)) * {2 * factor * 10**places}L"
    )
    scaled_ratio = f"({doubled_numerator} + ({denominator})) DIV (2L * ({denominator}))"
    return f"IF(({denominator}) = 0, NULL, ({scaled_ratio}) / {10**places}D)"


def percent(part: str, total: str, places: int) -> str:
    """Return ``part`` as a percentage of ``total``, rounded half up; null if the total is 0."""
    return ratio(part, total, places, factor=100)
