"""Reading numbers out of text fields.

Spark's own cast accepts forms no feed writes as a number (``1.5d``, ``Infinity``, ``NaN``), so a
field counts as a decimal number only when it matches ``DECIMAL_PATTERN`` once surrounding white space
is ignored: an optional sign, digits with an optional fraction (or a bare fraction) and an optional
exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with optional fraction or a bare fraction, optional exponent; white space around.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(text) -> Column:
    """True when the text is a decimal number (white space around ignored); null text gives false."""
    t = _col(text)
    return F.coalesce(t.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(text) -> Column:
    """The text as a double when it is a decimal number, else null."""
    t = _col(text)
    return F.when(is_decimal_text(t), F.trim(t).try_cast("double"))


def is_finite_decimal_text(text) -> Column:
    """True when the text is a decimal number whose double value is finite (``1e999`` is not)."""
    v = decimal_or_null(text)
    return F.coalesce(F.abs(v) < F.lit(_INF), F.lit(False))


def finite_decimal_or_null(text) -> Column:
    """The text as a double when it is a finite decimal number, else null."""
    v = decimal_or_null(text)
    return F.when(F.abs(v) < F.lit(_INF), v)


def price_or_nan(text) -> Column:
    """A price field: a decimal number, or NaN for the text ``NaN``; anything else is null."""
    t = _col(text)
    return F.when(F.trim(t) == F.lit("NaN"), F.lit(float("nan"))).otherwise(decimal_or_null(t))
