"""Column expressions shared by the operators. All are built-in Spark expressions (no Python UDFs)."""

from tickwise.functions.numbers import (
    DECIMAL_PATTERN,
    decimal_or_null,
    finite_decimal_or_null,
    is_decimal_text,
    is_finite_decimal_text,
    price_or_nan,
)
from tickwise.functions.times import (
    epoch_to_timestamp,
    ntz_as_utc,
    utc_text,
)

__all__ = [
    "DECIMAL_PATTERN",
    "decimal_or_null",
    "finite_decimal_or_null",
    "is_decimal_text",
    "is_finite_decimal_text",
    "price_or_nan",
    "epoch_to_timestamp",
    "ntz_as_utc",
    "utc_text",
]
