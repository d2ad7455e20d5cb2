"""Arithmetic on weights and scores, which may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, when, xxhash64


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinities. Never returns null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def is_positive(value: Column | str) -> Column:
    """Return true for finite numbers above 0. Spark orders NaN above infinity, so no NaN check is needed."""
    value = as_column(value)
    return (value > 0.0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(F.abs(value) < math.inf, as_column(value))


def ieee_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide, returning NaN or an infinity for a zero divisor instead of an error or null."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def pair_count(size: Column | str) -> Column:
    """Return the number of unordered pairs in a set of the given size, as a double."""
    size = as_column(size).cast("double")
    return size * (size - 1) / 2


def unit_hash(*values: Column | str) -> Column:
    """Hash the values to a pseudorandom number in (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)
