"""Strict conversion of arbitrary columns to vertex ids and weights.

Spark's built-in casts are too lenient here: they turn ``1.9`` into the id 1 and accept ``inf`` as a weight.
Values are therefore validated as strings, unless their data type already guarantees they are valid.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, DoubleType, IntegralType

ID_PATTERN = r"\A[+-]?[0-9]+\z"
WEIGHT_PATTERN = (
    r"\A *[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z"
)


def parse_id(value: Column, data_type: DataType) -> Column:
    """Parse the value as a signed 64-bit id, returning null if it is invalid."""
    if isinstance(data_type, IntegralType):
        return value.cast("bigint")
    return _cast_if_matches(value, ID_PATTERN, "bigint")


def parse_weight(value: Column, data_type: DataType) -> Column:
    """Parse the value as a double, returning null if it is invalid. The float 0.1 becomes the double 0.1."""
    if isinstance(data_type, (DoubleType, IntegralType)):
        return value.cast("double")
    return _cast_if_matches(value, WEIGHT_PATTERN, "double")


def _cast_if_matches(value: Column, pattern: str, target_type: str) -> Column:
    text = value.cast("string")
    return when(text.rlike(pattern), text.try_cast(target_type))
