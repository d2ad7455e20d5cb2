"""Column expressions shared by the text operators."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    split,
    transform,
    translate,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_column() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def split_into_words(text: Column, separator: str = WHITESPACE_PATTERN) -> Column:
    """Split text on the separator pattern and drop empty strings."""
    return array_remove(split(text, separator), "")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain a non-whitespace character."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("long")


def total(values: Column, value_fn: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum the integer results of applying ``value_fn`` to each array element."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + value_fn(x))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An intermediate column is not enough: the optimiser may inline it into a higher-order function,
    which then re-evaluates it for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same name.

    The struct goes through ``explode`` so that predicate pushdown cannot cause it to be evaluated twice.
    """
    temp_col = temp_column_name()
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    return exploded_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in exploded_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"
