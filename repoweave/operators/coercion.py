"""Coerce the first three columns of any table to the edge schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    raise_error,
    when,
)

from repoweave.functions.parsing import parse_id, parse_weight
from repoweave.sources.catalog import require_edge_columns
from repoweave.sources.scratch import materialize

_FIELDS = ("src", "dst", "weight")
_RAW_TEXT_COLUMNS = tuple(f"{field}_text" for field in _FIELDS)


def parse_edges(table: DataFrame) -> DataFrame:
    """Parse each row into ``(src, dst, weight, bad_field, src_text, dst_text, weight_text)``.

    Null or unparseable fields become null, and ``bad_field`` names the first such field.
    The raw text is kept for invalid rows only.
    """
    require_edge_columns(table)
    positional = table.toDF(*(f"column_{index}" for index in range(len(table.columns))))
    src, dst, weight = positional.schema.fields[:3]
    parsed = positional.withColumns(
        {
            "src": parse_id(col(src.name), src.dataType),
            "dst": parse_id(col(dst.name), dst.dataType),
            "weight": parse_weight(col(weight.name), weight.dataType),
        }
    )
    bad_field = coalesce(*(when(isnull(name), name) for name in _FIELDS))
    raw_text_columns = (
        when(isnotnull("bad_field"), col(field.name).cast("string")).alias(name)
        for name, field in zip(_RAW_TEXT_COLUMNS, (src, dst, weight), strict=True)
    )
    return parsed.withColumn("bad_field", bad_field).select(
        *_FIELDS, "bad_field", *raw_text_columns
    )


def filter_valid_edges(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_edges`` as ``(src, dst, weight)``."""
    return parsed.filter("bad_field IS NULL").select(*_FIELDS)


def filter_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_edges`` with their raw text and ``bad_field``."""
    return parsed.filter("bad_field IS NOT NULL").select(
        *_RAW_TEXT_COLUMNS, "bad_field"
    )


def coerce_edges(table: DataFrame) -> DataFrame:
    """Parse each row into ``(src, dst, weight)``. Fails eagerly on invalid rows so later filters cannot hide them."""
    message = format_string(
        "cannot read %s of the edge (%s, %s, %s)", "bad_field", *_RAW_TEXT_COLUMNS
    )
    valid_or_raise = when(col("bad_field").isNull(), True).otherwise(
        raise_error(message)
    )
    return materialize(parse_edges(table).filter(valid_or_raise).select(*_FIELDS))
