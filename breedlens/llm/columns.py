"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def fingerprint(content: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough for collisions to be negligible at scale."""
    return F.substring(F.sha2(content, 256), 1, 32)


def document_key(doc_id: Column, content: Column) -> Column:
    """Build a document key that tolerates null or duplicate ids and sorts by id, nulls last."""
    return F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), content.alias("content")
    )
