"""Schema-driven projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField


def is_not_string(field: StructField) -> bool:
    """The column filter of numeric reports: any type but string passes."""
    return not isinstance(field.dataType, StringType)


def select_non_string_columns(df: DataFrame) -> DataFrame:
    """Keep every column whose type is not string, in their original order."""
    return df.select(*[f.name for f in df.schema.fields if is_not_string(f)])
