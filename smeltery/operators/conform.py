"""Conform DataFrames to the schema of a target table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from smeltery.errors import SchemaMismatchError
from smeltery.functions.rows import quote_identifier, quoted


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns by name, drop extra columns and cast values to the schema's types.

    Raises ``SchemaMismatchError`` if a column is missing, or a cast fails or would lose a fractional part
    or time of day. Values are validated in a separate pass, and only when a column's type differs.
    """
    source_types = dict(df.dtypes)
    missing = [name for name in schema.names if name not in source_types]
    if missing:
        raise SchemaMismatchError(
            f"the rows lack the table's columns: {', '.join(missing)}"
        )

    mismatched_fields = [
        field
        for field in schema
        if source_types[field.name] != field.dataType.simpleString()
    ]
    if mismatched_fields:
        _validate_casts(df, mismatched_fields)
        df = df.withColumns(
            {field.name: _try_cast_field(field) for field in mismatched_fields}
        )
    return df if df.columns == schema.names else df.select(quoted(schema.names))


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using ``column_mapping``, which maps each target name to its source name."""
    missing = [name for name in column_mapping.values() if name not in df.columns]
    if missing:
        raise SchemaMismatchError(f"the rows lack the columns: {', '.join(missing)}")
    new_names = {source: target for target, source in column_mapping.items()}
    selected_cols = [
        name for name in df.columns if name in new_names or name not in column_mapping
    ]
    return df.select(
        *(
            col(quote_identifier(name)).alias(new_names.get(name, name))
            for name in selected_cols
        )
    )


def _try_cast_field(field: StructField) -> Column:
    return col(quote_identifier(field.name)).try_cast(field.dataType)


def _validate_casts(df: DataFrame, fields: list[StructField]) -> None:
    error_messages = []
    for field in fields:
        value = col(quote_identifier(field.name))
        prefix = lit(
            f"{field.name} must be {field.dataType.simpleString()}, but holds "
        )
        is_invalid = value.isNotNull() & _try_cast_field(field).isNull()
        source_type = df.schema[field.name].dataType
        if (
            isinstance(field.dataType, IntegralType | DecimalType | DateType)
            and source_type != StringType()
        ):
            is_invalid |= _try_cast_field(field) != value
        error_messages.append(when(is_invalid, concat(prefix, value.cast("string"))))
    first_error = (
        df.select(coalesce(*error_messages).alias("complaint")).dropna().first()
    )
    if first_error is not None:
        raise SchemaMismatchError(first_error.complaint)
