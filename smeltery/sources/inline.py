"""Create small DataFrames from in-memory rows. Reading them does not trigger a Spark job."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_inferred_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], columns: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with the given column names, inferring types from the values.

    A column containing only ``None`` gets the null type, which can be cast to any target column type.
    """
    return spark.createDataFrame(pa.table(_rows_to_columns(rows, columns)))


def create_typed_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with an explicit schema."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(_rows_to_columns(rows, schema.names), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_typed_df(spark, [], schema)


def _rows_to_columns(
    rows: Iterable[Sequence[object]], columns: Sequence[str]
) -> dict[str, list[object]]:
    values: dict[str, list[object]] = {name: [] for name in columns}
    for row in rows:
        if len(row) != len(values):
            raise ValueError(
                f"the row {row!r} doesn't have one value for each of {list(columns)}"
            )
        for name, value in zip(columns, row):
            values[name].append(value)
    return values
