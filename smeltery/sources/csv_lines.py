"""Parse malformed CSV files line by line, so that a bad line never affects another.

Every function works on rows of ``file_name``, ``line_no`` and ``line``. Line 1 is the header, empty
lines are skipped, and multiline records are not supported. Large files are split across tasks.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_position,
    bit_and,
    bool_or,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    split,
    when,
)
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from smeltery.functions.csv_text import (
    NUMERIC_TYPES,
    empty_as_null,
    compatible_type_mask,
    has_leading_zero,
    narrowest_type,
    split_fields,
    parse_as_type,
)
from smeltery.functions.rows import first_reason
from smeltery.operators.joins import lookup_join
from smeltery.tables.scratch import materialize

ADDED_COLUMNS = "added_columns"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as numbered lines."""
    return number_lines(read_file_splits(spark, path))


def read_file_splits(
    spark: SparkSession,
    path: str,
    line_sep: str | None = None,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Read lines with their file split's offset (``piece_start``) and an ID sequential within it (``serial``).

    Use ``extra_cols`` to select additional file metadata.
    """
    return spark.read.text(path, lineSep=line_sep).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("piece_start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
        *extra_cols,
    )


def number_lines(file_splits: DataFrame) -> DataFrame:
    """Convert each ``serial`` to a per-file ``line_no``, offset by the line counts of the preceding splits.

    This avoids processing a whole file in a single task.
    """
    split_keys = ["file_name", "piece_start"]
    lines = materialize(file_splits, "lines")
    running_line_count = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("piece_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("length"), F.max("serial").alias("last_serial"))
        .select(*split_keys, (running_line_count - col("last_serial")).alias("shift"))
    )
    return (
        lookup_join(lines, materialize(offsets, "shifts"), split_keys, "inner")
        .withColumn("serial", col("serial") + col("shift"))
        .withColumnRenamed("serial", "line_no")
        .drop("piece_start", "shift")
    )


def split_lines(
    lines: DataFrame, is_valid_header: Callable[[Column], Column]
) -> DataFrame:
    """Split each data line into ``fields``, adding its header's ``names`` and a rejection ``reason``.

    The reason is the first of ``bad_header``, ``bad_quoting`` and ``field_count`` that applies, or null.
    """
    data_lines = lines.filter((col("line_no") != 1) & (col("line") != ""))
    headers = get_header_names(lines).withColumn("fits", is_valid_header(col("names")))
    reason = first_reason(
        bad_header=~col("fits").eqNullSafe(True),
        bad_quoting=isnull("fields"),
        field_count=size("fields") != size("names"),
    )
    tokenized = lookup_join(data_lines, headers, "file_name").withColumn(
        "fields", split_fields(col("line"))
    )
    return tokenized.withColumn("reason", reason).drop("fits")


def holds_columns(wanted: Sequence[str], names: Column) -> Column:
    """Check that a header has all ``wanted`` columns, in any order, and no duplicates. Extra columns are allowed."""
    has_required = size(array_except(lit(list(wanted)), names)) == 0
    return has_required & (size(array_distinct(names)) == size(names))


def get_field_by_name(name: str) -> Column:
    """Return a column's raw value from a ``split_lines`` row, or null if it is missing or empty."""
    return empty_as_null(get("fields", array_position("names", name).cast("int") - 1))


def parse_lines(
    lines: DataFrame, schema: StructType, by_name: bool = False
) -> DataFrame:
    """Validate each data line against ``schema``, adding its typed fields and a rejection ``reason``.

    The reason is null for a valid line. Otherwise it is one from ``split_lines``, ``bad_timestamp`` or
    ``bad_value``, and the field values are undefined. The header must match the schema exactly unless
    ``by_name`` is set, which allows extra columns and any order. Their raw values go in the ``added_columns`` map.
    """
    schema_names = lit(schema.names)
    tokenized = split_lines(
        lines,
        partial(holds_columns, schema.names) if by_name else schema_names.eqNullSafe,
    )
    raw_values = {
        name: (
            get_field_by_name(name) if by_name else empty_as_null(get("fields", index))
        )
        for index, name in enumerate(schema.names)
    }
    parsed = tokenized.withColumns(
        {
            field.name: parse_as_type(raw_values[field.name], field.dataType)
            for field in schema
        }
    )

    bad_timestamp = bad_value = lit(False)
    for field in schema:
        parse_failed = raw_values[field.name].isNotNull() & isnull(field.name)
        if field.dataType == TimestampNTZType():
            bad_timestamp |= parse_failed
        elif field.dataType != StringType():
            bad_value |= parse_failed

    field_map = when(isnull("reason"), map_from_arrays("names", "fields"))
    added_fields = map_filter(
        field_map,
        lambda name, value: ~array_contains(schema_names, name) & (value != ""),
    )
    reason = coalesce(
        "reason", first_reason(bad_timestamp=bad_timestamp, bad_value=bad_value)
    )
    extra_cols = [added_fields.alias(ADDED_COLUMNS)] if by_name else []
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        *schema.names,
        *extra_cols,
        reason.alias("reason"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type for each column of each file, using only well-formed lines.

    ``loses_zeros`` flags a numeric type that would drop leading zeros, e.g. from a zip code.
    """
    headers = get_header_names(lines)
    data_lines = lines.filter((col("line_no") > 1) & (col("line") != ""))
    field_counts = headers.select("file_name", size("names").alias("width"))

    value = col("value")
    valid_fields = when(size("fields") == col("width"), col("fields"))
    column_stats = (
        lookup_join(data_lines, field_counts, "file_name", "inner")
        .withColumn("fields", split_fields(col("line")))
        .select("file_name", posexplode_outer(valid_fields).alias("place", "value"))
        .filter(value != "")
        .groupBy("file_name", "place")
        .agg(
            count("*").alias("value_count"),
            bit_and(compatible_type_mask(value)).alias("types"),
            bool_or(has_leading_zero(value)).alias("has_zeros"),
        )
    )

    inferred_type = narrowest_type(col("types"))
    return (
        headers.select("file_name", posexplode("names").alias("place", "column_name"))
        .join(column_stats, ["file_name", "place"], "left")
        .fillna({"value_count": 0, "has_zeros": False})
        .select(
            "file_name",
            (col("place") + 1).alias("column_position"),
            "column_name",
            inferred_type.alias("inferred_type"),
            "value_count",
            (inferred_type.isin(*NUMERIC_TYPES) & col("has_zeros")).alias(
                "loses_zeros"
            ),
        )
    )


def get_header_names(lines: DataFrame) -> DataFrame:
    """Return the column ``names`` of each file.

    The result is materialized so that Spark knows its size and, if small, broadcasts it to avoid shuffling the lines.
    """
    headers = lines.filter(col("line_no") == 1).select(
        "file_name", split("line", ",", -1).alias("names")
    )
    return materialize(headers, "headers")
