"""Global ordering and ranking without moving all rows into a single partition.

Rows are range-partitioned into sorted files. A row's global position is its index within its file
plus the row counts of the preceding files, so only the per-file totals go through a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct
from pyspark.sql.types import StructType

from smeltery.operators.joins import lookup_join
from smeltery.tables.scratch import scratch_path

# Spark pads part file numbers to five digits, so beyond this limit the names no longer sort numerically.
# The limit also keeps the offsets, one per file, small enough to broadcast.
_MAX_FILES = 100_000


def write_sorted(
    df: DataFrame, order_by: Sequence[Column | str], path: str, files: int | None = None
) -> None:
    """Write a new directory of Parquet files that are globally sorted when read in file name order.

    ``order_by`` should be unique per row, since tied rows go to the same file. If ``files`` is omitted,
    Spark chooses the file count from the data size. In either case the limit is 100,000 files.
    """
    if files and files > _MAX_FILES:
        raise ValueError(
            f"a sorted folder holds at most {_MAX_FILES} files, got {files}"
        )
    if (
        not files
        and int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_FILES
    ):
        files = _MAX_FILES
    partitioned = (
        df.repartitionByRange(files, *order_by)
        if files
        else df.repartitionByRange(*order_by)
    )
    partitioned.sortWithinPartitions(*order_by).write.option(
        "maxRecordsPerFile", 0
    ).parquet(path)


def read_with_positions(
    spark: SparkSession, path: str, schema: StructType, position_col: str
) -> DataFrame:
    """Read the output of ``write_sorted``, adding a 1-based global row number as ``position_col``."""
    df = _read_with_file_positions(spark, path, schema)
    offsets = (
        df.groupBy("_file")
        .count()
        .select("_file", _sum_preceding_files("count").alias("_rows_before"))
    )
    return df.join(broadcast(offsets), "_file").select(
        *schema.names, _position().alias(position_col)
    )


def rank_within(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group. Unlike a window partition, a group may span many tasks."""
    path = scratch_path(df.sparkSession, "ranked")
    write_sorted(df, [group_col, *order_by], path)
    # Wrap the group key in a struct to make the join null-safe.
    indexed = read_with_positions(df.sparkSession, path, df.schema, "_position")
    indexed = indexed.withColumn("_group", struct(group_col))
    group_starts = indexed.groupBy("_group").agg(F.min("_position").alias("_start"))
    rank = col("_position") - col("_start") + 1
    return lookup_join(indexed, group_starts, "_group").select(
        *df.columns, rank.alias("rank")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a 1-based ``position``, and the inclusive ``running_total`` and ``grand_total`` of ``amount_col``."""
    path = scratch_path(df.sparkSession, "ranked")
    write_sorted(df, order_by, path)
    indexed = _read_with_file_positions(df.sparkSession, path, df.schema)

    offsets = (
        indexed.groupBy("_file")
        .agg(count("*").alias("rows"), F.sum(amount_col).alias("amount"))
        .select(
            "_file",
            _sum_preceding_files("rows").alias("_rows_before"),
            _sum_preceding_files("amount").alias("_amount_before"),
            F.sum("amount")
            .over(_files(Window.unboundedFollowing))
            .alias("grand_total"),
        )
    )
    file_window = (
        Window.partitionBy("_file")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_amount_before") + F.sum(amount_col).over(file_window)
    return indexed.join(broadcast(offsets), "_file").select(
        *df.columns,
        _position().alias("position"),
        running_total.alias("running_total"),
        "grand_total",
    )


def _read_with_file_positions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    file_name = col("_metadata.file_name")
    row_index = col("_metadata.row_index")
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select("*", file_name.alias("_file"), row_index.alias("_place"))
    )


def _position() -> Column:
    return col("_rows_before") + col("_place") + 1


def _files(frame_end: int) -> WindowSpec:
    return Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, frame_end)


def _sum_preceding_files(col_name: str) -> Column:
    return coalesce(F.sum(col_name).over(_files(-1)), lit(0))
