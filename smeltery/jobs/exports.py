"""File exports for consumers outside the lake."""

from pyspark.sql import DataFrame

from smeltery.errors import FolderNotEmptyError
from smeltery.jobs.result import WRITTEN, JobResult
from smeltery.operators.ranking import read_with_positions, write_sorted
from smeltery.schemas import ORDERS, PURCHASE_DATE
from smeltery.tables.folders import Folder
from smeltery.tables.versioned import VersionedTable


def publish_table(
    table: VersionedTable, path: str, version: int | None = None
) -> JobResult:
    """Export a table version, by default the latest, to a new folder as plain Parquet.

    The export keeps the table's existing partitioning, so no shuffle is needed. An empty version
    is written as a single empty file that preserves the schema.
    """
    commit = table.snapshot(version)
    folder = Folder(table.spark, path)
    if folder.count("*"):
        raise FolderNotEmptyError(f"{folder.path} is not empty")
    partition_by = commit.partition_by if commit.table_rows else None
    table.read(commit.version).write.parquet(
        folder.path, mode="append", partitionBy=partition_by
    )
    return JobResult(WRITTEN, commit.table_rows, commit.version)


def export_sorted_orders(
    orders: DataFrame, path: str, num_files: int | None = None
) -> DataFrame:
    """Write silver orders to a new folder, globally sorted across files by ascending order ID.

    Returns the exported rows, read back with their global ``sort_position``.
    """
    export_df = orders.select("order_id", "customer_id", "order_status", PURCHASE_DATE)
    write_sorted(export_df, ORDERS.keys, path, num_files)
    return read_with_positions(
        orders.sparkSession, path, export_df.schema, "sort_position"
    )
