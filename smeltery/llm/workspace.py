"""Intermediate tables materialized between the steps of an operator.

Tables are written to the shared directory, so losing an executor recomputes at most one step. A step's shuffle
files are cleaned up as soon as its table is written, so disks only need enough space for the largest step.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from smeltery.session import setting
from smeltery.tables.scratch import materialize, pinned


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to a table that persists for the lifetime of the application."""
    with _low_disk_usage_settings(df.sparkSession):
        return materialize(df, label)


class Workspace(ExitStack):
    """A context manager for temporary tables that are deleted on exit."""

    def store(self, df: DataFrame, label: str) -> DataFrame:
        with _low_disk_usage_settings(df.sparkSession):
            return self.enter_context(pinned(df, label))[0]


@contextmanager
def _low_disk_usage_settings(spark: SparkSession) -> Iterator[None]:
    with (
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
    ):
        yield
