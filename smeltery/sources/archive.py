"""The landing archive: the full history of landed rows, stored as one Parquet table per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.schemas import (
    CSV_LINES_SCHEMA,
    SOURCES,
    STATUS_FEED,
    TASK_ATTEMPTS_SCHEMA,
    Source,
)
from smeltery.sources.landing import as_records


class Archive:
    """Reader for a folder with ``landing_<source>``, ``status_feed``, ``landing_csv_lines`` and ``task_runs``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def rows(self, source: Source) -> DataFrame:
        """Read all raw batches of a source, which may contain null keys and duplicate rows."""
        return self._read(
            source.name if source == STATUS_FEED else f"landing_{source.name}",
            source.schema,
        )

    def csv_lines(self) -> DataFrame:
        """Read the CSV files that were archived unparsed, one row per text line."""
        return self._read("landing_csv_lines", CSV_LINES_SCHEMA)

    def task_attempts(self) -> DataFrame:
        """Read the scheduler log, one row per attempt of a daily task."""
        return self._read("task_runs", TASK_ATTEMPTS_SCHEMA)

    def source(self, name: str) -> Source:
        if name not in SOURCES:
            raise ValueError(
                f"expected one of the sources {', '.join(SOURCES)}, got {name!r}"
            )
        return SOURCES[name]

    def records(self, source: Source) -> DataFrame:
        return as_records(self.rows(source))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{self._folder}/{table}.parquet"
        )
