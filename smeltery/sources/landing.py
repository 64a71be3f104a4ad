"""The landing zone interface and helpers used by the bronze jobs."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from smeltery.functions.days import timestamp_ntz_literal
from smeltery.functions.rows import quoted
from smeltery.schemas import LANDED_AT, Source

MALFORMED_RECORD = "_malformed_record"
BAD_HEADER = "_bad_header"
SOURCE_FILE = "_source_file"
SOURCE_FILE_TIME = "_source_file_time"


class Landing(Protocol):
    """Reader for a folder of landed files, in any format."""

    def source(self, name: str) -> Source:
        """Return the source with the given name."""

    def records(self, source: Source) -> DataFrame:
        """Read all records with the source columns, ``MALFORMED_RECORD``, ``BAD_HEADER`` and ``provenance_columns``.

        ``MALFORMED_RECORD`` holds the raw text of a record that doesn't match the schema, and is otherwise null.
        ``BAD_HEADER`` indicates whether the cause is an invalid file header.
        """


def provenance_columns() -> list[Column]:
    """Return columns for the path and modification time of a record's source file."""
    return [
        col("_metadata.file_path").alias(SOURCE_FILE),
        col("_metadata.file_modification_time").alias(SOURCE_FILE_TIME),
    ]


def as_records(rows: DataFrame) -> DataFrame:
    """Add provenance columns to rows read directly from typed files, and mark them all as well-formed."""
    error_cols = lit(None).cast("string").alias(MALFORMED_RECORD), lit(False).alias(
        BAD_HEADER
    )
    return rows.select("*", *error_cols, *provenance_columns())


def in_newest_export(records: DataFrame) -> Column:
    """Check whether a record belongs to the latest export in ``records``.

    Files without an explicit landing time count as one export, even if their modification times differ.
    Records with a null landing time are also included, since they cannot be shown to be older.
    """
    landed_at = col(LANDED_AT)
    uses_file_time = landed_at == col(SOURCE_FILE_TIME).cast("timestamp_ntz")
    max_time, max_file_time = records.agg(
        F.max(landed_at), F.max(when(uses_file_time, landed_at))
    ).first()
    return landed_at.isNull() | (
        uses_file_time
        if max_time == max_file_time
        else landed_at == timestamp_ntz_literal(max_time)
    )


def filter_well_formed(records: DataFrame, source: Source) -> DataFrame:
    """Drop malformed records and select the source's columns."""
    return records.filter(isnull(MALFORMED_RECORD)).select(quoted(source.schema.names))
