"""Landing to bronze: apply the schema, add an ingestion timestamp and otherwise store rows unchanged.

Empty input is not an error here. The job is skipped and the table is left unchanged.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import StructType

from smeltery.errors import EmptyInputError
from smeltery.functions.days import Day, parse_day
from smeltery.functions.rows import first_reason, quoted
from smeltery.jobs.result import SKIPPED, JobResult
from smeltery.operators.joins import lookup_join
from smeltery.schemas import (
    INGESTED_AT,
    LANDED_AT,
    ORDERS,
    PURCHASE_DATE,
    PURCHASE_TIME,
    START_DAY,
    Source,
)
from smeltery.sources.csv_lines import parse_lines
from smeltery.sources.landing import (
    BAD_HEADER,
    MALFORMED_RECORD,
    SOURCE_FILE,
    SOURCE_FILE_TIME,
    Landing,
    in_newest_export,
    filter_well_formed,
)
from smeltery.star import with_purchase_date
from smeltery.tables.commits import Commit
from smeltery.tables.lake import ORDER_LINES, Lake
from smeltery.tables.scratch import pinned
from smeltery.tables.versioned import VersionedTable

REASON = "reason"


def ingest_orders_day(
    lake: Lake, landing: Landing, day: Day = START_DAY, append: bool = False
) -> JobResult:
    """Ingest the orders for one purchase date, regardless of landing time.

    Overwrites that date's partition unless ``append`` is set. Other partitions are never modified.
    """
    return ingest_orders(lake, landing, col(PURCHASE_DATE) == parse_day(day), append)


def ingest_orders(
    lake: Lake, landing: Landing, date_filter: Column, append: bool = False
) -> JobResult:
    """Ingest the orders matching a filter on ``purchase_date``, in a single scan of the files.

    Records that violate the schema or lack a purchase time have no partition and are quarantined.
    """
    records = with_purchase_date(with_quarantine_reason(landing.records(ORDERS)))
    with pinned(records.filter(date_filter | isnotnull(REASON)), "orders") as (
        records,
        _,
    ):
        quarantined_rows = _quarantine(
            lake.quarantine(ORDERS.name), records.filter(isnotnull(REASON)), ORDERS
        )
        orders = records.filter(isnull(REASON)).select(*ORDERS.schema.names)
        return replace(
            store_orders(lake, orders, append), quarantined_rows=quarantined_rows
        )


def with_quarantine_reason(records: DataFrame) -> DataFrame:
    """Add a quarantine reason column, which is null for valid order records."""
    missing_time_reason = first_reason(no_purchase_time=isnull(PURCHASE_TIME))
    return records.withColumn(
        REASON, coalesce(_parse_error_reason(), missing_time_reason)
    )


def store_orders(lake: Lake, orders: DataFrame, append: bool = False) -> JobResult:
    """Write typed orders by purchase date, overwriting the affected partitions unless ``append`` is set."""
    table = lake.bronze(ORDERS.name)
    return _write_unless_empty(
        table.append if append else table.replace_partitions, to_bronze_orders(orders)
    )


def to_bronze_orders(orders: DataFrame) -> DataFrame:
    """Drop orders without a purchase time, then add the purchase date and ingestion timestamp."""
    return stamp(with_purchase_date(orders.filter(isnotnull(PURCHASE_TIME))))


def ingest_full_load(
    lake: Lake, landing: Landing, source_name: str, table_name: str | None = None
) -> JobResult:
    """Overwrite a bronze table with the source's latest export. The table name defaults to the source name.

    Older exports in the same folder are not loaded, even if the latest one has no valid records.
    """
    source = landing.source(source_name)
    name = table_name or source_name
    records = landing.records(source)

    # Count malformed records during the load, so the files are parsed again only if there are any.
    observation = Observation()
    observed_df = records.observe(
        observation, count(MALFORMED_RECORD).alias("malformed")
    )
    result = store_full_load(
        lake,
        name,
        filter_well_formed(observed_df.filter(in_newest_export(records)), source),
    )
    if not observation.get["malformed"]:
        return result
    malformed_df = records.filter(isnotnull(MALFORMED_RECORD)).withColumn(
        REASON, _parse_error_reason()
    )
    return replace(
        result,
        quarantined_rows=_quarantine(lake.quarantine(name), malformed_df, source),
    )


def store_full_load(lake: Lake, table_name: str, df: DataFrame) -> JobResult:
    """Overwrite a bronze table with typed rows."""
    return _write_unless_empty(lake.bronze(table_name).overwrite, stamp(df))


def ingest_order_lines(
    lake: Lake, lines: DataFrame, by_name: bool = False
) -> tuple[JobResult, dict[str, int]]:
    """Ingest malformed order files line by line and count the quarantined lines by reason.

    Every data line is written to either the bronze or the quarantine ``order_lines`` table, with its file
    name and line number. Each load overwrites both tables. ``by_name`` also accepts files with reordered
    or extra columns, and keeps the extra columns.
    """
    schema = StructType([field for field in ORDERS.schema if field.name != LANDED_AT])
    reason = coalesce(REASON, first_reason(no_purchase_time=isnull(PURCHASE_TIME)))
    parsed_df = parse_lines(lines, schema, by_name).withColumn(REASON, reason)
    parsed_df = parsed_df.withColumn("line", when(isnotnull(REASON), col("line")))

    bronze = lake.bronze(ORDER_LINES)
    quarantine = lake.quarantine(ORDER_LINES)
    with pinned(parsed_df, "lines") as (parsed_df, line_count):
        if not line_count and bronze.exists():
            return JobResult(SKIPPED), {}
        invalid_df = parsed_df.filter(isnotnull(REASON)).select(
            "file_name", "line_no", "line", REASON
        )
        quarantined_rows = quarantine.overwrite(invalid_df).source_rows
        commit = bronze.overwrite(
            to_bronze_orders(parsed_df.filter(isnull(REASON)).drop("line", REASON))
        )
    counts_by_reason = dict(quarantine.read().groupBy(REASON).count().collect())
    return (
        replace(JobResult.of(commit), quarantined_rows=quarantined_rows),
        counts_by_reason,
    )


def stamp(df: DataFrame) -> DataFrame:
    """Add the ingestion timestamp column if it is missing, using one value for the whole write."""
    return (
        df
        if INGESTED_AT in df.columns
        else df.withColumn(INGESTED_AT, current_timestamp())
    )


def _parse_error_reason() -> Column:
    return first_reason(
        bad_header=col(BAD_HEADER), malformed=isnotnull(MALFORMED_RECORD)
    )


def _write_unless_empty(write: Callable[..., Commit], df: DataFrame) -> JobResult:
    try:
        return JobResult.of(write(df, allow_empty=False))
    except EmptyInputError:
        return JobResult(SKIPPED)


def _quarantine(table: VersionedTable, records: DataFrame, source: Source) -> int:
    """Append invalid records, skipping already quarantined files because every run rereads them."""
    file_keys = [SOURCE_FILE, SOURCE_FILE_TIME]
    if table.exists():
        records = lookup_join(
            records, table.read().select(*file_keys).distinct(), file_keys, "left_anti"
        )
    records = records.select(
        *quoted(source.schema.names), REASON, MALFORMED_RECORD, *file_keys
    )
    return _write_unless_empty(table.append, stamp(records)).rows
