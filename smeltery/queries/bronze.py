"""Bronze tables built from the archive: malformed CSV files, reruns, late-arriving data and compaction."""

from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from smeltery.errors import EmptyInputError
from smeltery.functions.days import parse_day
from smeltery.jobs.bronze import to_bronze_orders, ingest_order_lines, store_orders
from smeltery.jobs.exports import publish_table
from smeltery.jobs.onboarding import describe_columns, onboard_source
from smeltery.operators.joins import lookup_join
from smeltery.plans.logged_runs import (
    get_successful_bronze_runs,
    last_runs,
    reload_late_days,
    replay_runs,
    get_rows_visible_to_runs,
)
from smeltery.queries.defaults import SECOND_LOAD_FROM
from smeltery.schemas import (
    FULL_LOAD_SOURCES,
    INGESTED_AT,
    ORDERS,
    PURCHASE_DATE,
    Source,
)
from smeltery.session import run_concurrently
from smeltery.sources.archive import Archive
from smeltery.sources.csv_lines import ADDED_COLUMNS, infer_column_types
from smeltery.sources.deliveries import landed_before, landed_on_time
from smeltery.sources.inline import create_empty_df, create_typed_df
from smeltery.tables.lake import ORDER_LINES, Lake
from smeltery.tables.maintenance import compact, count_files_per_partition
from smeltery.tables.scratch import scratch_path

_INGESTED_ORDERS_SCHEMA = """
    order_id string, customer_id string, order_status string, landed_at timestamp_ntz,
    purchase_date date, _ingested_at timestamp_ntz
"""

_ONBOARDED_COLUMNS_SCHEMA = """
    table_name string, column_name string, stored_type string,
    row_count bigint, value_count bigint, value_sum double
"""


def csv_orders_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw order files into bronze and return the valid records with file name and line number."""
    return (
        _build_lake_from_order_lines(spark, data_dir)
        .bronze(ORDER_LINES)
        .read()
        .drop(INGESTED_AT)
    )


def csv_orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines of the raw order files with file name, line number and reason."""
    return _build_lake_from_order_lines(spark, data_dir).quarantine(ORDER_LINES).read()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw file and flag those that would drop leading zeros."""
    return infer_column_types(Archive(spark, data_dir).csv_lines())


def csv_header_drift_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw order file by its own header and return valid records, with ``order_channel`` if present."""
    bronze_orders = (
        _build_lake_from_order_lines(spark, data_dir, by_name=True)
        .bronze(ORDER_LINES)
        .read()
    )
    channel = col(ADDED_COLUMNS)["order_channel"]
    return bronze_orders.withColumn("order_channel", channel).drop(
        ADDED_COLUMNS, INGESTED_AT
    )


def new_source_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw customer, product and item files with inferred schemas and profile their silver columns."""
    lines = Archive(spark, data_dir).csv_lines()
    lake = Lake.scratch(spark)

    def onboard(source: Source) -> DataFrame:
        with suppress(EmptyInputError):
            return describe_columns(
                lake, onboard_source(lake, lines, source.name, source.keys)
            )
        return create_empty_df(spark, _ONBOARDED_COLUMNS_SCHEMA)

    reports = run_concurrently(
        spark, [partial(onboard, source) for source in FULL_LOAD_SOURCES]
    )
    return reduce(DataFrame.union, reports)


def plain_parquet_publish(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Publish two versions of bronze orders as plain Parquet and read both back.

    Version 0 has the rows landed before ``cutoff``. Version 1 reloads the partitions that received more rows.
    """
    orders = to_bronze_orders(Archive(spark, data_dir).rows(ORDERS))
    table = Lake.scratch(spark).bronze(ORDERS.name)
    dates_to_reload = (
        orders.filter(~landed_before(cutoff)).select(PURCHASE_DATE).distinct()
    )
    table.replace_partitions(orders.filter(landed_before(cutoff)))
    table.replace_partitions(
        lookup_join(orders, dates_to_reload, PURCHASE_DATE, "left_semi")
    )

    def publish_and_read(version: int) -> DataFrame:
        publish_table(table, path := scratch_path(spark, "published"), version)
        version_col = lit(version).cast("bigint").alias("version")
        return spark.read.parquet(path).select(
            version_col, *ORDERS.schema.names, PURCHASE_DATE
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(publish_and_read, version) for version in (0, 1)]
        ),
    )


def bronze_append_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged bronze order runs in append mode, so a rerun duplicates the rows already loaded."""
    return _replay_bronze_orders(spark, data_dir, append=True)


def bronze_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged bronze order runs with partition overwrite, so each date reflects its latest run."""
    return _replay_bronze_orders(spark, data_dir, append=False)


def late_orders_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the dates that received rows after their last run and report the resulting bronze row counts."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    landed_orders = archive.rows(ORDERS)
    attempts = archive.task_attempts()
    store_orders(
        lake,
        get_rows_visible_to_runs(
            landed_orders, last_runs(get_successful_bronze_runs(attempts))
        ).drop(INGESTED_AT),
    )

    reloaded_days = reload_late_days(lake, landed_orders, attempts)
    bronze_orders = lake.bronze(ORDERS.name).read_or_empty("purchase_date date")
    rows_per_day = bronze_orders.groupBy(PURCHASE_DATE).agg(
        count("*").alias("reloaded_rows")
    )
    return reloaded_days.join(rows_per_day, PURCHASE_DATE)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append on-time and late orders, compact the table, and report row and file counts per partition."""
    landed_orders = Archive(spark, data_dir).rows(ORDERS)
    lake = Lake.scratch(spark)
    store_orders(lake, landed_orders.filter(landed_on_time()), append=True)
    store_orders(lake, landed_orders.filter(~landed_on_time()), append=True)

    bronze, file_counts = lake.bronze(ORDERS.name), []
    if bronze.exists():
        files_before = count_files_per_partition(bronze.snapshot())
        files_after = count_files_per_partition(compact(bronze))
        file_counts = [
            (parse_day(day), files_before[day], files_after[day])
            for day in files_before
        ]
    file_counts_df = create_typed_df(
        spark,
        file_counts,
        "purchase_date date, files_before bigint, files_after bigint",
    )
    return (
        bronze.read_or_empty("purchase_date date, order_id string")
        .groupBy(PURCHASE_DATE)
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("order_count"),
        )
        .join(file_counts_df, PURCHASE_DATE)
    )


def _build_lake_from_order_lines(
    spark: SparkSession, data_dir: str, by_name: bool = False
) -> Lake:
    lines = Archive(spark, data_dir).csv_lines()
    lake = Lake.scratch(spark)
    ingest_order_lines(
        lake, lines.filter(col("file_name").startswith("orders/")), by_name
    )
    return lake


def _replay_bronze_orders(
    spark: SparkSession, data_dir: str, append: bool
) -> DataFrame:
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    replay_runs(lake, archive.rows(ORDERS), archive.task_attempts(), append)
    return lake.bronze(ORDERS.name).read_or_empty(_INGESTED_ORDERS_SCHEMA)
