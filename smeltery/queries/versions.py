"""Merge, time travel and maintenance queries on versioned tables loaded from the archive in batches."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from smeltery.audits import history
from smeltery.errors import EmptyInputError
from smeltery.functions.rows import first_reason
from smeltery.jobs.accounts import ACCOUNT_SCHEMA, ACCOUNTS, apply_batches, undo_batch
from smeltery.jobs.silver import replace_with_cleansed
from smeltery.operators.joins import lookup_join
from smeltery.schemas import CUSTOMERS, LANDED_AT, PRODUCTS, STATUS_FEED, Source
from smeltery.sources.archive import Archive
from smeltery.sources.deliveries import deliveries, landed_after, get_landing_times
from smeltery.sources.inline import create_empty_df, create_typed_df
from smeltery.star import get_latest_records
from smeltery.tables.lake import Lake
from smeltery.tables.maintenance import expire_versions
from smeltery.tables.versioned import VersionedTable


def status_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every daily batch into the accounts table and return each client's latest name and status."""
    return _build_accounts_table(spark, data_dir).read_or_empty(ACCOUNT_SCHEMA)


def time_travel_first_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read version 0 of the accounts table after all later batches have been merged."""
    return _build_accounts_table(spark, data_dir).read_or_empty(
        ACCOUNT_SCHEMA, version=0
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit history of the accounts table, with operations, row counts and timestamps."""
    commits = _build_accounts_table(spark, data_dir).history()
    operation_cols = ["operation", "write_mode", "merge_key", "read_version"]
    return commits.select(
        "version", *operation_cols, "source_rows", "table_rows", "committed_at"
    )


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source, updated, changed, inserted and untouched row counts per accounts table merge."""
    merges = (
        _build_accounts_table(spark, data_dir)
        .history()
        .filter(col("operation") == "MERGE")
    )
    metric_cols = [
        "source_rows",
        "updated_rows",
        "changed_rows",
        "inserted_rows",
        "kept_rows",
    ]
    return merges.select("version", *metric_cols)


def version_restore(
    spark: SparkSession, data_dir: str, bad_batch_index: int = 1
) -> DataFrame:
    """Return the accounts table after reverting the batch at the given zero-based index."""
    table = _build_accounts_table(spark, data_dir)
    feed = Archive(spark, data_dir).rows(STATUS_FEED)
    landing_times = get_landing_times(feed)
    if bad_batch_index < len(landing_times):
        undo_batch(table, feed, landing_times[bad_batch_index])
    return table.read_or_empty(ACCOUNT_SCHEMA)


def version_retention(
    spark: SparkSession, data_dir: str, retain_last: int = 2
) -> DataFrame:
    """Expire old accounts table versions, then list all versions with row counts for those retained."""
    table = _build_accounts_table(spark, data_dir)
    if table.exists():
        expire_versions(table, retain_last)
    version_states = [
        (version, not table.log.is_expired(version)) for version in table.log.versions()
    ]
    counts = (
        _read_all_versions(table, ACCOUNT_SCHEMA)
        .groupBy("version")
        .agg(
            count("*").alias("row_count"),
            count_if(col("status") == "active").alias("active_rows"),
        )
    )
    count_exprs = {
        name: when(col("readable"), coalesce(name, lit(0)))
        for name in counts.columns[1:]
    }
    versions = create_typed_df(
        spark, version_states, "version bigint, readable boolean"
    )
    return versions.join(counts, "version", "left").withColumns(count_exprs)


def merge_upsert_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the later raw batches into the first raw batch and label each row with its merge action.

    The ``action`` of a target row is ``kept``, ``updated`` or ``inserted``. Ambiguous source rows are
    quarantined and returned as ``rejected``.
    """
    feed = Archive(spark, data_dir).rows(STATUS_FEED)
    lake = Lake.scratch(spark)
    table = lake.silver(ACCOUNTS)
    quarantine = lake.quarantine(ACCOUNTS)
    is_later_batch = landed_after(feed.agg(F.min(LANDED_AT)).first()[0])
    first_commit = table.overwrite(feed.filter(~is_later_batch))
    table.merge(feed.filter(is_later_batch), STATUS_FEED.keys, quarantine=quarantine)

    existing_keys = (
        table.read(first_commit.version)
        .select("client_id", lit(True).alias("was_known"))
        .distinct()
    )
    action = first_reason(
        kept=~is_later_batch, updated=col("was_known"), inserted=lit(True)
    )
    merged_df = lookup_join(table.read(), existing_keys, "client_id").select(
        *feed.columns, action.alias("action")
    )
    rejected_df = quarantine.read_or_empty(feed.schema).withColumn(
        "action", lit("rejected")
    )
    return merged_df.unionByName(rejected_df).drop(LANDED_AT)


def merge_on_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later account batches into the first without reopening closed accounts.

    If the target row is closed or has a null status, it is retained and the source row is also inserted.
    """
    feed = Archive(spark, data_dir).rows(STATUS_FEED)
    table = Lake.scratch(spark).silver(ACCOUNTS)
    is_later_batch = landed_after(feed.agg(F.min(LANDED_AT)).first()[0])
    condition = "target.account_id = source.client_id AND target.status <> 'closed'"
    for batch_filter in (~is_later_batch, is_later_batch):
        table.merge_on(
            get_latest_records(feed.filter(batch_filter), STATUS_FEED),
            condition,
            {"account_id": "client_id"},
        )
    return table.read()


def time_travel_after_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every version of silver products by version number after full loads have overwritten it."""
    return _read_all_versions(
        _build_full_load_table(spark, data_dir, PRODUCTS),
        "product_id string, product_category_name string, product_photos_qty int, product_weight_g int",
    )


def version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inserted, updated or deleted by each full load, with old and new locations."""
    table = _build_full_load_table(spark, data_dir, CUSTOMERS)
    if not table.exists():
        table.overwrite(create_empty_df(spark, CUSTOMERS.schema))
    location_cols = [
        col(f"{side}.customer_{field}").alias(f"{side}_{field}")
        for side in ("old", "new")
        for field in ("city", "state")
    ]
    changes = history.version_changes(table, CUSTOMERS.keys)
    return changes.select("version", "customer_id", "change_type", *location_cols)


def _build_accounts_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = Lake.scratch(spark).silver(ACCOUNTS)
    apply_batches(table, Archive(spark, data_dir).rows(STATUS_FEED))
    return table


def _build_full_load_table(
    spark: SparkSession, data_dir: str, source: Source
) -> VersionedTable:
    lake = Lake.scratch(spark)
    for snapshot in deliveries(Archive(spark, data_dir).rows(source)):
        with suppress(EmptyInputError):
            replace_with_cleansed(lake, source.name, snapshot, source.keys)
    return lake.silver(source.name)


def _read_all_versions(table: VersionedTable, schema_ddl: str) -> DataFrame:
    """Union the ``schema_ddl`` columns of all unexpired versions, tagging each row with its ``version``."""
    empty_df = create_empty_df(table.spark, f"version bigint, {schema_ddl}")
    readable_versions = [
        version for version in table.log.versions() if not table.log.is_expired(version)
    ]
    snapshots = (
        table.read(version).select(lit(version), *empty_df.columns[1:])
        for version in readable_versions
    )
    return reduce(DataFrame.union, snapshots, empty_df)
