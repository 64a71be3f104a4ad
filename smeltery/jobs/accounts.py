"""Maintain the account state table from the daily status feed."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.errors import VersionNotFoundError
from smeltery.jobs.result import JobResult
from smeltery.schemas import STATUS_FEED
from smeltery.sources.deliveries import split_by_landing_time, landed_after
from smeltery.sources.inline import create_inferred_df
from smeltery.star import get_latest_records
from smeltery.tables.versioned import VersionedTable

ACCOUNTS = "accounts"
ACCOUNT_SCHEMA = "client_id bigint, client_name string, status string"

# Each version records the landing times of the last applied batch and of all rolled-back batches.
APPLIED_BATCH = "status_batch"
UNDONE_BATCHES = "undone_status_batches"


def current_accounts(feed_df: DataFrame) -> DataFrame:
    """Return the latest state of each client in the given feed rows."""
    return get_latest_records(feed_df, STATUS_FEED, ["client_name", "status"])


def apply_batches(table: VersionedTable, feed_df: DataFrame) -> list[JobResult]:
    """Upsert all unprocessed batches, oldest first, committing one version per batch.

    Each version records its batch, so an interrupted job can safely be rerun with the full feed.
    """
    pending = split_by_landing_time(
        feed_df.filter(landed_after(table.progress(APPLIED_BATCH)))
    )
    undone = _get_undone_batches(table)
    return [
        _apply_batch(table, df, landed_at)
        for landed_at, df in pending.items()
        if str(landed_at) not in undone
    ]


def undo_batch(
    table: VersionedTable, feed_df: DataFrame, landed_at: datetime
) -> list[JobResult]:
    """Permanently roll back a batch by restoring the preceding version and replaying later batches.

    The restore and the replays commit new versions, so the history keeps both the bad batch and its rollback.
    Raises ``ValueError`` if a later change, such as a correction, cannot be replayed from the feed.
    """
    undone = ",".join([*_get_undone_batches(table), str(landed_at)])
    table.restore(
        _find_version_before_batch(table, str(landed_at)),
        progress={UNDONE_BATCHES: undone},
    )
    return apply_batches(table, feed_df)


def apply_corrections(
    table: VersionedTable, rows: Iterable[Sequence[object]], columns: Sequence[str]
) -> JobResult:
    """Validate a small set of manual corrections against the table schema and upsert them.

    Only files that contain a corrected client are rewritten, regardless of table size.
    """
    return JobResult.of(
        table.upsert(create_inferred_df(table.spark, rows, columns), STATUS_FEED.keys)
    )


def _apply_batch(
    table: VersionedTable, batch_df: DataFrame, landed_at: datetime
) -> JobResult:
    latest_df = current_accounts(batch_df)
    return JobResult.of(
        table.upsert(
            latest_df, STATUS_FEED.keys, progress={APPLIED_BATCH: str(landed_at)}
        )
    )


def _get_undone_batches(table: VersionedTable) -> list[str]:
    undone = table.progress(UNDONE_BATCHES)
    return undone.split(",") if undone else []


def _find_version_before_batch(table: VersionedTable, batch_id: str) -> int:
    """Walk back through the latest commit's lineage and return the version preceding the batch."""
    commit = table.snapshot()
    while commit.read_version is not None:
        if commit.operation == "RESTORE":
            commit = table.snapshot(commit.restored_version)
            continue
        parent = table.snapshot(commit.read_version)
        applied_batch = commit.progress.get(APPLIED_BATCH)
        is_batch_commit = applied_batch != parent.progress.get(APPLIED_BATCH)
        if is_batch_commit and applied_batch == batch_id:
            return parent.version
        if not is_batch_commit and commit.operation != "COMPACT":
            raise ValueError(
                f"undoing the batch would also lose version {commit.version} of {table.path}"
            )
        commit = parent
    if commit.progress.get(APPLIED_BATCH) == batch_id:
        raise VersionNotFoundError(
            f"{table.path} has no version before the batch of {batch_id}"
        )
    raise ValueError(f"{table.path} doesn't hold a batch of {batch_id}")
