from pathlib import Path

import pytest

from smeltery import VersionedTable
from smeltery.errors import VersionExpiredError
from smeltery.sources.inline import create_typed_df
from smeltery.tables.maintenance import (
    compact,
    expire_versions,
    count_files_per_partition,
)
from tests.comparing import collect_sorted_rows

SCHEMA = "key int, day int"
ROWS = [(1, 1), (1, 1), (2, 2)]


@pytest.fixture
def appended(spark, tmp_path):
    """Return a table with two files in partition day=1 and one in day=2."""
    table = VersionedTable(spark, tmp_path / "daily", partition_by="day")
    table.append(create_typed_df(spark, ROWS[1:], SCHEMA))
    table.append(create_typed_df(spark, ROWS[:1], SCHEMA))
    return table


def count_files_on_disk(table):
    return len(list(Path(table.path).rglob("*.parquet")))


def test_compaction_rewrites_only_multi_file_partitions_and_preserves_rows(appended):
    commit = compact(appended)
    assert count_files_per_partition(commit) == {"1": 1, "2": 1}
    assert (commit.metrics["files_removed"], commit.metrics["files_added"]) == (2, 1)
    assert collect_sorted_rows(appended.read()) == ROWS
    assert compact(appended).version == commit.version


def test_compaction_skips_large_files(appended):
    assert compact(appended, target_bytes=100).version == 1


@pytest.mark.parametrize(
    ("partition_by", "day"), [(None, "NULL"), ("day", "NULL"), ("day", "'2017-05-01'")]
)
def test_compaction_splits_large_partition_into_evenly_sized_files(
    spark, tmp_path, partition_by, day
):
    table = VersionedTable(spark, tmp_path / "large", partition_by)
    for start in range(0, 80_000, 10_000):
        ids_df = spark.range(start, start + 10_000)
        table.append(ids_df.selectExpr("xxhash64(id) AS key", f"date({day}) AS day"))
    before_df = table.read()

    file_sizes = compact(
        table, target_bytes=sum(table.snapshot().files.values()) // 3 + 1
    ).files.values()
    assert len(file_sizes) == 3
    assert max(file_sizes) < 1.1 * min(file_sizes)
    assert table.read().count() == table.read().intersect(before_df).count() == 80_000


def test_expiry_deletes_only_files_unreferenced_by_retained_versions(appended):
    compact(appended)
    cleanup = expire_versions(appended, keep=1)
    assert (list(cleanup.expired_versions), cleanup.removed_files) == ([0, 1], 2)
    assert count_files_on_disk(appended) == 2
    assert collect_sorted_rows(appended.read()) == ROWS
    assert appended.history().count() == 3
    assert expire_versions(appended, keep=1).removed_files == 0
    with pytest.raises(VersionExpiredError):
        appended.read(version=1)
    with pytest.raises(VersionExpiredError):
        appended.restore(0)


def test_expiry_reports_files_from_earlier_runs_without_deleting_them(spark, appended):
    compact(appended)
    cleanup = expire_versions(VersionedTable(spark, appended.path), keep=1)
    assert (cleanup.removed_files, len(cleanup.unused_files)) == (0, 2)
    assert count_files_on_disk(appended) == 4


def test_expiry_preserves_files_pending_commit(spark, appended):
    appended.data.write(
        create_typed_df(spark, [(3, 3)], SCHEMA), version=2, partition_by="day"
    )
    expire_versions(appended, keep=1)
    assert count_files_on_disk(appended) == 4


def test_expiry_requires_at_least_one_retained_version(table):
    with pytest.raises(ValueError, match="at least one"):
        expire_versions(table, keep=0)
