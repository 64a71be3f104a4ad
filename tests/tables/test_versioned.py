"""Tests for versioning, time travel and basic writes. All client records are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from smeltery import VersionedTable
from smeltery.errors import (
    ConcurrentCommitError,
    EmptyInputError,
    SchemaMismatchError,
    TableNotFoundError,
    VersionNotFoundError,
)
from smeltery.sources.inline import create_inferred_df, create_typed_df
from smeltery.tables import folders
from smeltery.tables.datafiles import MAX_EXPLICIT_PATHS
from tests.comparing import collect_sorted_rows

CLIENT_COLUMNS = ["client_id", "name", "status"]
DAY_ONE = [(1, "Teva", "active"), (2, "Nuvi", "dormant")]
DAY_TWO = [(1, "Teva", "closed"), (3, "Orlún", "active")]

FIRST, SECOND = date(2017, 5, 1), date(2017, 5, 2)


@pytest.fixture
def people(spark, table):
    for rows in (DAY_ONE, DAY_TWO):
        table.upsert(create_inferred_df(spark, rows, CLIENT_COLUMNS), ["client_id"])
    return table


@pytest.fixture
def daily(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "daily", partition_by="day")


def days(spark, *rows):
    return create_typed_df(spark, rows, "day date, key int")


def test_upsert_merges_rows_and_preserves_previous_version(people):
    assert collect_sorted_rows(people.read()) == [
        (1, "Teva", "closed"),
        (2, "Nuvi", "dormant"),
        (3, "Orlún", "active"),
    ]
    assert collect_sorted_rows(people.read(version=0)) == DAY_ONE


def test_history_is_loaded_from_storage(spark, people):
    history_df = VersionedTable(spark, people.path).history()
    columns = [
        "version",
        "operation",
        "write_mode",
        "merge_key",
        "read_version",
        "source_rows",
        "table_rows",
    ]
    assert collect_sorted_rows(
        history_df, *columns, "updated_rows", "inserted_rows", "kept_rows"
    ) == [
        (0, "WRITE", "Overwrite", None, None, 2, 2, None, None, None),
        (1, "MERGE", None, "client_id", 0, 2, 3, 1, 1, 1),
    ]
    (_, created_at), (_, merged_at) = collect_sorted_rows(
        history_df, "version", "committed_at"
    )
    assert created_at <= merged_at


def test_missing_table_has_no_history_and_raises_on_read(table):
    assert not table.exists()
    assert table.history().isEmpty()
    assert table.read_or_empty("key int").dtypes == [("key", "int")]
    with pytest.raises(TableNotFoundError):
        table.read()


def test_read_raises_for_unknown_version(people):
    for version in (-1, 2):
        with pytest.raises(VersionNotFoundError, match=f"no version {version}"):
            people.read(version)


def test_overwrite_changes_schema_and_preserves_previous_versions(spark, people):
    people.overwrite(create_inferred_df(spark, [(1.5,)], ["amount"]))
    assert collect_sorted_rows(people.read()) == [(1.5,)]
    assert collect_sorted_rows(people.read(version=0)) == DAY_ONE


def test_restore_reverts_rows_and_progress_in_new_version(spark, table):
    for batch_id, rows in enumerate((DAY_ONE, DAY_TWO)):
        table.append(
            create_inferred_df(spark, rows, CLIENT_COLUMNS),
            progress={"batch": batch_id},
        )
    commit = table.restore(0)
    assert (commit.version, commit.restored_version, commit.table_rows) == (2, 0, 2)
    assert collect_sorted_rows(table.read()) == DAY_ONE
    assert table.progress("batch") == 0
    assert table.read(version=1).count() == 4


def test_rejected_write_leaves_no_new_version_or_files(spark, people):
    files_before = sorted(Path(people.path).rglob("*.parquet"))
    with pytest.raises(EmptyInputError):
        people.overwrite(people.read().limit(0), allow_empty=False)
    with pytest.raises(SchemaMismatchError, match="status"):
        people.upsert(
            create_inferred_df(spark, [(1, "Teva")], ["client_id", "name"]),
            ["client_id"],
        )
    assert people.snapshot().version == 1
    assert sorted(Path(people.path).rglob("*.parquet")) == files_before


def test_read_ignores_uncommitted_files(spark, people):
    rows_before = collect_sorted_rows(people.read())
    people.data.write(
        create_inferred_df(spark, [(9, "Lost", "active")], CLIENT_COLUMNS),
        version=2,
        partition_by=None,
    )
    reopened_table = VersionedTable(spark, people.path)
    assert collect_sorted_rows(reopened_table.read()) == rows_before
    reopened_table.append(
        create_inferred_df(spark, [(4, "Ilse", "active")], CLIENT_COLUMNS)
    )
    assert collect_sorted_rows(reopened_table.read()) == [
        *rows_before,
        (4, "Ilse", "active"),
    ]


def test_read_raises_for_missing_data_file(spark, table):
    table.overwrite(spark.range(100, numPartitions=2 * MAX_EXPLICIT_PATHS))
    assert table.read().count() == 100
    next(Path(table.path).rglob("*.parquet")).unlink()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        VersionedTable(spark, table.path).read()


def test_rejects_concurrent_commit_from_stale_snapshot(spark, people):
    stale_snapshot = people.snapshot()
    VersionedTable(spark, people.path).restore(0)
    with pytest.raises(ConcurrentCommitError):
        people.commit(
            stale_snapshot,
            "WRITE",
            added={},
            removed=stale_snapshot.files,
            table_rows=0,
        )
    assert collect_sorted_rows(people.read()) == DAY_ONE


def test_append_keeps_duplicates_and_replace_partitions_overwrites(spark, daily):
    daily.append(days(spark, (FIRST, 1), (SECOND, 2)))
    assert daily.append(days(spark, (FIRST, 1))).table_rows == 3
    assert daily.replace_partitions(days(spark, (FIRST, 3))).table_rows == 2
    assert collect_sorted_rows(daily.read()) == [(FIRST, 3), (SECOND, 2)]


def test_read_prunes_partitions(spark, daily):
    daily.append(days(spark, (FIRST, 1), (SECOND, 2), (None, 3)))
    (file,) = daily.read(partitions=[SECOND]).inputFiles()
    assert "day=2017-05-02" in file
    assert daily.read(partitions=[date(2020, 1, 1)]).isEmpty()
    assert collect_sorted_rows(daily.read()) == [(None, 3), (FIRST, 1), (SECOND, 2)]


def test_overwrite_rejects_missing_partition_column(spark, daily):
    with pytest.raises(SchemaMismatchError, match="partition column: day"):
        daily.overwrite(spark.range(1))


def test_empty_partitioned_table_preserves_schema(spark, daily):
    daily.overwrite(days(spark))
    assert VersionedTable(spark, daily.path).read().dtypes == [
        ("day", "date"),
        ("key", "int"),
    ]


@pytest.mark.parametrize(
    "listed_directly", [0, 100], ids=["listed by a job", "listed directly"]
)
def test_handles_special_characters_in_path_and_partition_values(
    spark, tmp_path, monkeypatch, listed_directly
):
    monkeypatch.setattr(folders, "LISTED_DIRECTLY", listed_directly)
    table = VersionedTable(spark, tmp_path / "a b+[c]*", partition_by="part")
    partition_values = ["a b", "a+b", "a/b", "50%", "{x,y}", "[*]", "x=y"]
    table.overwrite(
        create_typed_df(spark, enumerate(partition_values), "key int, part string")
    )
    table.upsert(
        create_typed_df(
            spark, enumerate(reversed(partition_values)), "key int, part string"
        ),
        ["key"],
    )
    assert collect_sorted_rows(table.read()) == list(
        enumerate(reversed(partition_values))
    )
    assert collect_sorted_rows(table.read(partitions=["a/b"])) == [(4, "a/b")]
    assert table.history().count() == 2


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_distributed_listing_matches_files_and_sizes_on_disk(
    spark, tmp_path, monkeypatch, partition_by
):
    table = VersionedTable(spark, tmp_path / "listed", partition_by)
    table.append(days(spark, (FIRST, 1), (SECOND, 2)))
    monkeypatch.setattr(folders, "LISTED_DIRECTLY", 0)
    file_sizes = table.append(days(spark, (FIRST, 3), (None, 4))).files

    data_dir = Path(table.path, "data")
    assert file_sizes == {
        str(file.relative_to(data_dir)): file.stat().st_size
        for file in data_dir.rglob("*.parquet")
    }
    assert table.data.stored(partition_by) == sorted(file_sizes)
