"""Tests for merges and deletes on stored tables, under each plan selected by table and source size."""

import pytest
from pyspark import TaskContext

from smeltery import VersionedTable
from smeltery.errors import AmbiguousMergeError, EmptyInputError, SchemaMismatchError
from smeltery.operators import joins
from smeltery.sources.inline import create_inferred_df, create_typed_df
from smeltery.tables import rewrites
from smeltery.tables.datafiles import partition_of
from tests.comparing import collect_sorted_rows, sort_rows

SCHEMA = "key int, day int, value string"
INITIAL_ROWS = [(1, 1, "a"), (2, 1, "b"), (3, 2, "c"), (4, 3, "d")]


@pytest.fixture(
    params=["small table", "large table, few keys", "large table, many keys"]
)
def sizes(request, monkeypatch):
    if "large table" in request.param:
        monkeypatch.setattr(rewrites, "SMALL_TABLE_BYTES", 0)
    if "many keys" in request.param:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def daily(spark, tmp_path, sizes):
    table = VersionedTable(spark, tmp_path / "daily", partition_by="day")
    table.overwrite(create_typed_df(spark, INITIAL_ROWS, SCHEMA))
    return table


def get_unchanged_partitions(table):
    shared_files = table.snapshot(0).files.keys() & table.snapshot().files.keys()
    return sorted(int(partition_of(file)) for file in shared_files)


def counts(commit, *actions):
    return [commit.metrics[f"{action}_rows"] for action in actions]


def test_upsert_moves_row_across_partitions_and_skips_unmatched_partitions(
    spark, daily
):
    commit = daily.upsert(
        create_typed_df(spark, [(1, 1, "a"), (3, 9, None), (5, 3, "e")], SCHEMA),
        ["key"],
    )
    assert collect_sorted_rows(daily.read()) == [
        (1, 1, "a"),
        (2, 1, "b"),
        (3, 9, None),
        (4, 3, "d"),
        (5, 3, "e"),
    ]
    assert get_unchanged_partitions(daily) == [3]
    assert (commit.source_rows, commit.table_rows) == (3, 5)
    assert counts(commit, "updated", "changed", "inserted", "kept", "copied") == [
        2,
        1,
        1,
        2,
        1,
    ]


@pytest.mark.parametrize("hot_key", [9, None])
def test_upsert_distributes_skewed_source_key_across_tasks(
    spark, table, monkeypatch, hot_key
):
    monkeypatch.setattr(rewrites, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(rewrites, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(
        rewrites,
        "merge_unique_rows",
        lambda *_, **__: pytest.fail("the key was not spread"),
    )
    skewed_rows = [(hot_key, day, "new") for day in range(100)]
    table.overwrite(create_typed_df(spark, INITIAL_ROWS, SCHEMA))

    source_df = create_typed_df(
        spark, [(1, 0, "older"), (2, 5, "newer"), *skewed_rows], SCHEMA
    )
    commit = table.upsert(source_df, ["key"], recency=["day"])
    assert collect_sorted_rows(table.read()) == sort_rows(
        [(1, 1, "a"), (2, 5, "newer"), *INITIAL_ROWS[2:], *skewed_rows]
    )
    assert counts(commit, "updated", "changed", "inserted") == [2, 1, 100]


def test_upserts_source_of_unknown_size_into_small_table(spark, table):
    table.overwrite(create_typed_df(spark, INITIAL_ROWS, SCHEMA))
    table.upsert(spark.createDataFrame([(4, 3, "x"), (5, 3, "e")], SCHEMA), ["key"])
    assert collect_sorted_rows(table.read()) == [
        *INITIAL_ROWS[:3],
        (4, 3, "x"),
        (5, 3, "e"),
    ]


def test_empty_upsert_commits_version_without_rewriting_files(spark, daily):
    commit = daily.upsert(create_typed_df(spark, [], SCHEMA), ["key"])
    assert (commit.version, commit.source_rows, commit.table_rows) == (1, 0, 4)
    assert get_unchanged_partitions(daily) == [1, 2, 3]


def test_upsert_changes_rewrites_only_changed_partitions(spark, daily):
    recomputed_df = create_typed_df(
        spark, [(1, 1, "a"), (3, 2, None), (5, 3, "e")], SCHEMA
    )
    assert daily.upsert_changes(recomputed_df, ["key"]).source_rows == 2
    assert collect_sorted_rows(daily.read()) == [
        (1, 1, "a"),
        (2, 1, "b"),
        (3, 2, None),
        (4, 3, "d"),
        (5, 3, "e"),
    ]
    assert get_unchanged_partitions(daily) == [1, 3]

    assert (
        daily.upsert_changes(recomputed_df, ["key"], allow_empty=False).files
        == daily.snapshot(1).files
    )
    with pytest.raises(EmptyInputError):
        daily.upsert_changes(recomputed_df.limit(0), ["key"], allow_empty=False)
    assert daily.snapshot().version == 2


@pytest.mark.parametrize("write", [VersionedTable.upsert, VersionedTable.merge])
def test_rejects_ambiguous_source_and_reports_duplicate_keys(spark, daily, write):
    with pytest.raises(AmbiguousMergeError, match="'key': 3"):
        write(
            daily,
            create_typed_df(spark, [(1, 1, "x"), (3, 2, "y"), (3, 2, "z")], SCHEMA),
            ["key"],
        )
    assert daily.snapshot().version == 0
    assert daily.data.stored("day") == sorted(daily.snapshot().files)


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_rejects_duplicate_source_key_when_one_row_is_unchanged(
    spark, tmp_path, sizes, partition_by
):
    table = VersionedTable(spark, tmp_path, partition_by)
    table.overwrite(create_typed_df(spark, INITIAL_ROWS, SCHEMA))
    for write in (table.upsert, table.upsert_changes, table.merge):
        with pytest.raises(AmbiguousMergeError, match="'key': 1"):
            write(create_typed_df(spark, [(1, 1, "a"), (1, 1, "z")], SCHEMA), ["key"])
    assert table.snapshot().version == 0


def test_upsert_changes_ignores_rows_outside_key_scope(spark, table, sizes):
    table.overwrite(create_typed_df(spark, INITIAL_ROWS, SCHEMA))
    source_df = create_typed_df(spark, [(1, 1, "x"), (2, 1, "outside")], SCHEMA)
    table.upsert_changes(
        source_df, ["key"], within=create_typed_df(spark, [(1,), (3,)], "key int")
    )
    assert collect_sorted_rows(table.read()) == [(1, 1, "x"), *INITIAL_ROWS[1:]]


def test_replace_within_inserts_updates_and_deletes_in_one_commit(spark, daily):
    source_df = create_typed_df(spark, [(1, 1, "x"), (5, 1, "e")], SCHEMA)
    keys_df = spark.range(1, 6, 2).toDF("key")
    commit = daily.replace_within(source_df, ["key"], keys_df)
    assert collect_sorted_rows(daily.read()) == [
        (1, 1, "x"),
        (2, 1, "b"),
        (4, 3, "d"),
        (5, 1, "e"),
    ]
    assert (commit.version, commit.table_rows, get_unchanged_partitions(daily)) == (
        1,
        4,
        [3],
    )
    assert counts(commit, "inserted", "updated", "deleted") == [1, 1, 1]


def test_replace_within_updates_only_matching_rows_at_any_file_position(
    spark, table, sizes
):
    table.overwrite(
        spark.range(200, numPartitions=1).selectExpr("id", "false AS changed")
    )
    source_df = (
        spark.range(200).filter("id % 9 = 0").selectExpr("id", "true AS changed")
    )
    table.replace_within(source_df, ["id"], source_df.select("id"))
    assert collect_sorted_rows(table.read()) == [
        (row_id, row_id % 9 == 0) for row_id in range(200)
    ]


def test_merge_on_matches_only_rows_satisfying_condition(spark, daily):
    source_df = create_typed_df(
        spark,
        [("x", 1, 5), ("y", 2, 5), ("z", 3, 1)],
        "value string, id bigint, day int",
    )
    condition = (
        "target.key = source.id AND target.day < source.day AND target.value <> 'b'"
    )
    commit = daily.merge_on(source_df, condition, {"key": "id"})
    assert collect_sorted_rows(daily.read()) == sorted(
        [(1, 5, "x"), (2, 5, "y"), (3, 1, "z"), *INITIAL_ROWS[1:]]
    )
    assert (get_unchanged_partitions(daily), counts(commit, "updated", "inserted")) == (
        [2, 3],
        [1, 2],
    )


def test_merge_on_rejects_unknown_columns_and_ambiguous_matches(spark, table):
    source_df = create_typed_df(spark, INITIAL_ROWS, SCHEMA)
    with pytest.raises(SchemaMismatchError, match="nothing"):
        table.merge_on(source_df, "target.key = source.nothing")
    table.merge_on(source_df, "target.key = source.key")
    with pytest.raises(AmbiguousMergeError):
        table.merge_on(source_df, "target.day = source.day")
    assert table.snapshot().version == 0


def test_upsert_evolves_schema_only_with_add_columns(spark, daily):
    source_df = create_typed_df(
        spark, [(0.5, "1", 1, "x")], "weight double, key string, day int, value string"
    )
    assert daily.upsert(source_df, ["key"]).schema.names == ["key", "day", "value"]
    daily.upsert(source_df, ["key"], add_columns=True)
    assert daily.read().dtypes == [*daily.read(version=1).dtypes, ("weight", "double")]
    assert collect_sorted_rows(daily.read()) == [
        (1, 1, "x", 0.5),
        *((*row, None) for row in INITIAL_ROWS[1:]),
    ]
    assert get_unchanged_partitions(daily) == [2, 3]


def test_quarantines_ambiguous_rows_and_merges_valid_rows(spark, daily, table):
    source_df = create_typed_df(
        spark, [(1, 1, "x"), (3, 2, "y"), (3, 2, "z"), (None, 1, "n")], SCHEMA
    )
    commit = daily.merge(source_df, ["key"], quarantine=table)
    assert collect_sorted_rows(daily.read()) == [
        (None, 1, "n"),
        (1, 1, "x"),
        *INITIAL_ROWS[1:],
    ]
    assert collect_sorted_rows(table.read()) == [(3, 2, "y"), (3, 2, "z")]
    assert counts(commit, "updated", "inserted", "rejected") == [1, 1, 2]


def test_delete_rewrites_only_partitions_with_matching_keys(spark, daily):
    commit = daily.delete(
        create_typed_df(spark, [(1,), (1,), (3,), (None,), (99,)], "key int")
    )
    assert collect_sorted_rows(daily.read()) == [(2, 1, "b"), (4, 3, "d")]
    assert get_unchanged_partitions(daily) == [3]
    assert (
        commit.operation,
        commit.table_rows,
        *counts(commit, "deleted", "kept"),
    ) == ("DELETE", 2, 2, 2)
    assert collect_sorted_rows(daily.read(version=0)) == INITIAL_ROWS


def test_single_row_update_rewrites_one_file_of_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(rewrites, "SMALL_TABLE_BYTES", 0)
    table.overwrite(
        spark.range(800, numPartitions=8).selectExpr("id", "'old' AS value")
    )
    commit = table.upsert(
        create_typed_df(spark, [(5, "new")], "id bigint, value string"), ["id"]
    )
    assert commit.metrics["files_removed"] == 1
    assert counts(commit, "changed", "copied", "kept") == [1, 99, 799]


def test_upsert_does_not_broadcast_keys_when_source_is_as_large_as_target(
    spark, table, monkeypatch
):
    monkeypatch.setattr(rewrites, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(
        rewrites.F, "broadcast", lambda _: pytest.fail("the keys were broadcast")
    )
    table.overwrite(spark.range(40_000).selectExpr("id", "'old' AS value"))
    commit = table.upsert(
        spark.range(30_000, 70_000).selectExpr("id", "'new' AS value"), ["id"]
    )
    assert counts(commit, "changed", "inserted", "kept") == [10_000, 30_000, 30_000]


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    for start_id in (0, 500):
        source_df = spark.range(start_id, start_id + 1000, numPartitions=2).selectExpr(
            "id", f"{start_id} AS batch"
        )
        commit = table.upsert(
            source_df.mapInArrow(fail_on_first_attempt, source_df.schema), ["id"]
        )
    assert counts(commit, "changed", "inserted") == [500, 500]
    assert commit.table_rows == 1500
    assert collect_sorted_rows(table.read(), "id") == [
        (row_id,) for row_id in range(1500)
    ]


def test_handles_special_characters_in_column_names(spark, table, sizes):
    def create_df(*rows):
        return create_inferred_df(spark, rows, ["seller no.", "a`b.c"])

    table.overwrite(create_df((1, 1), (2, 1), (3, 1), (4, 1)))
    table.upsert(create_df(("1", "2")), ["seller no."], recency=["a`b.c"])
    table.upsert_changes(create_df((2, 3)), ["seller no."])
    table.merge(create_df((3, 4)), ["seller no."])
    table.delete(create_inferred_df(spark, [(4,)], ["seller no."]))
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 3), (3, 4)]
