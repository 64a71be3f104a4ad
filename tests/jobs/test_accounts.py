"""All client data in these tests is synthetic."""

import pytest

from smeltery import VersionedTable
from smeltery.errors import SchemaMismatchError, VersionNotFoundError
from smeltery.jobs.accounts import apply_batches, apply_corrections, undo_batch
from tests.builders import account, at, make_status_feed
from tests.comparing import collect_sorted_rows

MONDAY = "2017-11-27"
TUESDAY = "2017-11-28"
WEDNESDAY = "2017-11-29"
COLUMNS = ["client_id", "client_name", "status"]


@pytest.fixture
def batches(spark):
    return make_status_feed(
        spark,
        account(1, "active", MONDAY),
        account(2, "active", MONDAY),
        account(1, "closed", TUESDAY),
        account(3, "active", TUESDAY),
        account(2, None, WEDNESDAY),
    )


def read_statuses(table):
    return dict(collect_sorted_rows(table.read(), "client_id", "status"))


def test_batches_are_applied_exactly_once_after_interrupted_merge(
    spark, table, batches, monkeypatch
):
    original_publish = table.log.publish

    def interrupt_second_commit(commit):
        if commit.version == 1:
            raise KeyboardInterrupt
        original_publish(commit)

    monkeypatch.setattr(table.log, "publish", interrupt_second_commit)
    with pytest.raises(KeyboardInterrupt):
        apply_batches(table, batches)

    reopened_table = VersionedTable(spark, table.path)
    assert read_statuses(reopened_table) == {1: "active", 2: "active"}
    assert [result.version for result in apply_batches(reopened_table, batches)] == [
        1,
        2,
    ]
    assert read_statuses(reopened_table) == {1: "closed", 2: None, 3: "active"}
    assert apply_batches(reopened_table, batches) == []


def test_batches_can_be_undone_sequentially(table, batches):
    apply_batches(table, batches)
    undo_batch(table, batches, at(TUESDAY))
    assert read_statuses(table) == {1: "active", 2: None}
    undo_batch(table, batches, at(WEDNESDAY))
    assert read_statuses(table) == {1: "active", 2: "active"}
    operations = [
        operation
        for _, operation in collect_sorted_rows(table.history(), "version", "operation")
    ]
    assert operations == ["WRITE", "MERGE", "MERGE", "RESTORE", "MERGE", "RESTORE"]

    with pytest.raises(ValueError, match="doesn't hold"):
        undo_batch(table, batches, at(TUESDAY))
    with pytest.raises(VersionNotFoundError):
        undo_batch(table, batches, at(MONDAY))


def test_rerun_does_not_reapply_undone_latest_batch(table, batches):
    apply_batches(table, batches)
    undo_batch(table, batches, at(WEDNESDAY))
    assert apply_batches(table, batches) == []


def test_undo_fails_if_it_would_discard_later_corrections(table, batches):
    apply_batches(table, batches)
    apply_corrections(table, [(7, "Nuvi", "active")], COLUMNS)
    with pytest.raises(ValueError, match="version 3"):
        undo_batch(table, batches, at(TUESDAY))
    assert table.snapshot().version == 3


def test_corrections_are_validated_against_schema_and_replace_entire_rows(
    table, batches
):
    apply_batches(table, batches)
    apply_corrections(table, [(1, "Teva", None), (-1, "Nuvi", None)], COLUMNS)
    assert read_statuses(table) == {-1: None, 1: None, 2: None, 3: "active"}
    with pytest.raises(SchemaMismatchError, match="client_id"):
        apply_corrections(table, [("first", "Teva", "active")], COLUMNS)
    with pytest.raises(ValueError, match="one value for each"):
        apply_corrections(table, [(1, "Teva")], COLUMNS)
