from datetime import datetime

from pyspark.sql.functions import col

from smeltery.operators.periods import (
    as_of,
    build_snapshot_periods,
    build_validity_periods,
)
from smeltery.sources.inline import create_typed_df
from tests.comparing import collect_sorted_rows

SCHEMA = "key int, time timestamp_ntz, value string"
MAY, JUNE, JULY, AUGUST = (datetime(2017, month, 1) for month in (5, 6, 7, 8))


def test_unchanged_value_extends_period_and_change_to_null_starts_new_one(spark):
    df = create_typed_df(
        spark,
        [(1, MAY, "a"), (1, JUNE, "a"), (1, JULY, None), (1, AUGUST, "a")],
        SCHEMA,
    )
    periods = build_validity_periods(df, ["key"], "time")
    assert collect_sorted_rows(periods) == [
        (1, MAY, JULY, "a"),
        (1, JULY, AUGUST, None),
        (1, AUGUST, None, "a"),
    ]


def test_key_missing_from_snapshot_creates_validity_gap(spark):
    df = create_typed_df(
        spark,
        [(1, MAY, "a"), (1, JULY, "a"), (1, AUGUST, "a"), (2, JUNE, None)],
        SCHEMA,
    )
    periods = build_snapshot_periods(df, ["key"], "time", [MAY, JUNE, JULY, AUGUST])
    assert collect_sorted_rows(periods) == [
        (1, MAY, JUNE, "a"),
        (1, JULY, None, "a"),
        (2, JUNE, JULY, None),
    ]


def test_as_of_join_returns_one_row_per_input_row(spark):
    periods = build_validity_periods(
        create_typed_df(spark, [(1, JUNE, "a"), (1, JULY, "b")], SCHEMA),
        ["key"],
        "time",
    )
    events = [(1, MAY), (1, JUNE), (1, JULY), (1, AUGUST), (2, MAY), (None, MAY)]
    joined_df = as_of(
        create_typed_df(spark, events, "key int, at timestamp_ntz"),
        periods,
        ["key"],
        col("at"),
    )
    assert [value for *_, value in collect_sorted_rows(joined_df)] == [
        None,
        "a",
        "a",
        "b",
        "b",
        None,
    ]
