"""Validity periods (SCD Type 2 history) and point-in-time joins against them.

The input has one row per key and delivery time. Each window partition is therefore bounded by the number
of deliveries, regardless of how many rows the key had before deduplication.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from smeltery.operators.joins import lookup_join
from smeltery.sources.inline import create_typed_df

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into periods. The latest period has a null ``valid_to``."""
    value_cols = [name for name in df.columns if name not in (*keys, time_col)]
    values = struct(*value_cols)
    window = Window.partitionBy(*keys).orderBy(time_col)
    return (
        df.withColumn("_starts", ~lag(values).over(window).eqNullSafe(values))
        .filter("_starts")
        .select(
            *keys,
            col(time_col).alias(VALID_FROM),
            lead(time_col).over(window).alias(VALID_TO),
            *value_cols,
        )
    )


def build_snapshot_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, times: Sequence[datetime]
) -> DataFrame:
    """Like ``build_validity_periods``, for full snapshots taken at ``times``. A missing key counts as deleted."""
    next_snapshots = create_typed_df(
        df.sparkSession,
        pairwise(times),
        f"{time_col} timestamp_ntz, _next timestamp_ntz",
    )
    next_seen_at = lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col))
    upsert_event = struct(col(time_col).alias("_time"), lit(False).alias("_deleted"))
    delete_event = struct(col("_next").alias("_time"), lit(True).alias("_deleted"))
    row_events = when(col("_stays"), array(upsert_event)).otherwise(
        array(upsert_event, delete_event)
    )
    events = (
        lookup_join(df, next_snapshots, time_col)
        .withColumn("_stays", next_seen_at.eqNullSafe(col("_next")))
        .select(*df.columns, inline(row_events))
        .drop(time_col)
    )
    return (
        build_validity_periods(events, keys, "_time")
        .filter(~col("_deleted"))
        .drop("_deleted")
    )


def as_of(
    df: DataFrame, periods: DataFrame, keys: Sequence[str], timestamp: Column
) -> DataFrame:
    """Join each row to its key's values as of ``timestamp``, using periods from ``build_validity_periods``.

    A key's first period also applies to all earlier timestamps. Unmatched keys get nulls.
    """
    is_first = row_number().over(Window.partitionBy(*keys).orderBy(VALID_FROM)) == 1
    periods = periods.withColumn(VALID_FROM, when(~is_first, col(VALID_FROM)))
    has_started = isnull(VALID_FROM) | (col(VALID_FROM) <= timestamp)
    not_expired = isnull(VALID_TO) | (timestamp < col(VALID_TO))
    return (
        lookup_join(df, periods, keys)
        .filter(has_started & not_expired)
        .drop(VALID_FROM, VALID_TO)
    )
