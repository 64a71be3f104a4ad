"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, struct

from smeltery.functions.rows import all_of, all_not_null, quoted


def has_non_null_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that all key columns are non-null. NaN counts as null; an empty string does not."""
    float_keys = [
        name
        for name, dtype in df.dtypes
        if name in keys and dtype in ("float", "double")
    ]
    return all_of([all_not_null(keys), *(~isnan(name) for name in quoted(float_keys))])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any key column."""
    return df.filter(has_non_null_keys(df, keys))


def get_ordering_columns(
    columns: Sequence[str], keys: Sequence[str], recency: Sequence[str]
) -> list[str]:
    """Return the columns that order rows within a key: ``recency``, then the other non-key columns in table order.

    Rows that tie on all of them are identical, so deduplication never depends on partitioning.
    """
    return [name for name in dict.fromkeys([*recency, *columns]) if name not in keys]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest row per non-null key, ordered by ``get_ordering_columns`` with nulls lowest and NaN highest.

    Map-side partial aggregation reduces a hot key to one row per task before the shuffle.

    ``columns`` limits the output to the keys and those columns. Ordering columns after the last selected
    one cannot affect the result, so they are pruned.
    """
    output_cols = df.columns if columns is None else [*keys, *columns]
    ordering_cols = get_ordering_columns(df.columns, keys, recency)
    while ordering_cols and ordering_cols[-1] not in output_cols:
        ordering_cols.pop()

    valid_df = drop_null_keys(df, keys)
    if not ordering_cols:
        return valid_df.select(quoted(output_cols)).distinct()
    latest_df = valid_df.groupBy(quoted(keys)).agg(
        F.max(struct(quoted(ordering_cols))).alias("_latest")
    )
    return latest_df.select("*", "_latest.*").select(quoted(output_cols))
