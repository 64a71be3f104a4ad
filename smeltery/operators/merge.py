"""Upsert a source into a target by key: update all columns on a match, insert otherwise.

All functions take DataFrames with the same columns and follow SQL ``MERGE`` semantics:

* a match overwrites every column, even with null;
* a null key never matches;
* every target row of a key is updated from that key's single source row;
* all source rows whose key is not in the target are inserted;
* multiple source rows for a key in the target are ambiguous and are rejected.

The merges return both the merged rows and the rejected ones, distinguished by the ``ACTION`` column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from smeltery.functions.rows import all_not_null, quoted
from smeltery.operators.dedup import get_ordering_columns
from smeltery.operators.joins import lookup_join

ACTION = "_action"

RETAINED = "kept"  # a target row to which no source row is applied
CHANGED = "changed"  # a target row updated with different values
UNCHANGED = "unchanged"  # a matched target row that keeps its values
INSERTED = "inserted"
REJECTED = "rejected"  # an ambiguous source row, excluded from the merged table
DELETED = "deleted"  # a target row removed from the merged table

ACTIONS = (RETAINED, CHANGED, UNCHANGED, INSERTED, REJECTED, DELETED)

# Signature of a merge function: (target, source, keys) -> merged rows.
Merge = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str] = (),
) -> DataFrame:
    """Merge the source into the target, allowing null and duplicate keys on both sides.

    Both sides are first aggregated to one summary row per matched key, which is then joined back. This
    avoids a many-to-many join on duplicate keys and never collects a key's rows in a single task. See
    ``merge_unique_rows`` for ``recency``.
    """
    row, is_source = col("_row"), col("_offered")
    combined = _pack_rows(target, keys, "_row").withColumn("_offered", lit(False))
    combined = combined.unionByName(
        _pack_rows(source, keys, "_row").withColumn("_offered", lit(True))
    )

    matches = (
        combined.filter(all_not_null(keys))
        .groupBy(quoted(keys))
        .agg(
            count_if(is_source).alias("_offers"),
            F.max(when(is_source, row)).alias("_offer"),
            bool_or(~is_source).alias("_stored"),
        )
        .filter(col("_stored") & (col("_offers") > 0))
    )

    source_count = col("_offers")
    source_row = col("_offer")
    source_action = when(source_count.isNull(), INSERTED).when(
        source_count > 1, REJECTED
    )
    should_update = (source_count == 1) & _should_replace(
        "_offer", "_row", target.columns, keys, recency
    )
    target_action = (
        when(should_update, CHANGED)
        .when(source_count == 1, UNCHANGED)
        .otherwise(RETAINED)
    )
    merged = lookup_join(combined, matches, keys).withColumns(
        {
            "_row": when(should_update, source_row).otherwise(row),
            ACTION: when(is_source, source_action).otherwise(target_action),
        }
    )
    return _unpack_rows(merged.filter(isnotnull(ACTION)), target.columns)


def merge_unique_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str] = (),
) -> DataFrame:
    """Merge with a single join, assuming the keys are unique on both sides.

    With ``recency``, a source row only replaces a target row if it ranks higher in the ordering used by
    ``latest_per_key``, so the result doesn't depend on the order in which sources are merged.
    """
    target_row = col("_old")
    source_row = col("_new")
    action = (
        when(source_row.isNull(), RETAINED)
        .when(target_row.isNull(), INSERTED)
        .when(col("_copy") > 1, REJECTED)
        .when(_should_replace("_new", "_old", target.columns, keys, recency), CHANGED)
        .otherwise(UNCHANGED)
    )
    merged = (
        _pack_rows(target, keys, "_old")
        .join(_offers(source, keys), list(keys), "full_outer")
        .withColumn(ACTION, action)
        .withColumn(
            "_row",
            when(col(ACTION).isin(RETAINED, UNCHANGED), target_row).otherwise(
                source_row
            ),
        )
    )
    return _unpack_rows(merged, target.columns)


def merge_changed_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``merge_unique_rows``, but mark rows that are identical on both sides as ``RETAINED``."""
    return merge_unique_rows(target, source, keys).withColumn(
        ACTION, when(col(ACTION) == UNCHANGED, RETAINED).otherwise(col(ACTION))
    )


def find_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    delete_others: bool,
    spread: bool = True,
) -> DataFrame:
    """Return only the rows that ``merge_changed_rows`` would update, insert or reject.

    With ``delete_others``, unmatched target rows are also returned, marked as deleted. Target-only columns
    are preserved so that they can identify the affected target row. With ``spread=False``, a source
    that is already partitioned by a subset of the keys is not repartitioned.
    """
    target_row = col("_old")
    source_row = col("_new")
    target_only_cols = [name for name in target.columns if name not in source.columns]
    values = struct(quoted(name for name in source.columns if name not in keys))
    action = (
        when(source_row.isNull(), DELETED)
        .when(target_row.isNull(), INSERTED)
        .when(col("_copy") > 1, REJECTED)
        .when(source_row != target_row, CHANGED)
    )
    changes = (
        target.select(*quoted([*keys, *target_only_cols]), values.alias("_old"))
        .join(
            _offers(source, keys, spread),
            list(keys),
            "full_outer" if delete_others else "right",
        )
        .withColumns({ACTION: action, "_row": source_row})
    )
    return _unpack_rows(
        changes.filter(isnotnull(ACTION)), [*source.columns, *target_only_cols]
    )


def merge_few_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], merge: Merge
) -> DataFrame:
    """Apply ``merge`` to the matched target rows only, so that unmatched rows are never shuffled.

    The source keys are broadcast, so the caller must first check them with ``fits_broadcast``.
    """
    source_keys = broadcast(source.select(quoted(keys)))
    matched = target.join(source_keys, list(keys), "left_semi").select(
        quoted(target.columns)
    )
    unmatched = target.join(source_keys, list(keys), "left_anti").withColumn(
        ACTION, lit(RETAINED)
    )
    return merge(matched, source, keys).unionByName(unmatched)


def ambiguous_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that ``merge_rows`` would reject, reading only the target's key columns."""
    duplicates = (
        source.groupBy(quoted(keys))
        .agg(count("*").alias("_copies"))
        .filter(col("_copies") > 1)
    )
    ambiguous_keys = lookup_join(
        target.select(quoted(keys)), duplicates, keys, "left_semi"
    ).distinct()
    return lookup_join(source, ambiguous_keys, keys, "left_semi").select(
        quoted(source.columns)
    )


def _should_replace(
    source_col: str,
    target_col: str,
    columns: Sequence[str],
    keys: Sequence[str],
    recency: Sequence[str],
) -> Column:
    """Build the update condition: the source struct differs from the target or, with ``recency``, ranks higher."""
    if not recency:
        return col(source_col) != col(target_col)
    ordering_cols = get_ordering_columns(columns, keys, recency)
    return _select_struct_fields(source_col, ordering_cols) > _select_struct_fields(
        target_col, ordering_cols
    )


def _offers(source: DataFrame, keys: Sequence[str], spread: bool = True) -> DataFrame:
    # The window shares the join's shuffle and sort, so checking that the keys are unique is nearly free.
    row_number = F.row_number().over(
        Window.partitionBy(quoted(keys)).orderBy(quoted(keys))
    )
    packed = _pack_rows(source, keys, "_new")
    return (packed.repartition(*quoted(keys)) if spread else packed).withColumn(
        "_copy", row_number
    )


def _pack_rows(df: DataFrame, keys: Sequence[str], struct_name: str) -> DataFrame:
    """Select the keys and a struct of the other columns, which is null only on the unmatched side of a join."""
    value_cols = quoted(name for name in df.columns if name not in keys)
    return df.select(*quoted(keys), struct(value_cols).alias(struct_name))


def _unpack_rows(merged: DataFrame, columns: Sequence[str]) -> DataFrame:
    return merged.select("*", "_row.*").select(*quoted(columns), ACTION)


def _select_struct_fields(struct_name: str, field_names: Sequence[str]) -> Column:
    return struct(*(f"{struct_name}.{name}" for name in quoted(field_names)))
