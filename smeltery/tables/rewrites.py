"""Copy-on-write merges and deletes: find the files that contain the affected keys and rewrite them.

This module never commits. A ``RewriteResult`` becomes visible when the table commits it as its next version.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from smeltery.errors import AmbiguousMergeError
from smeltery.functions.rows import quoted
from smeltery.operators.conform import conform, rename_columns
from smeltery.operators.joins import fits_broadcast, has_hot_key, lookup_join
from smeltery.operators.merge import (
    ACTION,
    ACTIONS,
    CHANGED,
    DELETED,
    INSERTED,
    RETAINED,
    REJECTED,
    UNCHANGED,
    Merge,
    ambiguous_rows,
    find_changes,
    merge_changed_rows,
    merge_few_rows,
    merge_rows,
    merge_unique_rows,
)
from smeltery.session import setting
from smeltery.tables.commits import Commit
from smeltery.tables.datafiles import (
    FILE_URI,
    FILE_ROW_INDEX,
    DataFiles,
    clustered,
    collect_file_paths,
)
from smeltery.tables.scratch import pinned

# Up to this size, shuffling a table is cheaper than the extra jobs needed to avoid the shuffle.
SMALL_TABLE_BYTES = 64 << 20

# Maximum number of source rows with the same key to send to a single task.
HOT_KEY_ROWS = 1 << 20

# Above this many keys, broadcast only if they are a small fraction of the table's row count.
FEW_KEYS = 1 << 14
_FEW_KEYS_SHARE = 0.125

_AMBIGUOUS_KEYS_SHOWN = 5

# When enabled, Spark reshuffles join inputs even if they are already partitioned by a subset of the join keys.
_JOINS_NEED_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class RewriteResult:
    """The files added and removed by a rewrite, and its row counts per merge action."""

    added: dict[str, int]
    removed: Collection[str]
    counts: Counter[str]
    source_rows: int


_NO_CHANGE = RewriteResult(added={}, removed=(), counts=Counter(), source_rows=0)


class Rewriter:
    """Writes the data files for the version after ``base``. Sources must already match the table schema.

    Ambiguous source rows are passed to ``set_aside`` if provided, and raise ``AmbiguousMergeError`` otherwise.
    """

    def __init__(
        self,
        data_files: DataFiles,
        base: Commit,
        keys: Sequence[str],
        set_aside: Callable[[DataFrame], None] | None = None,
    ):
        self._data = data_files
        self._base = base
        self._keys = list(keys)
        self._set_aside = set_aside
        self._is_small = sum(base.files.values()) <= SMALL_TABLE_BYTES
        self._rewrites_all = self._is_small and base.partition_by is None

    def upsert(self, source: DataFrame, recency: Sequence[str] = ()) -> RewriteResult:
        """Upsert the source into the table, expecting one row per key on both sides.

        If the source has a hot key anyway, fall back to a skew-tolerant plan that gives the same result.
        """
        single_join_merge = partial(merge_unique_rows, recency=recency)
        if self._rewrites_all and _estimate_size_bytes(source) <= SMALL_TABLE_BYTES:
            return self._merge_into(
                self._base.files, source, single_join_merge, few=False
            )
        with pinned(source, "source") as (source, source_count):
            skewed = source_count > HOT_KEY_ROWS and has_hot_key(
                source, self._keys, HOT_KEY_ROWS
            )
            merge = (
                partial(merge_rows, recency=recency) if skewed else single_join_merge
            )
            return self._merge_into_matched_files(source, source_count, merge)

    def merge(self, source: DataFrame) -> RewriteResult:
        """Merge on keys that may be null or duplicated on either side."""
        with pinned(source, "source") as (source, source_count):
            return self._merge_into_matched_files(source, source_count, merge_rows)

    def upsert_changes(
        self,
        source: DataFrame,
        within: DataFrame | None,
        delete_others: bool = False,
        spread: bool = True,
    ) -> RewriteResult:
        """Upsert only new or changed source rows. A single join finds the changes and their row locations."""

        def filter_to_scope(rows: DataFrame) -> DataFrame:
            if within is None:
                return rows
            return lookup_join(
                rows, within, within.columns, "left_semi", spread
            ).select(quoted(rows.columns))

        if self._rewrites_all and not delete_others:
            return self._merge_into(
                self._base.files, filter_to_scope(source), merge_changed_rows, few=False
            )
        target_df = filter_to_scope(self._scan_located())
        changes_df = find_changes(
            target_df, filter_to_scope(source), self._keys, delete_others, spread
        )
        observation = Observation()
        changes_df = changes_df.observe(
            observation, count_if(col(ACTION) == REJECTED).alias(REJECTED)
        )
        join_config = (
            nullcontext()
            if spread
            else setting(changes_df.sparkSession, _JOINS_NEED_ALL_KEYS, "false")
        )
        with join_config, pinned(changes_df, "changes") as (changes_df, change_count):
            if observation.get[REJECTED]:
                raise self._ambiguity_error(changes_df.filter(col(ACTION) == REJECTED))
            result = self._apply(changes_df) if change_count else _NO_CHANGE
            return replace(result, source_rows=change_count - result.counts[DELETED])

    def merge_on(
        self, source: DataFrame, condition: Column, column_mapping: Mapping[str, str]
    ) -> RewriteResult:
        """Merge on a condition over ``target`` and ``source``. The source is conformed only after matching."""
        columns = quoted(self._base.schema.names)
        location_cols = [FILE_URI, FILE_ROW_INDEX]
        # Row ids distinguish duplicate source rows. Materializing them keeps them stable.
        source_with_id_df = source.withColumn("_offer", monotonically_increasing_id())
        with pinned(source_with_id_df, "source") as (source, source_count):
            joined_df = (
                self._scan_located()
                .alias("target")
                .join(source.alias("source"), condition)
            )
            matches_df = joined_df.groupBy(location_cols).agg(
                first(struct(*(f"target.{name}" for name in columns))).alias("_old"),
                F.min("_offer").alias("_offer"),
                count("*").alias("_offers"),
            )
            with pinned(matches_df, "matches") as (matches_df, _):
                if ambiguous_row := matches_df.filter("_offers > 1").first():
                    raise AmbiguousMergeError(
                        f"several source rows match the stored {ambiguous_row['_old']}"
                    )
                schema_with_id = StructType(
                    [*self._base.schema, source.schema["_offer"]]
                )
                conformed_df = conform(
                    rename_columns(source, column_mapping), schema_with_id
                )
                action = when(col("_old") == struct(columns), UNCHANGED).otherwise(
                    CHANGED
                )
                updates_df = lookup_join(
                    matches_df, conformed_df, "_offer", "inner"
                ).withColumn(ACTION, action)
                inserts_df = conformed_df.join(
                    matches_df.select("_offer").distinct(), "_offer", "left_anti"
                )
                changes_df = updates_df.unionByName(
                    inserts_df, allowMissingColumns=True
                ).fillna({ACTION: INSERTED})
                return replace(
                    self._apply(changes_df, replaced=matches_df),
                    source_rows=source_count,
                )

    def delete(self, keys: DataFrame) -> RewriteResult:
        """Delete the rows that match any of the given keys."""
        with pinned(keys.distinct(), "keys") as (keys, key_count):
            use_broadcast = self._has_few_keys(keys, key_count)
            files = self._files_holding(keys, use_broadcast)
            deletes_df = keys.withColumn(ACTION, lit(DELETED))
            df = lookup_join(
                self._scan(files),
                F.broadcast(deletes_df) if use_broadcast else deletes_df,
                self._keys,
            )
            df = df.fillna({ACTION: RETAINED})
            result = (
                self._store(files, df if use_broadcast else self._clustered(df))
                if files
                else _NO_CHANGE
            )
            return replace(result, source_rows=key_count)

    def _apply(
        self, changes_df: DataFrame, replaced: DataFrame | None = None
    ) -> RewriteResult:
        """Apply changes by ``ACTION``, replacing the target rows at their locations, or at those in ``replaced``."""

        def with_bitmap_position(rows: DataFrame) -> DataFrame:
            """Encode each row location as one bit of a 64-bit word, so that large sets can still be broadcast."""
            word = expr(f"{FILE_ROW_INDEX} DIV 64")
            bit = expr(f"shiftleft(1L, int({FILE_ROW_INDEX} % 64))")
            return rows.withColumns(
                {"_file": xxhash64(FILE_URI), "_word": word, "_bit": bit}
            )

        replaced = (changes_df if replaced is None else replaced).filter(
            isnotnull(FILE_URI)
        )
        files = collect_file_paths(replaced)
        bitmap_df = (
            with_bitmap_position(replaced)
            .groupBy("_file", "_word")
            .agg(bit_or("_bit").alias("_gone"))
        )
        broadcast = not self._is_small and fits_broadcast(bitmap_df)
        cols = [*quoted(self._base.schema.names), ACTION]
        target_df = with_bitmap_position(self._scan_located(files))
        retained = target_df.join(
            F.broadcast(bitmap_df) if broadcast else bitmap_df,
            ["_file", "_word"],
            "left",
        )
        retained = retained.filter("(coalesce(_gone, 0) & _bit) = 0")
        retained = retained.withColumn(ACTION, lit(RETAINED)).select(cols)
        changes_df = changes_df.select(cols)
        # A broadcast join doesn't shuffle the retained rows, so they are still clustered by partition.
        df = (
            self._clustered(changes_df).union(retained)
            if broadcast
            else self._clustered(changes_df.union(retained))
        )
        return self._store(files, df)

    def _merge_into_matched_files(
        self, source: DataFrame, source_count: int, merge: Merge
    ) -> RewriteResult:
        """Merge into the files with matching keys. The source must be materialized so repeated reads agree."""
        if not source_count:
            return _NO_CHANGE
        use_broadcast = self._has_few_keys(source, source_count)
        files = (
            self._base.files
            if self._rewrites_all
            else self._files_holding(source, use_broadcast)
        )
        return replace(
            self._merge_into(files, source, merge, use_broadcast),
            source_rows=source_count,
        )

    def _has_few_keys(self, rows: DataFrame, row_count: int) -> bool:
        """Return whether broadcasting the keys is safe and would avoid shuffling a much larger table."""
        is_selective = row_count <= max(
            FEW_KEYS, self._base.table_rows * _FEW_KEYS_SHARE
        )
        return (
            is_selective and not self._is_small and fits_broadcast(self._keys_of(rows))
        )

    def _files_holding(self, rows: DataFrame, few: bool) -> list[str]:
        """Return the files that contain any key in ``rows``. Only the key columns are read."""
        keys_df = (
            F.broadcast(self._keys_of(rows)) if few else self._keys_of(rows).distinct()
        )
        return collect_file_paths(
            lookup_join(self._scan_located(), keys_df, self._keys, "left_semi")
        )

    def _merge_into(
        self, files: Collection[str], source: DataFrame, merge: Merge, few: bool
    ) -> RewriteResult:
        def merge_and_cluster(
            target: DataFrame, source: DataFrame, keys: Sequence[str]
        ) -> DataFrame:
            return self._clustered(merge(target, source, keys))

        # Rows that bypass the merge are not shuffled, so they are still clustered by partition.
        merge_fn = (
            partial(merge_few_rows, merge=merge_and_cluster)
            if few
            else merge_and_cluster
        )
        target_df = self._scan(files)
        result = self._store(files, merge_fn(target_df, source, self._keys))
        if result.counts[REJECTED]:
            rejected_df = ambiguous_rows(target_df, source, self._keys)
            if self._set_aside is None:
                self._data.discard(result.added)
                raise self._ambiguity_error(rejected_df)
            self._set_aside(rejected_df)
        return result

    def _store(self, files: Collection[str], rows: DataFrame) -> RewriteResult:
        """Write replacements for ``files``, counting rows per ``ACTION`` and dropping rejected or deleted ones."""
        base, action = self._base, col(ACTION)
        # Collect the metrics in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        rows = rows.observe(
            observation, *(count_if(action == name).alias(name) for name in ACTIONS)
        )
        output_df = rows.filter(~action.isin(REJECTED, DELETED)).select(
            quoted(base.schema.names)
        )
        added_files = self._data.write(output_df, base.version + 1, base.partition_by)
        counts = Counter(observation.get)
        return RewriteResult(
            added_files, files, counts, source_rows=counts.total() - counts[RETAINED]
        )

    def _keys_of(self, rows: DataFrame) -> DataFrame:
        return rows.select(quoted(self._keys))

    def _scan(self, files: Collection[str]) -> DataFrame:
        return self._data.scan(files, self._base.schema)

    def _scan_located(self, files: Collection[str] | None = None) -> DataFrame:
        return self._data.scan_located(
            self._base.files if files is None else files, self._base.schema
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return clustered(rows, self._base.partition_by)

    def _ambiguity_error(self, rejected_df: DataFrame) -> AmbiguousMergeError:
        keys = (
            self._keys_of(rejected_df)
            .distinct()
            .orderBy(quoted(self._keys))
            .take(_AMBIGUOUS_KEYS_SHOWN)
        )
        sample_keys = "; ".join(str(key.asDict()) for key in keys)
        return AmbiguousMergeError(
            f"several source rows match the same stored row, for keys such as {sample_keys}"
        )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. An unknown size is reported as very large."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
