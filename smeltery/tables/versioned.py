"""A Parquet table with atomic writes, upserts and time travel.

Spark does all row processing. This layer only tracks which files make up each version::

    <table>/data/_write=<version>_<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/<version>.json
    <table>/versions/<version>-<id>.files

A write adds data files and then publishes the commit that lists them, so readers never see a partial
version, and a job that fails mid-write leaves only orphan files. A table assumes a single writer at a
time; if a version number is already committed, the writer fails instead of overwriting it.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from smeltery.errors import EmptyInputError, SchemaMismatchError, TableNotFoundError
from smeltery.functions.rows import quoted
from smeltery.operators.conform import conform, rename_columns
from smeltery.operators.merge import (
    CHANGED,
    DELETED,
    INSERTED,
    RETAINED,
    REJECTED,
    UNCHANGED,
)
from smeltery.sources.inline import create_empty_df
from smeltery.tables.commits import Commit, CommitLog
from smeltery.tables.datafiles import DataFiles, clustered, partition_of
from smeltery.tables.rewrites import RewriteResult, Rewriter

Progress = Mapping[str, str | int]


class VersionedTable:
    """A versioned table at ``path``, created on first write and partitioned by ``partition_by``.

    Writes take two common options. ``progress`` is stored with the new version, so a job can commit
    its checkpoint atomically with its data. With ``allow_empty=False``, an empty input raises
    ``EmptyInputError`` and nothing is committed.

    Merges rewrite only the affected files, except in a small unpartitioned table, where a full
    rewrite is faster than identifying them.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path)
        self.log = CommitLog(spark, f"{path}/versions")
        self.data = DataFiles(spark, f"{path}/data")
        self._partition_by = partition_by

    def exists(self) -> bool:
        return bool(self.log.versions())

    def snapshot(self, version: int | None = None) -> Commit:
        """Return the commit for a version (the latest by default)."""
        commit = self.log.latest() if version is None else self.log.get(version)
        if commit is None:
            raise TableNotFoundError(f"{self.path} holds no table")
        return commit

    def read(
        self, version: int | None = None, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), pruning the scan to ``partitions`` if given."""
        commit = self.snapshot(version)
        files = (
            commit.files
            if partitions is None
            else _list_partition_files(commit, map(str, partitions))
        )
        return self.data.scan(files, commit.schema)

    def read_or_empty(
        self, schema: StructType | str, version: int | None = None
    ) -> DataFrame:
        """Read the ``schema`` columns of a version, or return an empty DataFrame if the table doesn't exist."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.read(version).select(quoted(schema.names))

    def read_differing_files(
        self, old_version: int | None, new_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Read the files removed and the files added between two versions, in that order.

        These rows cover every change between the versions. ``None`` means before the table was created.
        """
        new_commit = self.snapshot(new_version)
        old_commit = (
            replace(new_commit, files={})
            if old_version is None
            else self.snapshot(old_version)
        )
        return (
            self.data.scan(
                old_commit.files.keys() - new_commit.files.keys(), old_commit.schema
            ),
            self.data.scan(
                new_commit.files.keys() - old_commit.files.keys(), new_commit.schema
            ),
        )

    def history(self) -> DataFrame:
        """Return one row per version ever committed, with its operation, row counts and timestamp."""
        return self.log.history()

    def progress(self, writer: str) -> str | int | None:
        """Return the latest checkpoint stored for ``writer`` through a write's ``progress`` option."""
        return self.log.progress().get(writer)

    def overwrite(
        self,
        df: DataFrame,
        *,
        allow_empty: bool = True,
        progress: Progress | None = None,
    ) -> Commit:
        """Overwrite the table's data and schema."""
        base = replace(self._base(df), schema=df.schema.toNullable())
        return self._write(
            base, df, "Overwrite", lambda added: base.files, allow_empty, progress
        )

    def append(
        self,
        df: DataFrame,
        *,
        allow_empty: bool = True,
        progress: Progress | None = None,
    ) -> Commit:
        """Append rows without rewriting existing files."""
        return self._write(
            self._base(df), df, "Append", lambda added: (), allow_empty, progress
        )

    def replace_partitions(
        self,
        df: DataFrame,
        *,
        allow_empty: bool = True,
        progress: Progress | None = None,
    ) -> Commit:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        base = self._base(df)

        def get_replaced_files(added: Collection[str]) -> list[str]:
            return _list_partition_files(base, map(partition_of, added))

        return self._write(
            base, df, "ReplacePartitions", get_replaced_files, allow_empty, progress
        )

    def upsert(
        self,
        source: DataFrame,
        keys: Sequence[str],
        *,
        recency: Sequence[str] = (),
        add_columns: bool = False,
        progress: Progress | None = None,
    ) -> Commit:
        """Upsert on keys that uniquely identify rows in both the table and the source.

        Only files containing a matched key are rewritten. A row whose partition value changes is
        removed from its old partition. With ``recency``, an older row never replaces a newer one.

        Source-only columns are ignored unless ``add_columns`` enables schema evolution. New columns are
        appended with the source's types and are null in all other rows. Earlier versions keep their schema.
        """
        base = self.log.latest()
        if base is None:
            return self.overwrite(source, progress=progress)
        if add_columns:
            existing = {name.lower() for name in base.schema.names}
            new_fields = [
                field
                for field in source.schema.toNullable()
                if field.name.lower() not in existing
            ]
            base = replace(base, schema=StructType([*base.schema, *new_fields]))
        rewrite = Rewriter(self.data, base, keys).upsert(
            conform(source, base.schema), recency
        )
        return self._commit_rewrite(base, "MERGE", keys, rewrite, progress)

    def upsert_changes(
        self,
        source: DataFrame,
        keys: Sequence[str],
        *,
        within: DataFrame | None = None,
        spread: bool = True,
        allow_empty: bool = True,
        progress: Progress | None = None,
    ) -> Commit:
        """Like ``upsert``, for a recomputed source in which most rows are unchanged.

        Only new and changed rows count as source rows, so files without changes are not rewritten.
        If the source was recomputed for only some values of a key column, pass those as ``within``
        to exclude all other table and source rows from the comparison.

        If the source is already partitioned by a key column that is not skewed in either the source or
        the table, pass ``spread=False`` to compare it without another shuffle.
        """
        base = self.log.latest()
        if base is None:
            return self.overwrite(source, allow_empty=allow_empty, progress=progress)
        rewriter = Rewriter(self.data, base, keys)
        rewrite = rewriter.upsert_changes(
            conform(source, base.schema), within, spread=spread
        )
        if not allow_empty and not rewrite.source_rows and source.isEmpty():
            raise self._no_rows_error()
        return self._commit_rewrite(base, "MERGE", keys, rewrite, progress)

    def replace_within(
        self,
        source: DataFrame,
        keys: Sequence[str],
        within: DataFrame,
        *,
        spread: bool = True,
    ) -> Commit:
        """Like ``upsert_changes``, but the same commit deletes rows in ``within`` missing from the source."""
        base = self.log.latest()
        if base is None:
            return self.overwrite(source)
        rewriter = Rewriter(self.data, base, keys)
        rewrite = rewriter.upsert_changes(
            conform(source, base.schema), within, delete_others=True, spread=spread
        )
        return self._commit_rewrite(base, "MERGE", keys, rewrite)

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        *,
        quarantine: "VersionedTable | None" = None,
    ) -> Commit:
        """Merge on keys that may be null or duplicated on either side.

        Multiple source rows matching an existing key raise ``AmbiguousMergeError``. Given a ``quarantine``
        table, they are appended to it instead and the remaining rows are merged. The quarantine is written
        first, so a failure between the two commits can duplicate its rows but never lose them.
        """
        base = self.log.latest()
        if base is None:
            return self.overwrite(source)
        rewriter = Rewriter(
            self.data, base, keys, set_aside=quarantine.append if quarantine else None
        )
        return self._commit_rewrite(
            base, "MERGE", keys, rewriter.merge(conform(source, base.schema))
        )

    def merge_on(
        self,
        source: DataFrame,
        condition: str,
        column_map: Mapping[str, str] | None = None,
    ) -> Commit:
        """Merge on a SQL condition over ``target`` and ``source``, e.g. ``target.id = source.key AND target.open``.

        ``column_map`` gives the source column for each target column with a different name. Rows match only
        where the condition is true. An unknown column raises ``SchemaMismatchError``, and multiple source rows
        matching one target row raise ``AmbiguousMergeError``. On large tables, the condition must include an
        equi-join predicate.
        """
        column_map = column_map or {}
        join_expr = expr(condition)
        base = self._base(rename_columns(source, column_map))
        try:
            create_empty_df(self.spark, base.schema).alias("target").join(
                source.alias("source"), join_expr
            )
        except AnalysisException as error:
            raise SchemaMismatchError(
                f"cannot merge on {condition}: {error.getMessage()}"
            ) from error
        if base.version < 0:
            return self.overwrite(rename_columns(source, column_map))
        rewrite = Rewriter(self.data, base, ()).merge_on(source, join_expr, column_map)
        return self._commit_rewrite(base, "MERGE", [condition], rewrite)

    def delete(self, keys_df: DataFrame) -> Commit:
        """Delete rows that match ``keys_df`` on all of its columns. Earlier versions still contain them."""
        base = self.snapshot()
        rewrite = Rewriter(self.data, base, keys_df.columns).delete(keys_df)
        return self._commit_rewrite(base, "DELETE", keys_df.columns, rewrite)

    def restore(self, version: int, *, progress: Progress | None = None) -> Commit:
        """Restore an earlier version, including its progress, as a new commit. No data is copied."""
        base = self.snapshot()
        target = self.snapshot(version)
        return self.commit(
            replace(base, schema=target.schema, progress=target.progress),
            "RESTORE",
            added={
                file: size
                for file, size in target.files.items()
                if file not in base.files
            },
            removed=base.files.keys() - target.files.keys(),
            table_rows=target.table_rows,
            progress=progress,
            restored_version=version,
        )

    def commit(
        self,
        base: Commit,
        operation: str,
        *,
        added: Mapping[str, int],
        removed: Collection[str],
        table_rows: int,
        progress: Progress | None = None,
        metrics: Mapping[str, int] | None = None,
        **details: str | int,
    ) -> Commit:
        """Commit the version after ``base``, adding and removing the given files."""
        removed = set(removed)
        now = datetime.now(timezone.utc).isoformat(timespec="microseconds")
        commit = Commit(
            version=base.version + 1,
            committed_at=max(now, base.committed_at),
            schema=base.schema,
            partition_by=base.partition_by,
            files={
                file: size for file, size in base.files.items() if file not in removed
            }
            | dict(added),
            table_rows=table_rows,
            progress={**base.progress, **(progress or {})},
            operation=operation,
            read_version=base.version if base.version >= 0 else None,
            metrics={
                **(metrics or {}),
                "files_added": len(added),
                "files_removed": len(removed),
            },
            **details,
        )
        self.log.publish(commit)
        return commit

    def _base(self, df: DataFrame) -> Commit:
        """Return the latest commit or, for a new table, an empty placeholder with the schema of ``df``."""
        return self.log.latest() or Commit(
            version=-1,
            committed_at="",
            schema=df.schema.toNullable(),
            partition_by=self._partition_by,
            files={},
            table_rows=0,
            progress={},
            operation="",
        )

    def _write(
        self,
        base: Commit,
        df: DataFrame,
        mode: str,
        get_replaced_files: Callable[[Collection[str]], Collection[str]],
        allow_empty: bool,
        progress: Progress | None,
    ) -> Commit:
        if base.partition_by and base.partition_by not in df.columns:
            raise SchemaMismatchError(
                f"the rows lack the table's partition column: {base.partition_by}"
            )
        observation = Observation()
        df = clustered(conform(df, base.schema), base.partition_by)
        observed_df = df.observe(observation, count("*").alias("rows"))
        added = self.data.write(observed_df, base.version + 1, base.partition_by)
        source_rows = observation.get["rows"]
        if not allow_empty and not source_rows:
            self.data.discard(added)
            raise self._no_rows_error()

        removed = get_replaced_files(added)
        return self.commit(
            base,
            "WRITE",
            added=added,
            removed=removed,
            table_rows=base.table_rows - self._count_rows(base, removed) + source_rows,
            progress=progress,
            write_mode=mode,
            source_rows=source_rows,
        )

    def _count_rows(self, base: Commit, files: Collection[str]) -> int:
        if len(files) == len(base.files):
            return base.table_rows
        return self.data.scan(files, base.schema).count() if files else 0

    def _no_rows_error(self) -> EmptyInputError:
        return EmptyInputError(f"there are no rows to write to {self.path}")

    def _commit_rewrite(
        self,
        base: Commit,
        operation: str,
        keys: Sequence[str],
        rewrite: RewriteResult,
        progress: Progress | None = None,
    ) -> Commit:
        counts = rewrite.counts
        updated_rows = counts[CHANGED] + counts[UNCHANGED]
        return self.commit(
            base,
            operation,
            added=rewrite.added,
            removed=rewrite.removed,
            table_rows=base.table_rows + counts[INSERTED] - counts[DELETED],
            progress=progress,
            merge_key=",".join(keys),
            source_rows=rewrite.source_rows,
            metrics={
                "updated_rows": updated_rows,
                "changed_rows": counts[CHANGED],
                "inserted_rows": counts[INSERTED],
                "deleted_rows": counts[DELETED],
                "kept_rows": base.table_rows - updated_rows - counts[DELETED],
                "copied_rows": counts[RETAINED],
                "rejected_rows": counts[REJECTED],
            },
        )


def _list_partition_files(commit: Commit, partitions: Iterable[str]) -> list[str]:
    if commit.partition_by is None:
        raise ValueError("the table is not partitioned")
    partition_values = set(partitions)
    return [file for file in commit.files if partition_of(file) in partition_values]
