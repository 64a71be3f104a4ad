"""Maintenance of versioned tables: small-file compaction and version expiration."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, chain
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from smeltery.functions.rows import quoted
from smeltery.operators.joins import lookup_join
from smeltery.sources.inline import create_typed_df
from smeltery.tables.commits import Commit
from smeltery.tables.datafiles import (
    partition_of,
    partition_value_expr,
    parse_file_version,
)
from smeltery.tables.versioned import VersionedTable

TARGET_FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class ExpirationResult:
    """The result of ``expire_versions``. ``unused_files`` lists the paths left for the table owner to delete."""

    expired_versions: range
    removed_files: int
    unused_files: list[str]


def count_files_per_partition(commit: Commit) -> Counter[str]:
    """Count the data files in each partition of a table version."""
    return Counter(map(partition_of, commit.files))


def compact(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> Commit:
    """Compact each partition's small files into as few as the target size allows, and return the latest commit.

    A file is small if it is under half the target size. Large files and partitions with only one small file
    are not read. Compaction commits a new version with the same rows, so an interrupted run has no effect.
    """
    base = table.snapshot()
    small_files = defaultdict(list)
    for file, size in base.files.items():
        if 2 * size < target_bytes:
            small_files[partition_of(file) if base.partition_by else ""].append(file)

    file_groups = {
        partition: files for partition, files in small_files.items() if len(files) > 1
    }
    if not file_groups:
        return base
    sizes = {
        partition: sum(map(base.files.get, files))
        for partition, files in file_groups.items()
    }
    input_files = list(chain.from_iterable(file_groups.values()))
    df = _repartition_by_file_size(
        target_bytes,
        table.data.scan(input_files, base.schema),
        base.partition_by,
        sizes,
    )
    output_files = table.data.write(df, base.version + 1, base.partition_by)
    return table.commit(
        base,
        "COMPACT",
        added=output_files,
        removed=input_files,
        table_rows=base.table_rows,
    )


def _repartition_by_file_size(
    target_bytes: int,
    scan_df: DataFrame,
    partition_by: str | None,
    partition_sizes: Mapping[str, int],
) -> DataFrame:
    """Distribute each table partition's rows evenly across tasks, with one task per output file."""
    spark = scan_df.sparkSession
    file_counts = [ceil(size / target_bytes) for size in partition_sizes.values()]
    plan = zip(partition_sizes, file_counts, accumulate(file_counts, initial=0))
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        ceil(sum(partition_sizes.values()) / target_bytes),
    )

    # The salt depends only on the row's location, so the shuffle is deterministic across task retries.
    salt = xxhash64("_metadata.file_name", "_metadata.row_index")
    df = scan_df.select(
        "*", partition_value_expr(partition_by).alias("_partition"), salt.alias("_lot")
    )
    return (
        lookup_join(
            df,
            create_typed_df(
                spark, plan, "_partition string, _files int, _first_task int"
            ),
            "_partition",
        )
        .repartitionById(
            num_tasks, (col("_first_task") + pmod("_lot", "_files")).cast("int")
        )
        .select(quoted(scan_df.columns))
    )


def expire_versions(table: VersionedTable, keep: int) -> ExpirationResult:
    """Expire all but the latest ``keep`` versions, and clean up files that no retained version references.

    Expired versions become unreadable. Commit history and files of pending versions are preserved. Only
    files written by this table instance are deleted; those from earlier runs are listed in the result instead.
    """
    if keep < 1:
        raise ValueError(f"at least one version must be kept, got {keep}")
    latest = table.snapshot()
    versions = range(latest.version + 1)
    expired = versions[:-keep]
    retained = [
        version for version in versions[-keep:] if not table.log.is_expired(version)
    ]

    # Mark versions as expired first, so that an interrupted run never leaves a readable version with missing files.
    for version in expired:
        table.log.mark_expired(version)

    referenced = {
        file for version in retained for file in table.snapshot(version).files
    }
    all_files = table.data.stored(latest.partition_by)
    unused = [
        file
        for file in all_files
        if file not in referenced and parse_file_version(file) <= latest.version
    ]
    skipped = [file for file in unused if not table.data.remove_own(file)]
    return ExpirationResult(
        expired,
        len(unused) - len(skipped),
        [table.data.path_of(file) for file in skipped],
    )
