"""A table's immutable Parquet data files. Each write goes to its own folder."""

from collections import defaultdict
from collections.abc import Collection, Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from smeltery.functions.csv_text import empty_as_null
from smeltery.functions.rows import quoted
from smeltery.sources.inline import create_empty_df
from smeltery.tables.folders import Folder

# Row location columns added by ``scan_located``.
FILE_URI = "_file_uri"
FILE_ROW_INDEX = "_row_in_file"

# Named like a partition column so that a single scan can read files from multiple writes.
_WRITE_DIR_PREFIX = "_write="

# Spark's partition value for nulls and empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Up to this many files per folder are always read by explicit path.
MAX_EXPLICIT_PATHS = 32

# Snappy, Spark's default, only compresses repeated sequences, so it doesn't shrink ids and other short strings.
COMPRESSION = "zstd"


def collect_file_paths(df: DataFrame) -> list[str]:
    """Return the distinct files containing rows from ``scan_located``, as the relative paths used in commits."""
    uris = df.select(FILE_URI).dropna().distinct().collect()
    return [
        _WRITE_DIR_PREFIX + unquote(uri).rpartition(f"/{_WRITE_DIR_PREFIX}")[2]
        for (uri,) in uris
    ]


def partition_of(file: str) -> str:
    """Parse the partition value, as a string, from the path of a partitioned table's file."""
    return unquote(file.split("/")[1].partition("=")[2])


def partition_value_expr(partition_by: str | None) -> Column:
    """Return each row's partition value as ``partition_of`` would, or an empty string if unpartitioned."""
    if partition_by is None:
        return lit("")
    return coalesce(
        empty_as_null(col(partition_by).cast("string")), lit(_NULL_PARTITION)
    )


def parse_file_version(file: str) -> int:
    """Return the table version that a file was written for."""
    return int(file.removeprefix(_WRITE_DIR_PREFIX).partition("_")[0])


def clustered(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Spark splits large partitions."""
    return df.hint("rebalance", partition_by) if partition_by else df


class DataFiles:
    """Reads and writes data files, identified by their path relative to the data folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._last_scan: tuple[frozenset[str], StructType, DataFrame] | None = None

    def path_of(self, file: str) -> str:
        return self._folder.path_of(file)

    def write(
        self, df: DataFrame, version: int, partition_by: str | None
    ) -> dict[str, int]:
        """Write data files for an uncommitted version and return their sizes by path."""
        write_dir = self._folder.new_subfolder(f"{_WRITE_DIR_PREFIX}{version}_")
        df.write.parquet(
            self._folder.path_of(write_dir),
            partitionBy=partition_by,
            compression=COMPRESSION,
        )
        return self._folder.sizes(
            write_dir, "*.parquet", partitioned=bool(partition_by)
        )

    def stored(self, partition_by: str | None) -> list[str]:
        """List all data files in storage, including those that no version references."""
        return sorted(
            self._folder.sizes(
                f"{_WRITE_DIR_PREFIX}*", "*.parquet", partitioned=bool(partition_by)
            )
        )

    def scan(self, files: Collection[str], schema: StructType) -> DataFrame:
        """Read the given files. The most recent scan is memoized to avoid repeating the file listing."""
        if not files:
            return create_empty_df(self._spark, schema)
        cache_key = (frozenset(files), schema)
        cached_scan = self._last_scan
        if cached_scan is None or cached_scan[:2] != cache_key:
            reader = (
                self._spark.read.format("parquet")
                .schema(schema)
                .option("basePath", self._folder.path)
            )
            df = self._folder.load(reader, self._fewest_paths(files)).select(
                quoted(schema.names)
            )
            cached_scan = self._last_scan = (*cache_key, df)
        return cached_scan[2]

    def scan_located(self, files: Collection[str], schema: StructType) -> DataFrame:
        """Like ``scan``, but add the ``FILE_URI`` and ``FILE_ROW_INDEX`` columns."""
        uri_sql = "_metadata.file_path" if files else "string(NULL)"
        row_index_sql = "_metadata.row_index" if files else "bigint(NULL)"
        return self.scan(files, schema).withColumns(
            {FILE_URI: expr(uri_sql), FILE_ROW_INDEX: expr(row_index_sql)}
        )

    def remove_own(self, file: str) -> bool:
        """Delete a file only if this instance wrote it. Return whether it was deleted."""
        return self._folder.remove_own(file)

    def discard(self, files: Collection[str]) -> None:
        """Delete the output of a write by this instance that will not be committed."""
        for write_dir in {file.split("/")[0] for file in files}:
            self._folder.remove_own(write_dir)

    def _fewest_paths(self, files: Collection[str]) -> Iterator[str]:
        """Yield a large folder in place of its files if all are requested, avoiding a status call per file."""
        files_by_folder = defaultdict(list)
        for file in files:
            files_by_folder[file.rpartition("/")[0]].append(file)
        for folder, requested in files_by_folder.items():
            if len(requested) > MAX_EXPLICIT_PATHS and len(
                requested
            ) == self._folder.count(f"{folder}/*.parquet"):
                yield folder
            else:
                yield from requested
