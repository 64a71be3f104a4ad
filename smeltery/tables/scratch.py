"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that computed it, cuts the lineage behind it, and tells the
planner its true size. Each application makes a subfolder of its own, which is removed when it ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from smeltery.errors import SmelteryError
from smeltery.functions.rows import quoted
from smeltery.operators.joins import broadcast_if_small
from smeltery.tables.datafiles import COMPRESSION
from smeltery.tables.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Each application's scratch subfolder, keyed by application id and shared folder.
_scratch_dir_cache: dict[tuple[str, str], str] = {}


def _get_scratch_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise SmelteryError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        # In local mode, all tasks run on this machine and share its file system.
        path = f"file:{tempfile.gettempdir()}"
    cache_key = (sc.applicationId, path)
    if cache_key not in _scratch_dir_cache:
        _scratch_dir_cache[cache_key] = Folder(spark, path).temporary_subfolder(
            "smeltery-"
        )
    return Folder(spark, _scratch_dir_cache[cache_key])


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch folder."""
    scratch_folder = _get_scratch_folder(spark)
    return scratch_folder.path_of(scratch_folder.new_subfolder(f"{purpose}-"))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the scratch folder and read them back, so that reusing them avoids recomputation."""
    return materialize_with_count(rows, purpose)[0]


def materialize_with_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count collected during the write."""
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, purpose))


def materialize_partitioned(
    rows: DataFrame, partition_by: str, purpose: str
) -> DataFrame:
    """Like ``materialize``, but partition the output so that filters on ``partition_by`` prune partitions."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.hint("rebalance", partition_by).write.parquet(
        path, partitionBy=partition_by, compression=COMPRESSION
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(quoted(rows.columns))
    )


@contextmanager
def pinned(rows: DataFrame, purpose: str) -> Iterator[tuple[DataFrame, int]]:
    """Like ``materialize_with_count``, but delete the materialized data when the context exits."""
    scratch_folder = _get_scratch_folder(rows.sparkSession)
    subfolder = scratch_folder.new_subfolder(f"{purpose}-")
    try:
        yield _write_and_read_back(rows, scratch_folder.path_of(subfolder))
    finally:
        scratch_folder.remove_own(subfolder)


@contextmanager
def pinned_keys(keys: DataFrame) -> Iterator[DataFrame]:
    """Yield materialized distinct join keys, broadcasting them to avoid a shuffle if they are small enough."""
    with pinned(keys.distinct(), "keys") as (keys, _):
        yield broadcast_if_small(keys)


def _write_and_read_back(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    observation = Observation()
    rows.observe(observation, count("*").alias("rows")).write.parquet(
        path, compression=COMPRESSION
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["rows"],
    )
