"""File listing and small text file I/O on any file system Spark supports: local, HDFS or an object store."""

import re
from collections.abc import Iterable
from contextlib import closing
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from smeltery.session import setting

# Above this many files, sizes are fetched by a Spark job instead of one by one on the driver.
LISTED_DIRECTLY = 1000

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Serializes overrides of the setting above, so that each thread restores the session's original value.
_LISTING_TURN = Lock()


class Folder:
    """A folder that may not exist yet. File names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self.path: str = self._fs.makeQualified(root).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def file_size(self, name: str) -> int | None:
        """Return the size of a file in bytes, or ``None`` for a folder."""
        status = self._fs.getFileStatus(self._resolve(name))
        return status.getLen() if status.isFile() else None

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._glob(pattern))

    def sizes(
        self, subfolder: str, pattern: str, partitioned: bool = False
    ) -> dict[str, int]:
        """Return the size of each file matching a glob pattern in a subfolder or its partitions."""
        statuses = self._glob(
            f"{subfolder}/*=*/{pattern}" if partitioned else f"{subfolder}/{pattern}"
        )
        if len(statuses) <= LISTED_DIRECTLY:
            files = [
                (status.getPath().toString(), status.getLen()) for status in statuses
            ]
        else:
            reader = self._spark.read.options(
                recursiveFileLookup=partitioned, pathGlobFilter=pattern
            )
            files = (
                self.load(reader.format("binaryFile"), [subfolder])
                .select("path", "length")
                .collect()
            )
        return {path.removeprefix(self.path_of("")): size for path, size in files}

    def load(
        self, reader: DataFrameReader, patterns: Iterable[str] = ("",)
    ) -> DataFrame:
        """Load the folder, or the files matching glob patterns, capping listing tasks at the default parallelism.

        By default Spark launches one task per file, and that overhead exceeds the cost of the listing itself.
        """
        with _LISTING_TURN, setting(
            self._spark, _LISTING_TASKS, self._spark.sparkContext.defaultParallelism
        ):
            return reader.load([self._anchored(pattern) for pattern in patterns])

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._resolve(f".draft-{uuid4().hex}")
        final_path = self._resolve(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path_of(name))

    def new_subfolder(self, prefix: str) -> str:
        """Register and return a unique subfolder name for the caller to write to."""
        name = f"{prefix}{uuid4().hex}"
        self._made.add(name)
        return name

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        name = self.new_subfolder(prefix)
        self._fs.mkdirs(self._resolve(name))
        self._fs.deleteOnExit(self._resolve(name))
        return self.path_of(name)

    def remove_own(self, name: str) -> bool:
        """Delete a file or folder only if it is within a subfolder created by this instance.

        Return whether this instance owns the path. Other paths are ignored, so that neither an argument
        nor stored metadata can cause another writer's files to be deleted.
        """
        parts = name.split("/")
        if parts[0] not in self._made or ".." in parts:
            return False
        self._fs.delete(self._resolve(name), True)
        return True

    def _resolve(self, name: str):
        return self._new_path(self.path_of(name))

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._new_path(self._anchored(pattern))) or ()

    def _anchored(self, pattern: str) -> str:
        """Prefix a glob pattern with this folder's path, escaping any wildcards in that path."""
        return re.sub(r"[*?\[\]{}]", r"\\\g<0>", self.path) + f"/{pattern}"
