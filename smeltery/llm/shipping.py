"""Ship the library to executors, since these operators import its code inside tasks."""

import io
from functools import cache
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import DataFrame, SparkSession

import smeltery
from smeltery.tables.folders import Folder
from smeltery.tables.scratch import scratch_path


def with_library_shipped(df: DataFrame) -> DataFrame:
    """Ensure the session's executors can import this library, and return ``df`` unchanged."""
    _ship_library(df.sparkSession)
    return df


@cache
def _ship_library(spark: SparkSession) -> None:
    package_path = Path(smeltery.__file__).parent
    # If the package is not a directory, it was imported from an archive that Spark has already distributed.
    if package_path.is_dir():
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module in package_path.rglob("*.py"):
                archive.write(module, module.relative_to(package_path.parent))
        folder, _, name = f"{scratch_path(spark, 'library')}.zip".rpartition("/")
        Folder(spark, folder).publish(name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{name}")
