"""Change detection between two snapshots of a keyed table."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from smeltery.functions.rows import first_reason, quoted


def compare_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignore: Collection[str] = (),
) -> DataFrame:
    """Compare two DataFrames with a full outer join on ``keys``. Each must have one row per key.

    Returns the keys, the structs ``old`` and ``new`` without the ignored columns, and ``change_type``:
    ``insert``, ``delete``, ``update``, or null if the structs are equal. The struct comparison is null-safe.
    """
    row_struct = struct(quoted(name for name in new_df.columns if name not in ignore))
    change_type = first_reason(
        insert=isnull("old"), delete=isnull("new"), update=col("old") != col("new")
    )
    return (
        old_df.select(*quoted(keys), row_struct.alias("old"))
        .join(
            new_df.select(*quoted(keys), row_struct.alias("new")),
            list(keys),
            "full_outer",
        )
        .withColumn("change_type", change_type)
    )
