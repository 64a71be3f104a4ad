"""Skew-tolerant joins, for data in which one join key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from smeltery.functions.rows import quote_identifier, quoted

BROADCAST_BYTES = 128 << 20

# Per-row overhead in a broadcast hash table, in addition to the row's values.
_ROW_OVERHEAD_BYTES = 64

# Number of hash buckets used to count keys, which bounds each task's shuffle output.
_KEY_BUCKETS = 4096


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    spread: bool = True,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with one or a few rows per key.

    Spark broadcasts the table if it is small at runtime, and otherwise splits a hot key of ``rows``
    across tasks. That skew join optimization only applies if the inputs come directly from a shuffle
    and no later step relies on the output partitioning, so an adjacent aggregation on the same key
    silently disables it. The join is therefore isolated from upstream and downstream partitioning.

    This adds shuffles. Pass ``spread=False`` to avoid them when the keys are known not to be skewed.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not spread:
        return rows.join(table, keys, how)
    return _forget_partitioning(
        rows.join(_forget_partitioning(table, keys), keys, how), keys
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the rows are small enough to broadcast. Scans them, as compressed file sizes are unreliable."""
    row_text = concat_ws(
        "", *(col(name).cast("string") for name in quoted(rows.columns))
    )
    size_bytes = rows.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[
        0
    ]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a narrow DataFrame and broadcast it if it fits, to avoid shuffling the wide side of a join."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def has_hot_key(rows: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Check whether any key, including null, has more than about ``max_rows`` rows, without shuffling keys."""
    bucket_counts = rows.groupBy(
        pmod(xxhash64(*quoted(keys)), lit(_KEY_BUCKETS))
    ).count()
    excess_rows = bucket_counts.agg(
        F.max("count") - F.sum("count") / _KEY_BUCKETS
    ).first()[0]
    return (excess_rows or 0) > max_rows


def _forget_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression that hides the existing partitioning from the planner."""
    return rows.withColumns(
        {key: greatest(quote_identifier(key), quote_identifier(key)) for key in keys}
    )
