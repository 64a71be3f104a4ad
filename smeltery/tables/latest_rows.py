"""Merge-on-read keyed state, whose write cost scales with the new rows rather than the table size.

An upsert that touches every file would rewrite the whole table. Instead, writes are append-only and reads
deduplicate the requested keys. The table is rewritten once it has doubled in size, which amortizes that
cost over the appended rows.
"""

from pyspark.sql import DataFrame

from smeltery.operators.joins import lookup_join
from smeltery.schemas import Source
from smeltery.star import get_latest_records
from smeltery.tables.maintenance import compact
from smeltery.tables.versioned import Progress, VersionedTable

# Number of versions between small-file compactions.
COMPACT_EVERY = 64

_REDUCED_ROWS = "rows_when_reduced"


class LatestRows:
    """Stores a source's latest row per key in ``table``."""

    def __init__(self, table: VersionedTable, source: Source):
        self.table = table
        self._source = source

    def add(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append rows to the state. Duplicate or stale rows do not affect read results."""
        latest_df = get_latest_records(
            rows.select(self._source.schema.names), self._source
        )
        self.table.append(latest_df, progress=progress)

    def of(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return the latest rows that match ``keys`` on all of its columns."""
        state_df = self.table.read_or_empty(self._source.schema, version)
        # A full key has at most one row per batch, so only a join on a partial key can be skewed.
        handle_skew = not set(self._source.keys) <= set(keys.columns)
        return get_latest_records(
            lookup_join(state_df, keys, keys.columns, "left_semi", handle_skew),
            self._source,
        )

    def tidy(self) -> None:
        """Drop superseded rows or compact small files when maintenance is due."""
        snapshot = self.table.snapshot()
        if snapshot.version % COMPACT_EVERY != COMPACT_EVERY - 1:
            return
        if snapshot.table_rows <= 2 * snapshot.progress.get(_REDUCED_ROWS, 0):
            compact(self.table)
        else:
            latest_df = get_latest_records(self.table.read(), self._source)
            self.table.overwrite(latest_df, progress={_REDUCED_ROWS: latest_df.count()})
