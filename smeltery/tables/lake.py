"""Table locations for each layer of the data lake."""

import re

from pyspark.sql import SparkSession

from smeltery.schemas import ORDERS, PURCHASE_DATE
from smeltery.star import FACT_SALES
from smeltery.tables.scratch import scratch_path
from smeltery.tables.versioned import VersionedTable

# Orders parsed line by line from corrupt files.
ORDER_LINES = "order_lines"

_PARTITIONED_BY_DAY = {
    ("bronze", ORDERS.name),
    ("bronze", ORDER_LINES),
    ("silver", ORDERS.name),
    ("gold", FACT_SALES),
}


class Lake:
    """A data lake that stores each versioned table at ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._tables: dict[tuple[str, str], VersionedTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch folder."""
        return cls(spark, scratch_path(spark, "lake"))

    def bronze(self, name: str) -> VersionedTable:
        """Return a bronze table: raw rows with their ingestion time."""
        return self._table("bronze", name)

    def silver(self, name: str) -> VersionedTable:
        """Return a silver table: deduplicated to one row per key."""
        return self._table("silver", name)

    def gold(self, name: str) -> VersionedTable:
        """Return a gold table: part of the star schema, or another analytics table."""
        return self._table("gold", name)

    def quarantine(self, name: str) -> VersionedTable:
        """Return a quarantine table: rows rejected by a job."""
        return self._table("quarantine", name)

    def state(self, name: str) -> VersionedTable:
        """Return a state table: the internal state of a flow or stream."""
        return self._table("state", name)

    def _table(self, layer: str, name: str) -> VersionedTable:
        if not re.fullmatch(r"\w[\w.-]*", name or ""):
            raise ValueError(f"expected a table name, got {name!r}")
        if (layer, name) not in self._tables:
            partition_by = (
                PURCHASE_DATE if (layer, name) in _PARTITIONED_BY_DAY else None
            )
            path = f"{self.root}/{layer}/{name}"
            self._tables[layer, name] = VersionedTable(self.spark, path, partition_by)
        return self._tables[layer, name]
