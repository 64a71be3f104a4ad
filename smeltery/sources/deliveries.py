"""Helpers for delivery batches: source rows that share a ``landed_at``, whether full or incremental."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from smeltery.functions.days import timestamp_ntz_literal
from smeltery.schemas import LANDED_AT, PURCHASE_TIME
from smeltery.tables.scratch import materialize_partitioned

# Each batch requires a full scan. Above this many batches, it is cheaper to partition by landing time first.
SCANNED_SEPARATELY = 8


def get_landing_times(rows: DataFrame) -> list[datetime]:
    """Return the distinct landing times, oldest first. Collects one value per batch, regardless of its size."""
    return sorted(
        landed_at for (landed_at,) in rows.select(LANDED_AT).distinct().collect()
    )


def split_by_landing_time(rows: DataFrame) -> dict[datetime, DataFrame]:
    """Split rows into batches keyed by landing time, oldest first."""
    landing_times = get_landing_times(rows)
    if len(landing_times) > SCANNED_SEPARATELY:
        rows = materialize_partitioned(rows, LANDED_AT, "deliveries")
    return {
        landed_at: rows.filter(col(LANDED_AT) == timestamp_ntz_literal(landed_at))
        for landed_at in landing_times
    }


def deliveries(rows: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per batch, oldest first."""
    return list(split_by_landing_time(rows).values())


def get_earliest_batch(rows: DataFrame) -> DataFrame:
    """Return the rows with the earliest landing time."""
    return rows.filter(col(LANDED_AT) == rows.agg(F.min(LANDED_AT)).scalar())


def get_latest_batch(rows: DataFrame) -> DataFrame:
    """Return the rows with the latest landing time."""
    return rows.filter(col(LANDED_AT) == rows.agg(F.max(LANDED_AT)).scalar())


def landed_before(cutoff: date | datetime) -> Column:
    """Check whether a row landed before ``cutoff``. A date is treated as the start of that day."""
    return col(LANDED_AT) < timestamp_ntz_literal(cutoff)


def landed_after(watermark: datetime | str | None) -> Column:
    """Check whether a row landed after ``watermark``. Always true if there is no watermark."""
    return (
        lit(True)
        if watermark is None
        else col(LANDED_AT) > timestamp_ntz_literal(watermark)
    )


def landed_on_time() -> Column:
    """Check whether an order row landed at most one calendar day after its purchase date."""
    return datediff(col(LANDED_AT).cast("date"), col(PURCHASE_TIME).cast("date")) <= 1
