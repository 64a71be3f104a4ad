"""Replay bronze order loads from the run log, and detect and reload late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, isnotnull, row_number

from smeltery.jobs.bronze import store_orders
from smeltery.operators.joins import lookup_join
from smeltery.plans.run_log import BRONZE_ORDERS, filter_successful_attempts
from smeltery.schemas import INGESTED_AT, LANDED_AT, PURCHASE_DATE
from smeltery.star import with_purchase_date
from smeltery.tables.lake import Lake
from smeltery.tables.scratch import materialize


def get_successful_bronze_runs(attempts: DataFrame) -> DataFrame:
    """Return each successful bronze run's logical date and start time as ``purchase_date`` and ``_ingested_at``."""
    runs = filter_successful_attempts(attempts, BRONZE_ORDERS).filter(
        isnotnull("started_at")
    )
    return runs.select(
        col("logical_date").alias(PURCHASE_DATE), col("started_at").alias(INGESTED_AT)
    )


def last_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each purchase date."""
    return runs.groupBy(PURCHASE_DATE).agg(F.max(INGESTED_AT).alias(INGESTED_AT))


def get_rows_visible_to_runs(landed_df: DataFrame, runs: DataFrame) -> DataFrame:
    """For each run, return its day's rows that had landed by its start time, with that time as ``_ingested_at``."""
    joined = lookup_join(with_purchase_date(landed_df), runs, PURCHASE_DATE, "inner")
    visible = joined.filter(col(LANDED_AT) <= col(INGESTED_AT))
    return visible.select(*landed_df.columns, PURCHASE_DATE, INGESTED_AT)


def replay_runs(
    lake: Lake, landed_df: DataFrame, attempts: DataFrame, append: bool
) -> None:
    """Rebuild bronze by replaying the logged runs, each appending to or overwriting its day's partition.

    Uses two writes regardless of the number of runs: one for each day's first run and one for the reruns.
    In overwrite mode, only a day's latest rerun is written, since it supersedes the others.
    """
    run_number = row_number().over(
        Window.partitionBy(PURCHASE_DATE).orderBy(INGESTED_AT)
    )
    runs = get_successful_bronze_runs(attempts).withColumn("turn", run_number)
    first_runs = runs.filter("turn = 1")
    reruns = runs.filter("turn > 1")
    store_orders(lake, get_rows_visible_to_runs(landed_df, first_runs), append)
    store_orders(
        lake,
        get_rows_visible_to_runs(landed_df, reruns if append else last_runs(reruns)),
        append,
    )


def late_days(landed_df: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the purchase dates with rows that landed after that date's latest run started.

    ``missed_orders`` counts the orders whose rows all arrived late.
    """
    latest_runs = last_runs(get_successful_bronze_runs(attempts)).withColumnRenamed(
        INGESTED_AT, "last_run_at"
    )
    is_late = col(LANDED_AT) > col("last_run_at")
    late_orders = (
        lookup_join(with_purchase_date(landed_df), latest_runs, PURCHASE_DATE, "inner")
        .groupBy(PURCHASE_DATE, "last_run_at", "order_id")
        .agg(
            count_if(is_late).alias("late_rows"),
            bool_and(is_late).alias("missed"),
            F.max(LANDED_AT).alias("last_landed_at"),
        )
        .filter(col("late_rows") > 0)
    )
    return late_orders.groupBy(PURCHASE_DATE, "last_run_at").agg(
        F.sum("late_rows").alias("late_rows"),
        count_if(col("missed") & isnotnull("order_id")).alias("missed_orders"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def reload_late_days(
    lake: Lake, landed_df: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Fully reload the bronze partitions for ``late_days`` and return those days. Other partitions are untouched."""
    late_days_df = materialize(late_days(landed_df, attempts), "late-days")
    reload_df = lookup_join(
        with_purchase_date(landed_df), late_days_df, PURCHASE_DATE, "left_semi"
    )
    store_orders(lake, reload_df.select(*landed_df.columns))
    return late_days_df
