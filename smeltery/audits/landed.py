"""Data profiling for landed tables before cleansing."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from smeltery.functions.days import month_start
from smeltery.functions.rows import all_of
from smeltery.operators.dedup import drop_null_keys
from smeltery.operators.joins import lookup_join
from smeltery.schemas import LANDED_AT, PURCHASE_TIME
from smeltery.sources.inline import create_typed_df
from smeltery.star import is_valid_order


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column of the given tables.

    String columns also report their maximum length and the number of values with a leading or trailing space.
    """
    fields = [
        (table, name, dtype)
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    columns = [(col_id, *field) for col_id, field in enumerate(fields)]
    dtypes = sorted({"string", *(dtype for _, _, dtype in fields)})
    slots = {dtype: f"value_{index}" for index, dtype in enumerate(dtypes)}

    unpivoted_dfs = []
    for table, df in tables.items():
        structs = [
            _to_typed_slot(col_id, name, dtype, slots)
            for col_id, tbl, name, dtype in columns
            if tbl == table
        ]
        unpivoted_dfs.append(df.select(inline(array(*structs))))

    text = col(slots["string"])
    value_count = col("count")
    is_null = all_of(map(isnull, slots.values()))
    column_stats = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("number", *slots.values())
        .count()
        .groupBy("number")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(when(is_null, value_count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(length(text)).alias("max_length"),
            F.sum(when(text.startswith(" ") | text.endswith(" "), value_count)).alias(
                "padded_count"
            ),
        )
    )

    schema = "number int, table_name string, column_name string, kind string"
    return (
        create_typed_df(column_stats.sparkSession, columns, schema)
        .join(column_stats, "number", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "padded_count"])
        .withColumn("padded_count", when(col("kind") == "string", col("padded_count")))
        .drop("number", "kind")
    )


def _to_typed_slot(
    col_id: int, name: str, dtype: str, slots: Mapping[str, str]
) -> Column:
    """Put a column's value in the struct field for its type, so all columns share a shuffle without casting."""
    values = [
        (col(name) if t == dtype else lit(None).cast(t)).alias(slot)
        for t, slot in slots.items()
    ]
    return struct(lit(col_id).alias("number"), *values)


def key_conflicts(landed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find duplicate keys within each delivery and list the columns with conflicting values.

    An empty ``differing_columns`` means exact duplicates. Otherwise it matters which row deduplication keeps.
    """
    group_cols = [LANDED_AT, *keys]
    # Wrap values in a struct so that min and max don't ignore nulls.
    conflict_exprs = [
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in landed.columns
        if name not in group_cols
    ]
    # Find duplicate keys first: they are rare, and this only reads the key columns.
    duplicate_keys = (
        drop_null_keys(landed, keys)
        .groupBy(*group_cols)
        .count()
        .filter(col("count") > 1)
    )
    return (
        lookup_join(landed, duplicate_keys, group_cols, "left_semi")
        .groupBy(*landed.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            concat_ws(",", *conflict_exprs).alias("differing_columns"),
        )
    )


def hot_keys(df: DataFrame, columns: Sequence[str], one_in_n: int = 100) -> DataFrame:
    """Find string column values that occur in at least ``1 / one_in_n`` of rows and would skew a join.

    The first pass finds candidates with a fixed-size frequent-items sketch, which has no false
    negatives. The second counts only those candidates, so the long tail of rare values is never shuffled.
    """
    sketches = df.freqItems(list(columns), support=0.5 / one_in_n).toDF(*columns)
    candidates = sketches.unpivot([], list(columns), "column_name", "values").select(
        "column_name", explode("values").alias("key_value")
    )
    # Safe to broadcast: the sketch holds at most 2 * one_in_n values per column.
    return (
        df.unpivot([], list(columns), "column_name", "key_value")
        .join(broadcast(candidates), ["column_name", "key_value"], "left_semi")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .filter(col("approx_rows") * one_in_n >= col("total_rows"))
    )


def landing_delays(landed_orders: DataFrame) -> DataFrame:
    """Count orders by purchase month and delay in days from purchase to first landing.

    ``landed_share`` is the cumulative fraction of the month's orders landed within that delay. It gives
    the lookback window the daily flow must reload to reach a given completeness.
    """
    first_row = F.min(struct(LANDED_AT, PURCHASE_TIME)).alias("first")
    landing_day, purchase_day = (
        col(f"first.{name}").cast("date") for name in (LANDED_AT, PURCHASE_TIME)
    )
    month_window = Window.partitionBy("purchase_month")
    cumulative_orders = F.sum("order_count").over(month_window.orderBy("delay_days"))
    return (
        landed_orders.filter(is_valid_order())
        .groupBy("order_id")
        .agg(first_row)
        .groupBy(
            month_start(purchase_day).alias("purchase_month"),
            datediff(landing_day, purchase_day).alias("delay_days"),
        )
        .agg(count("*").alias("order_count"))
        .withColumn(
            "landed_share", cumulative_orders / F.sum("order_count").over(month_window)
        )
    )
