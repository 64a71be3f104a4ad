from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, when, xxhash64

from smeltery.operators.joins import BROADCAST_BYTES, fits_broadcast, lookup_join
from smeltery.session import setting
from tests.comparing import get_physical_plan


@pytest.fixture
def as_if_large(spark):
    """Lower Spark's size thresholds so that a few megabytes get the same query plan as terabytes."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.shuffle.partitions": 64,
    }
    with ExitStack() as stack:
        for name, value in conf_overrides.items():
            stack.enter_context(setting(spark, name, value))
        yield


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, as_if_large, how):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    skewed_df = spark.range(150_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("payload")
    )
    lookup_df = (
        spark.range(5000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )

    totals = (
        lookup_join(skewed_df, lookup_df, "key", how)
        .groupBy("key")
        .agg(count("*").alias("rows"), F.max("payload"))
    )
    assert sum(row.rows for row in totals.collect()) == 150_000
    assert "skew=true" in get_physical_plan(totals)


def test_fits_broadcast_uses_uncompressed_size(spark):
    oversized_df = spark.range((BROADCAST_BYTES >> 20) + 1).select(
        repeat(lit("x"), 1 << 20).alias("text")
    )
    assert not fits_broadcast(oversized_df)
    assert fits_broadcast(oversized_df.limit(3))
    assert fits_broadcast(oversized_df.limit(0))
