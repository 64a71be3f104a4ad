"""Product recommendations per buyer, based on association rules between consecutive purchases.

Each buyer's full history is modelled as a Markov chain over products. A rule measures the fraction of buyers
of one product (its trigger, or antecedent) who bought another immediately before or after it. It applies to
every buyer who has ever bought the trigger. Overall popularity is a rule with no trigger that applies to all
buyers. A product's score for a buyer is the maximum score of the applicable rules.

Every purchase is used for training and triggers rules, regardless of its age or the length of the history.
The chain has one transition per purchase, so the cost is linear in the number of purchases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import rank_within
from smeltery.reports.buyers import BUYER_KEY, with_buyer
from smeltery.schemas import PURCHASE_DATE
from smeltery.star import FACT_KEYS
from smeltery.tables.scratch import materialize

# Smoothing to penalize low-support rules: subtracted from the support and added to the trigger's buyer count.
_DISCOUNT = 0.5
_DOUBT = 10

_FIRST_TIER_RANKS = 16

# Every buyer joins to the most popular products, so this many popularity tiers (1,024 rules) are broadcast.
_BROADCAST_TIERS = 7

# Approximate number of candidates per task, regardless of the total.
OFFERS_PER_TASK = 1 << 19


def recommend_products(
    facts: DataFrame, customers: DataFrame, top: int = 10
) -> DataFrame:
    """Return the exact ``top`` highest-scoring products that each buyer in ``facts`` hasn't purchased.

    For a buyer with k purchased products, only the first ``top + k`` rules per trigger are needed. Rules
    are bucketed into tiers that double in size, and each buyer joins only the tiers within that depth.
    This limits join fan-out for best sellers, which have both many rules and many buyers.
    """
    history = _get_purchase_history(facts, customers)
    rules = rank_within(
        _build_association_rules(history), "trigger", [desc("score"), "product_id"]
    )
    candidates = _offers(history, materialize(rules, "rules"), top)

    # Set the partition count explicitly, as Spark would base it on the data size before the join fan-out.
    num_partitions = max(
        candidates.count() // OFFERS_PER_TASK + 1,
        facts.sparkSession.sparkContext.defaultParallelism,
    )
    # Salt long histories by product to avoid skew, then merge only the top candidates from each bucket.
    num_buckets = least(ceil(col("depth") / _FIRST_TIER_RANKS), lit(num_partitions))
    unpurchased = (
        candidates.select(
            BUYER_KEY,
            pmod(xxhash64("product_id"), num_buckets).alias("share"),
            "product_id",
            "score",
        )
        .repartition(num_partitions, BUYER_KEY, "share")
        .groupBy(BUYER_KEY, "share", "product_id")
        .agg(bool_or(isnull("score")).alias("is_owned"), F.max("score").alias("score"))
        .filter(~col("is_owned"))
    )
    top_per_bucket = _best(unpurchased, [BUYER_KEY, "share"], top).repartition(
        num_partitions, BUYER_KEY
    )
    return _best(top_per_bucket, [BUYER_KEY], top).select(
        BUYER_KEY, "recommendation_rank", "product_id"
    )


def _offers(history: DataFrame, rules: DataFrame, top: int) -> DataFrame:
    """Return candidates from the rules within each buyer's ``depth``, plus their purchases with a null ``score``."""
    depths = history.groupBy(BUYER_KEY).agg((count("*") + top).alias("depth"))
    purchased = lookup_join(history.drop("rank"), depths, BUYER_KEY)
    tiers = explode(sequence(lit(0), _rank_tier(col("depth")))).alias("tier")
    buyer_triggers = purchased.unionByName(depths, allowMissingColumns=True)
    buyer_triggers = buyer_triggers.select(
        BUYER_KEY, "depth", _trigger_join_key("product_id"), tiers
    )

    rules = rules.withColumn("tier", _rank_tier(col("rank")))
    join_keys = ["trigger", "tier"]
    is_broadcast = isnull("trigger.product") & (col("tier") < _BROADCAST_TIERS)
    return (
        lookup_join(buyer_triggers.filter(~is_broadcast), rules, join_keys, "inner")
        .unionByName(
            buyer_triggers.filter(is_broadcast).join(
                broadcast(rules.filter(is_broadcast)), join_keys
            )
        )
        .filter(col("rank") <= col("depth"))
        .select(BUYER_KEY, "depth", "product_id", "score")
        .unionByName(purchased, allowMissingColumns=True)
    )


def _best(candidates: DataFrame, group: list[str], top: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(group).orderBy(desc("score"), "product_id")
    )
    return candidates.withColumn("recommendation_rank", rank).filter(
        col("recommendation_rank") <= top
    )


def _get_purchase_history(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each buyer's distinct products, with ``rank`` 1 for the most recent purchase."""
    purchases = (
        with_buyer(facts, customers)
        .dropna(subset=[BUYER_KEY, "product_id"])
        .groupBy(BUYER_KEY, "product_id")
        .agg(F.max(struct(PURCHASE_DATE, *FACT_KEYS)).alias("last_bought"))
    )
    return materialize(
        rank_within(purchases, BUYER_KEY, [desc("last_bought")]).drop("last_bought"),
        "history",
    )


def _build_association_rules(history: DataFrame) -> DataFrame:
    rank = col("rank")
    bidirectional_pairs = array(
        struct(_trigger_join_key("earlier"), "product_id"),
        struct(_trigger_join_key("product_id"), col("earlier").alias("product_id")),
    )
    pair_counts = (
        history.filter(rank > 1)
        .select(BUYER_KEY, col("product_id").alias("earlier"), (rank - 1).alias("rank"))
        .join(history, [BUYER_KEY, "rank"])
        .select(inline(bidirectional_pairs))
        .groupBy("trigger", "product_id")
        .agg(count("*").alias("supporters"))
    )

    buyer_counts = history.groupBy("product_id").agg(count("*").alias("buyers"))
    confidence = (col("supporters") - _DISCOUNT) / (col("buyers") + _DOUBT)
    popularity = col("buyers") / history.agg(count_if(rank == 1)).scalar()
    product_popularity = buyer_counts.select(
        "product_id", popularity.alias("popularity")
    )
    pair_counts = lookup_join(
        pair_counts,
        buyer_counts.select(_trigger_join_key("product_id"), "buyers"),
        "trigger",
    )
    return (
        lookup_join(pair_counts, product_popularity, "product_id")
        .select(
            "trigger", "product_id", (confidence + col("popularity")).alias("score")
        )
        .union(
            product_popularity.select(
                _trigger_join_key(None), "product_id", "popularity"
            )
        )
    )


def _trigger_join_key(product_col: str | None) -> Column:
    """Wrap the trigger product in a struct to make the join key null-safe."""
    value = col(product_col) if product_col else lit(None).cast("string")
    return struct(value.alias("product")).alias("trigger")


def _rank_tier(rank: Column) -> Column:
    return ceil(log2(ceil(rank / _FIRST_TIER_RANKS))).cast("int")
