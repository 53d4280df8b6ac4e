"""Product recommendations from item-to-item neighbours, blended with popularity.

For every product, the model stores its share of all purchases and the products most often bought
around the same time by the same customers. A candidate's score for a customer is its co-occurrence
probability averaged over the products they have purchased. Rarely bought products have unreliable
neighbours, so their probabilities are smoothed towards overall popularity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.checks import require_columns, require_positive
from shoplens.functions.dates import date_of, days_between
from shoplens.functions.numbers import null_to_zero, integer_divide, safe_divide
from shoplens.operators.common.ranking import (
    with_running_total,
    top_k_per_group,
    with_rank,
)
from shoplens.operators.common.series import scalar_aggregate, reporting_date
from shoplens.sources.checkpoints import materialize, write_scratch_table

CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]

# Weight of the popularity prior, as a pseudo-count of observed neighbours.
_PRIOR_NEIGHBOURS = 200


def split_purchases(
    sales: DataFrame, holdout_days: int = 180
) -> tuple[DataFrame, DataFrame]:
    """Split customer-product pairs into history and holdout sets by first purchase date."""
    require_columns(sales, *CUSTOMER_PRODUCT_KEYS, "ordered_at", "order_date")
    purchases = materialize(
        sales.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(
            F.min("ordered_at").alias("first_bought"),
            F.max("order_date").alias("latest"),
        )
    )
    age_days = days_between(
        date_of("first_bought"), reporting_date(purchases, "latest")
    )
    return purchases.filter(age_days >= holdout_days).drop("latest"), purchases.filter(
        age_days < holdout_days
    )


def _count_purchased_products(history: DataFrame) -> DataFrame:
    return history.groupBy("customer_id").agg(F.count("*").alias("owned"))


def count_cooccurrences(
    history: DataFrame, reach: int = 8, block_size: int = 10_000
) -> DataFrame:
    """Count product pairs that occur within ``reach`` positions in a customer's purchase history.

    Ties on first purchase time are broken by a hash of customer and product, so any two items of a
    large order are equally likely to pair. Long histories are partitioned into blocks that overlap
    by ``reach``; the counts do not depend on the block size.
    """
    require_positive(reach=reach, block_size=block_size)
    hashed = history.select(
        *CUSTOMER_PRODUCT_KEYS,
        "first_bought",
        F.xxhash64(*CUSTOMER_PRODUCT_KEYS).alias("lot"),
    )
    sort_keys = ["first_bought", "lot", "product_id"]
    position = F.col("place")
    primary_block, first_block, last_block = (
        integer_divide(position + offset, block_size) for offset in (0, -reach, reach)
    )
    block_window = Window.partitionBy("customer_id", "block").orderBy("place")
    neighbour_ids = [
        F.lead("product_id", n).over(block_window)
        for n in range(-reach, reach + 1)
        if n
    ]
    return (
        with_running_total(hashed, sort_keys, F.lit(1), "place", ["customer_id"])
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("nearby", F.array(*neighbour_ids))
        .filter(F.col("block") == primary_block)
        .select("product_id", F.explode("nearby").alias("neighbour_id"))
        .dropna()
        .groupBy("product_id", "neighbour_id")
        .count()
    )


def fit_neighbours(
    history: DataFrame, neighbours: int = 10, reach: int = 8
) -> DataFrame:
    """Return each product's top neighbours with their smoothed co-occurrence probabilities."""
    require_positive(neighbours=neighbours)
    counts = materialize(count_cooccurrences(history, reach))
    smoothed_totals = counts.groupBy("product_id").agg(
        (F.sum("count") + _PRIOR_NEIGHBOURS).alias("evidence")
    )
    return (
        top_k_per_group(
            counts, ["product_id"], [F.desc("count"), "neighbour_id"], neighbours
        )
        .join(smoothed_totals, "product_id")
        .select(
            "product_id",
            "neighbour_id",
            safe_divide("count", "evidence").alias("chance"),
        )
    )


def fit_popularity(history: DataFrame) -> DataFrame:
    """Return each product's ``share`` of all purchases and rank (``place``) by distinct buyers."""
    buyer_counts = materialize(history.groupBy("product_id").count())
    ranked = with_rank(buyer_counts, "count", "product_id")
    share = safe_divide("count", scalar_aggregate(buyer_counts, F.sum("count")))
    return ranked.select("product_id", "place", share.alias("share"))


def _best_seller_candidates(
    customers: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return enough best sellers per customer that ``k`` remain after excluding past purchases."""
    ranks = F.sequence(F.lit(1), F.col("owned") + k)
    return (
        customers.withColumn("place", F.explode(ranks))
        .join(popularity, "place")
        .drop("place")
    )


def recommend_popular(
    history: DataFrame, popularity: DataFrame, k: int = 10
) -> DataFrame:
    """Return the popularity baseline: the top ``k`` best sellers each customer has not bought."""
    candidates = _best_seller_candidates(
        _count_purchased_products(history), popularity, k
    ).join(history, CUSTOMER_PRODUCT_KEYS, "anti")
    return top_k_per_group(
        candidates, ["customer_id"], [F.desc("share"), "product_id"], k
    )


def recommend(
    history: DataFrame, neighbours: DataFrame, popularity: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-scoring products that each customer has not bought.

    The result is exact even though only a few candidates are scored: a product that is not a
    neighbour of any of the customer's purchases is scored on popularity alone, so it cannot outrank
    the best sellers they have not bought.
    """
    require_positive(k=k)
    shares = popularity.select(F.col("product_id").alias("neighbour_id"), "share")
    neighbour_lists = write_scratch_table(
        neighbours.join(shares, "neighbour_id")
        .groupBy("product_id")
        .agg(
            F.collect_list(F.struct("neighbour_id", "chance", "share")).alias(
                "neighbours"
            ),
            F.sum("chance").alias("explained"),
        )
    )
    history_with_neighbours = history.join(neighbour_lists, "product_id", "left")
    customers = materialize(
        history_with_neighbours.groupBy("customer_id").agg(
            F.count("*").alias("owned"),
            F.avg(1 - null_to_zero("explained")).alias("unexplained"),
        )
    )

    popularity_score = (F.col("unexplained") * F.col("share")).alias("by_popularity")
    neighbour_candidates = (
        history_with_neighbours.join(customers, "customer_id")
        .select("customer_id", "owned", "unexplained", F.inline("neighbours"))
        .select(
            "customer_id",
            F.col("neighbour_id").alias("product_id"),
            safe_divide("chance", "owned").alias("by_neighbours"),
            popularity_score,
        )
    )
    popular_candidates = _best_seller_candidates(customers, popularity, k).select(
        *CUSTOMER_PRODUCT_KEYS, popularity_score
    )
    purchased = history.select(*CUSTOMER_PRODUCT_KEYS, F.lit(True).alias("bought"))
    # Round to single precision so that floating-point summation order does not break ties.
    score = (
        (null_to_zero(F.sum("by_neighbours")) + F.max("by_popularity"))
        .cast("float")
        .cast("double")
    )
    scored = (
        neighbour_candidates.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(purchased, allowMissingColumns=True)
        .groupBy(*CUSTOMER_PRODUCT_KEYS)
        .agg(score.alias("score"), F.count("bought").alias("bought"))
        .filter(F.col("bought") == 0)
    )
    ranked = top_k_per_group(
        scored, ["customer_id"], [F.desc("score"), "product_id"], k
    )
    return ranked.select("customer_id", "rank_no", "product_id", "score")


def count_hits(recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
    """Count customers with recommendations, those who bought one, and products recommended."""
    labelled = recommendations.join(
        holdout.select(*CUSTOMER_PRODUCT_KEYS, F.lit(True).alias("hit")),
        CUSTOMER_PRODUCT_KEYS,
        "left",
    )
    return labelled.agg(
        F.count_if(F.col("rank_no") == 1).alias("customers"),
        F.count_distinct(F.when(F.col("hit"), F.col("customer_id"))).alias("hits"),
        F.count_distinct("product_id").alias("products"),
    )
