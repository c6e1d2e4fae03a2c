"""Product recommendations for past buyers, learned from buyers with similar purchases.

Buyers are modelled as a mixture of a few clusters (the ``taste`` columns), each with its own
product probabilities, fitted by expectation-maximisation (EM). Cost scales only with the purchase
history: no product pairs are generated, and no buyer is scored against the whole catalogue.
Buyers with identical baskets are equivalent to the model, so only one representative is used.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.predicates import all_not_null
from tillbook.models.training import report_quality
from tillbook.operators.ranking import top_k_per_group
from tillbook.operators.sequences import SkewAwareWindow
from tillbook.operators.skew import (
    is_broadcastable,
    lookup,
    spread_lookup,
    aggregate_per_key,
)
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.publish import materialize, publish

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
# Smoothing prior: each cluster gets this many pseudo-purchases, distributed by overall popularity,
# so no product has zero probability and small clusters fall back on popular products.
_PRIOR_PURCHASES = 20.0


def next_product_suggestions(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoff: date | str = "2023-01-01",
    k: int = 5,
    tastes: int = 16,
    tolerance: float = 0.001,
) -> DataFrame:
    """Recommend the top ``k`` unpurchased products to each customer who bought before ``cutoff``.

    Fits ``tastes`` clusters until the log-likelihood per purchase improves by less than
    ``tolerance``. Writes ``suggestions`` and a ``quality`` report with the log-likelihood per
    iteration and how many buyers later bought a suggestion, compared with a best-seller baseline.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be above 0, not {tolerance}")
    job_folder = get_job_folder(spark, output, "next_product_suggestions")
    orders = open_shop(spark, source).orders.filter(
        all_not_null(*_CUSTOMER_PRODUCT_KEY)
    )
    is_before_cutoff = F.col("purchase_ts") < F.lit(cutoff).cast("date")
    history, proxy_map = _deduplicate_baskets(orders.filter(is_before_cutoff))
    popularity = materialize(
        history.groupBy("product_id").agg(F.sum("peers").alias("buyers"))
    )

    profiles, buyers, log_likelihoods = _fit_mixture_model(
        history, popularity, tastes, tolerance
    )
    top_products = materialize(
        _top_k_unpurchased(
            buyers, _rank_products_by_cluster(profiles, tastes), history, k
        )
    )
    suggestions = publish(
        _expand_to_all_buyers(proxy_map, top_products), job_folder / "suggestions"
    )

    single_cluster = F.lit(0).alias("taste")
    baseline = _top_k_unpurchased(
        history.select("customer_id", "owned", single_cluster).distinct(),
        _rank_products_by_cluster(
            popularity.select(
                "product_id", single_cluster, F.col("buyers").alias("score")
            ),
            1,
        ),
        history,
        k,
    )
    holdout = aggregate_per_key(orders.filter(~is_before_cutoff), _CUSTOMER_PRODUCT_KEY)
    holdout = materialize(holdout.join(proxy_map, "customer_id"))
    hits = {
        "hits": _count_customers_with_hits(top_products, holdout),
        "hits_of_most_bought": _count_customers_with_hits(baseline, holdout),
    }
    report_quality(
        job_folder,
        {**hits, "steps": len(log_likelihoods), "log_likelihoods": log_likelihoods},
    )
    return suggestions


def _deduplicate_baskets(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the history of one representative per distinct basket, and a buyer-to-``proxy`` map.

    The history has a row per product, with the basket size (``owned``) and the number of buyers
    sharing that basket (``peers``). Even the largest basket is bounded by the catalogue size.
    """
    basket = F.sort_array(F.collect_list("product_id")).alias("basket")
    buyers = materialize(
        aggregate_per_key(orders, _CUSTOMER_PRODUCT_KEY)
        .groupBy("customer_id")
        .agg(basket)
    )
    buyers = buyers.withColumn("contents", F.to_json("basket"))
    baskets = buyers.withColumns({"proxy": F.col("customer_id"), "peers": F.lit(1)})
    unique_baskets = materialize(
        aggregate_per_key(baskets, ["contents", "basket"], proxy=F.min, peers=F.sum)
    )
    history = unique_baskets.withColumn("owned", F.size("basket").cast("long")).select(
        F.col("proxy").alias("customer_id"),
        F.explode("basket").alias("product_id"),
        "owned",
        "peers",
    )
    proxy_map = spread_lookup(
        buyers, unique_baskets.select("contents", "proxy"), "contents"
    )
    return materialize(history), materialize(proxy_map.select("customer_id", "proxy"))


def _expand_to_all_buyers(proxy_map: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Join each representative's ``suggestions`` to all buyers with the same basket."""
    proxy_suggestions = suggestions.withColumnRenamed("customer_id", "proxy")
    return spread_lookup(proxy_map, proxy_suggestions, "proxy", "inner").drop("proxy")


def _fit_mixture_model(
    history: DataFrame, popularity: DataFrame, num_clusters: int, tolerance: float
) -> tuple[DataFrame, DataFrame, list[float]]:
    """Run EM and return product scores per cluster, buyer assignments and the log-likelihoods.

    Clusters are seeded with the buyers of the ``num_clusters`` most popular products. The
    log-likelihood is bounded above by 0, so the loop terminates.
    """
    cluster_cols = [f"taste_{i}" for i in range(num_clusters)]
    top_products = popularity.orderBy(F.desc("buyers"), "product_id").take(num_clusters)
    seeds = dict(
        zip(cluster_cols, (row.product_id for row in top_products), strict=False)
    )
    initial_affinity = {
        cluster: F.count_if(F.col("product_id") == F.lit(seeds.get(cluster))).over(
            _customer_window()
        )
        for cluster in cluster_cols
    }
    profiles, mixture_weights, _ = _estimate_cluster_profiles(
        history.withColumns({**initial_affinity, "best": F.lit(0.0)}), cluster_cols
    )
    log_likelihoods = []
    while (
        len(log_likelihoods) < 2
        or log_likelihoods[-1] - log_likelihoods[-2] >= tolerance
    ):
        profiles, mixture_weights, log_likelihood = _estimate_cluster_profiles(
            _with_cluster_affinity(history, profiles, mixture_weights), cluster_cols
        )
        log_likelihoods.append(log_likelihood)
    affinity = _with_cluster_affinity(history, profiles, mixture_weights)
    best_cluster = (
        F.array_position(F.array(*cluster_cols), F.array_max(F.array(*cluster_cols)))
        - 1
    )
    return (
        profiles.select(
            "product_id", F.posexplode(F.array(*cluster_cols)).alias("taste", "score")
        ),
        affinity.select(
            "customer_id", "owned", best_cluster.cast("int").alias("taste")
        ).distinct(),
        log_likelihoods,
    )


def _estimate_cluster_profiles(
    affinity: DataFrame, cluster_cols: list[str]
) -> tuple[DataFrame, dict[str, float], float]:
    """M-step: return per-cluster product log-probabilities, mixture weights and log-likelihood.

    Each buyer's total weight is the square root of their basket size. Otherwise a shared account
    that has bought everything would flatten its cluster's distribution.
    """
    total_affinity = reduce(add, map(F.col, cluster_cols))
    buyer_count = F.col("peers")
    weighted = affinity.withColumn(
        "weight", F.try_divide(buyer_count / F.sqrt("owned"), total_affinity)
    )
    product_stats = weighted.groupBy("product_id").agg(
        F.sum(buyer_count).alias("buyers"),
        F.sum(
            buyer_count
            * (F.col("best") + F.log(total_affinity))
            / F.col("owned") ** 1.5
        ).alias("fit"),
        *(
            F.zeroifnull(F.sum(F.col(cluster) * F.col("weight"))).alias(cluster)
            for cluster in cluster_cols
        ),
    )
    product_stats = materialize(product_stats)
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("buyers", "fit", *cluster_cols)
    )
    totals = product_stats.agg(*sums).first()
    sizes = {cluster: totals[cluster] + _PRIOR_PURCHASES for cluster in cluster_cols}
    prior = _PRIOR_PURCHASES * F.col("buyers") / totals.buyers
    log_probs = [
        F.log((F.col(cluster) + prior) / size).alias(cluster)
        for cluster, size in sizes.items()
    ]
    total_weight = sum(sizes.values())
    mixture_weights = {cluster: size / total_weight for cluster, size in sizes.items()}
    return (
        product_stats.select("product_id", *log_probs),
        mixture_weights,
        totals.fit / total_weight,
    )


def _with_cluster_affinity(
    history: DataFrame, profiles: DataFrame, mixture_weights: dict[str, float]
) -> DataFrame:
    """E-step: add each buyer's cluster posteriors to ``history``, scaled so the largest is 1."""
    if is_broadcastable(profiles):
        # Sort for the window now, before the broadcast join makes each row much wider.
        history = history.repartition("customer_id").sortWithinPartitions("customer_id")
    log_joint = lookup(history, profiles, "product_id", "inner").withColumns(
        {
            cluster: F.sum(cluster).over(_customer_window()) + F.log(F.lit(weight))
            for cluster, weight in mixture_weights.items()
        }
    )
    with_max = log_joint.withColumn("best", F.array_max(F.array(*mixture_weights)))
    return with_max.withColumns(
        {cluster: F.exp(F.col(cluster) - F.col("best")) for cluster in mixture_weights}
    )


def _rank_products_by_cluster(scores: DataFrame, num_clusters: int) -> DataFrame:
    """Add each product's rank within its cluster as ``place``, using a distributed sort."""
    rank_window = SkewAwareWindow(
        "taste", ["shortfall", "product_id"], totals={"place": "one"}
    )
    rows = scores.withColumns({"shortfall": -F.col("score"), "one": F.lit(1)})
    return materialize(rank_window.apply(rows, hot=range(num_clusters)))


def _top_k_unpurchased(
    buyers: DataFrame, rankings: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` products in each buyer's cluster, excluding those already purchased.

    For a buyer with ``n`` products, only the cluster's top ``n + k`` need to be considered.
    """
    candidate_ranks = buyers.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("owned") + k))
    )
    candidates = lookup(
        candidate_ranks.select("customer_id", "place", _cluster_rank_key()),
        rankings.select("product_id", _cluster_rank_key()),
        "slot",
        "inner",
    )
    unpurchased = candidates.join(history, _CUSTOMER_PRODUCT_KEY, "left_anti")
    top_products = top_k_per_group(
        unpurchased, ["customer_id"], ["place"], k, "suggestion_rank"
    )
    return top_products.select("customer_id", "suggestion_rank", "product_id")


def _count_customers_with_hits(suggestions: DataFrame, holdout: DataFrame) -> int:
    proxy_suggestions = suggestions.withColumnRenamed("customer_id", "proxy")
    hits = holdout.join(proxy_suggestions, ["proxy", "product_id"], "left_semi")
    return hits.select("customer_id").distinct().count()


def _cluster_rank_key() -> Column:
    """Pack the cluster ID and product rank into a single join key."""
    return (F.shiftleft(F.col("taste").cast("long"), 32) + F.col("place")).alias("slot")


def _customer_window() -> WindowSpec:
    return Window.partitionBy("customer_id")
