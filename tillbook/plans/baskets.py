"""Market basket analysis: products purchased by the same customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.predicates import all_not_null
from tillbook.functions.products import PRODUCT_NAME_FIXES, clean_product_name
from tillbook.operators.skew import lookup
from tillbook.session import shuffle_partitions
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.publish import materialize

# Maximum products per block. A task pairs each block with the rest of its basket.
_BASKET_BLOCK_SIZE = 32


def products_bought_together(
    spark: SparkSession,
    source: Source,
    *,
    min_buyers: int = 5,
    fixes: Mapping[str, str] = PRODUCT_NAME_FIXES,
) -> DataFrame:
    """Return product pairs with at least ``min_buyers`` buyers in common, and their lift.

    A lift of 2 means twice as many shared buyers as expected if purchases were independent. Shared
    and reseller accounts are included, and repeat purchases are deduplicated.
    """
    orders = open_shop(spark, source).orders
    valid_orders = orders.filter(
        all_not_null("customer_id") & (F.col("product_name") != "")
    )
    purchases = materialize(
        valid_orders.select(
            "customer_id", clean_product_name(fixes).alias("name")
        ).distinct()
    )
    # Products below min_buyers cannot be in a qualifying pair; pruning them also drops misspelt
    # names. The rest get a surrogate key so that pairs are grouped on integers, not free text.
    products = materialize(
        purchases.groupBy("name")
        .agg(F.count("*").alias("buyers"))
        .filter(F.col("buyers") >= min_buyers)
        .withColumn("product", F.monotonically_increasing_id())
    )
    pair_counts = _count_shared_buyers(lookup(purchases, products, "name", "inner"))
    pairs = frequent_pairs = materialize(
        pair_counts.filter(F.col("shared_buyers") >= min_buyers)
    )
    for side in ("one", "other"):
        details = products.select(
            F.col("product").alias(side), F.struct("name", "buyers")
        )
        pairs = lookup(
            pairs, details.toDF(side, f"{side}_product"), side, "inner", frequent_pairs
        )

    a = F.least("one_product", "other_product")
    b = F.greatest("one_product", "other_product")
    total_buyers = purchases.agg(
        F.count_distinct("customer_id").cast("double")
    ).scalar()
    return pairs.select(
        a["name"].alias("product_a"),
        b["name"].alias("product_b"),
        "shared_buyers",
        a["buyers"].alias("buyers_a"),
        b["buyers"].alias("buyers_b"),
    ).withColumn(
        "lift",
        F.col("shared_buyers")
        * total_buyers
        / (F.col("buyers_a") * 1.0 * F.col("buyers_b")),
    )


def _count_shared_buyers(purchases: DataFrame) -> DataFrame:
    """Count the buyers of each product pair (``one``, ``other``).

    Identical baskets are grouped and expanded into pairs once. A shared account's basket is bounded
    by the catalogue size; its pairs are generated in blocks across tasks and partially aggregated
    before the shuffle.
    """
    baskets = (
        purchases.groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("product")).alias("basket"))
        .filter(F.size("basket") > 1)
        .groupBy("basket")
        .agg(F.count("*").alias("buyers"))
    )
    basket = F.col("basket")
    block_start = F.col("first")
    index = F.col("place")
    max_index = F.size(basket) - 2
    return (
        baskets.withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), max_index, F.lit(_BASKET_BLOCK_SIZE))),
        )
        .repartition(shuffle_partitions(purchases.sparkSession), basket, block_start)
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    block_start,
                    F.least(block_start + _BASKET_BLOCK_SIZE - 1, max_index),
                )
            ),
        )
        .withColumn("other", F.explode(F.slice(basket, index + 2, F.size(basket))))
        .groupBy(basket[index].alias("one"), "other")
        .agg(F.sum("buyers").alias("shared_buyers"))
    )
