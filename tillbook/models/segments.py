"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import days_between
from tillbook.functions.measures import order_count, revenue
from tillbook.functions.predicates import all_not_null
from tillbook.models.training import RUNAWAY_STEPS, convergence
from tillbook.session import run_in_parallel
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.publish import materialize, publish, publish_json

Centroids = list[list[float]]

_FEATURE_COLUMNS = ("recency_days", "log_order_count", "log_total_sales")
# Maximum fraction of buyers that may be closer to another segment's mean than to their own.
_MISASSIGNED_FRACTION = 0.01
_NUM_KMEANS_RUNS = 4
# A run has converged once no centroid moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.02


def customer_segments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    k: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster all buyers into ``k`` segments by recency, order count and revenue using k-means.

    Order count and revenue are log-transformed, and each feature is scaled to unit variance.
    Segments are numbered by ascending revenue. Writes ``customer_segments`` and a ``model.json``
    with the scaling parameters, each segment's centroid and size, and the iteration count.
    """
    job_folder = get_job_folder(spark, output, "customer_segments")
    buyers = materialize(_buyers(open_shop(spark, source).orders))
    scaler = _fit_scaler(buyers)
    scaled = [
        (F.col(name) - stats["mean"]) * stats["factor"]
        for name, stats in scaler.items()
    ]
    points = buyers.withColumn("point", F.array(*scaled))

    centroids, iterations = _fit_best_kmeans(points, k, seed)
    segments = _settle(points, centroids, k) if centroids else []
    model = {
        "axes": _FEATURE_COLUMNS,
        "scaling": scaler,
        "segments": segments,
        **convergence(iterations),
    }
    publish_json(model, job_folder / "model.json")
    segment = _nearest_centroid([segment["centre"] for segment in segments]).alias(
        "segment"
    )
    assigned = points.select(
        "customer_id", "recency_days", "order_count", "total_sales", segment
    )
    return publish(assigned, job_folder / "customer_segments")


def _buyers(orders: DataFrame) -> DataFrame:
    valid_orders = orders.filter(all_not_null("customer_id", "purchase_ts"))
    buyers = valid_orders.groupBy("customer_id").agg(
        F.max("purchase_ts").alias("last_purchase"),
        order_count().alias("order_count"),
        F.zeroifnull(revenue()).cast("double").alias("total_sales"),
    )
    return buyers.withColumns(
        {
            "recency_days": days_between(
                "last_purchase", valid_orders.agg(F.max("purchase_ts")).scalar()
            ),
            "log_order_count": F.log1p("order_count"),
            "log_total_sales": F.log1p(F.greatest("total_sales", F.lit(0.0))),
        }
    )


def _fit_scaler(buyers: DataFrame) -> dict[str, dict[str, float]]:
    """Return each feature's mean and unit-variance scale factor (0 for a constant feature)."""
    stats = buyers.agg(
        *(
            F.struct(
                F.zeroifnull(F.avg(feature)).alias("mean"),
                F.when(F.min(feature) < F.max(feature), 1 / F.stddev_pop(feature))
                .otherwise(0.0)
                .alias("factor"),
            ).alias(feature)
            for feature in _FEATURE_COLUMNS
        )
    )
    return stats.first().asDict(recursive=True)


def _fit_best_kmeans(points: DataFrame, k: int, seed: int) -> tuple[Centroids, int]:
    """Return the centroids and iteration count of the best k-means run on the distinct points.

    Several seeds are tried because a single run can converge to a poor local optimum.
    """
    point_counts = materialize(points.groupBy("point").count())
    first_rows = point_counts.take(k + 1)
    if len(first_rows) <= k:
        return [row.point for row in first_rows], 0
    vectors = point_counts.withColumn("features", array_to_vector(F.col("point")))

    def fit(run_index: int) -> KMeansModel:
        stop_params = {"maxIter": RUNAWAY_STEPS, "tol": _CONVERGENCE_TOLERANCE}
        return KMeans(k=k, seed=seed + run_index, weightCol="count", **stop_params).fit(
            vectors
        )

    models = run_in_parallel(points.sparkSession, fit, range(_NUM_KMEANS_RUNS))
    best = min(models, key=lambda model: model.summary.trainingCost)
    return [
        centroid.tolist() for centroid in best.clusterCenters()
    ], best.summary.numIter


def _settle(points: DataFrame, centroids: Centroids, k: int) -> list[dict]:
    """Iterate k-means over all points until no segment is empty and few points are misassigned.

    An empty segment is reseeded at the point farthest from its centroid. The total squared
    distance keeps decreasing, so the loop terminates, usually after one or two iterations.
    """
    while True:
        centroids = sorted(centroids, key=lambda centroid: centroid[::-1])
        assigned = points.withColumn("segment", _nearest_centroid(centroids))
        point_distance = F.struct(
            F.array_min(_squared_distances(centroids)).alias("distance"), "point"
        )
        mean = F.array(
            *(F.avg(F.col("point")[i]) for i in range(len(_FEATURE_COLUMNS)))
        )
        segment_stats = sorted(
            assigned.groupBy("segment")
            .agg(
                F.count("*").alias("size"),
                mean.alias("mean"),
                F.max(point_distance).alias("farthest"),
            )
            .collect()
        )
        active_centroids = [centroids[row.segment] for row in segment_stats]
        farthest = max(row.farthest for row in segment_stats)
        if len(active_centroids) < k and farthest.distance > 0:
            centroids = [*active_centroids, farthest.point]
        elif len(active_centroids) < len(centroids):
            centroids = active_centroids
        else:
            centroids = [row.mean for row in segment_stats]
            num_misassigned = assigned.agg(
                F.count_if(_nearest_centroid(centroids) != F.col("segment"))
            ).first()[0]
            if num_misassigned <= _MISASSIGNED_FRACTION * sum(
                row.size for row in segment_stats
            ):
                return [
                    {"segment": row.segment, "centre": centroid, "size": row.size}
                    for row, centroid in zip(
                        segment_stats, active_centroids, strict=True
                    )
                ]


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        diffs = [F.col("point")[i] - value for i, value in enumerate(centroid)]
        return reduce(add, (diff * diff for diff in diffs))

    return F.array(*map(squared_distance, centroids)).cast("array<double>")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)) - 1
