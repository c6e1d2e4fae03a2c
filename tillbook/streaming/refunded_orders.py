"""Stream-stream join of refunds and orders, where either side can arrive first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.dates import days_between
from tillbook.functions.predicates import all_not_null
from tillbook.operators.skew import lookup, repartition_by_key
from tillbook.sources.schemas import TABLES, to_ddl
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.publish import materialize, publish, read_parts
from tillbook.streaming.feeds import DEFAULT_BATCHES, FeedFolder, read_feed, run_batches

_ORDER_COLUMNS = ("id", "customer_id", "product_name", "usd_price", "purchase_ts")
# Both sides of the join share one state table, in which only refunds have a refund date.
_SEEN_SCHEMA = f"{to_ddl({name: TABLES['store_orders'][name] for name in _ORDER_COLUMNS})}, refund_ts date"


def stream_refunded_orders(
    spark: SparkSession,
    source: FeedFolder,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join the refund and order streams to report each refund's customer, product and price.

    Deduplicated rows from both sides are stored in ``seen``. Each batch reads the state for its
    own keys and joins only pairs with a new row, so every match is written to ``refunded_orders``
    exactly once, however far apart its two rows arrive. Hot keys are detected in every batch.
    """
    job_folder = get_job_folder(spark, output, "stream_refunded_orders")
    state_table = KeyedTable(job_folder / "seen", _SEEN_SCHEMA, "id")
    matches_folder = job_folder / "refunded_orders"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = state_table.begin(batch_df, batch_id)
        ids = batch_df.select("id")
        combined_df = state_table.old_rows(batch).withColumn("is_new", F.lit(False))
        combined_df = combined_df.unionByName(
            batch_df.withColumn("is_new", F.lit(True))
        )
        combined_df = repartition_by_key(
            combined_df, "id", sample_from=state_table.stored_ids(batch).union(ids)
        )
        deduped_df = materialize(
            combined_df.groupBy(state_table.columns).agg(
                F.every("is_new").alias("is_new")
            )
        )
        state_table.append(batch, deduped_df.filter("is_new"))
        publish(find_new_matches(deduped_df), matches_folder / f"batch={batch_id}")

    orders = read_feed(source, "store_orders", job_folder, batches).select(
        *_ORDER_COLUMNS
    )
    status = read_feed(source, "order_status", job_folder, batches).filter(
        all_not_null("refund_ts")
    )
    refunds = status.select(F.col("order_id").alias("id"), "refund_ts")
    combined_stream = orders.unionByName(refunds, allowMissingColumns=True)
    run_batches(combined_stream.filter(all_not_null("id")), job_folder, process_batch)
    batch_dirs = [
        name for name in matches_folder.children() if name.startswith("batch=")
    ]
    return read_parts(
        matches_folder,
        batch_dirs,
        StructType.fromDDL(f"{_SEEN_SCHEMA}, days_to_refund bigint"),
    )


def find_new_matches(df: DataFrame) -> DataFrame:
    """Return the order-refund pairs in ``df`` where at least one side is new."""
    orders = df.filter(F.isnull("refund_ts"))
    refunds = df.filter(all_not_null("refund_ts"))

    def join_refunds(order_subset: DataFrame, refund_subset: DataFrame) -> DataFrame:
        refund_dates = refund_subset.select("id", "refund_ts")
        return lookup(
            order_subset.select(*_ORDER_COLUMNS),
            refund_dates,
            "id",
            "inner",
            sample_from=orders,
        )

    is_new = F.col("is_new")
    matches = join_refunds(orders.filter(is_new), refunds)
    matches = matches.union(
        join_refunds(orders.filter(~is_new), refunds.filter(is_new))
    )
    return matches.withColumn(
        "days_to_refund", days_between("purchase_ts", "refund_ts")
    )
