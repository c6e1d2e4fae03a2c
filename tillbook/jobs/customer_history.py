"""SCD Type 2 account history, maintained incrementally from the account change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.predicates import all_not_null, is_delete
from tillbook.operators.ranking import max_row_per_key
from tillbook.operators.sequences import SkewAwareWindow
from tillbook.operators.skew import estimate_hot_keys, lookup
from tillbook.sources.schemas import ACCOUNT_VALUE_COLUMNS, TABLES, to_ddl
from tillbook.sources.shop import Shop
from tillbook.storage.folders import Folder, Output, get_job_folder
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.publish import materialize
from tillbook.streaming.feeds import DEFAULT_BATCHES, FeedFolder, read_feed, run_batches


def merge_customer_history(
    spark: SparkSession,
    source: FeedFolder,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge account changes into the ``history`` table, one row per version, and return it.

    A version is valid from ``valid_from`` (null for the initial warehouse row) until ``valid_to``
    (null for the current version). Current versions are also stored in ``current_accounts``.

    A late-arriving change can split a version or make a previous no-op change take effect. All
    changes are therefore logged in ``changes``, and each batch replays the affected accounts from
    their earliest new change. Older versions are left untouched, regardless of history length.
    """
    job = get_job_folder(spark, output, "merge_customer_history")
    customers = Shop.from_folder(spark, source).customers.filter(all_not_null("id"))
    updates = read_feed(source, "customer_updates", job, batches)
    schema = to_ddl(TABLES["customer_updates"])
    change_log = KeyedTable(
        job / "changes", schema, "customer_id", within=["changed_at"]
    )
    history = history_table(job)
    current = current_accounts_table(job)
    current.seed(max_row_per_key(customers, ["id"]))
    history.seed(current.read().withColumnRenamed("id", "customer_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_batch = change_log.begin(batch_df, batch_id)
        history_batch = history.begin(batch_df, batch_id)
        change_log.append(log_batch, batch_df)
        recent_changes = _filter_since_earliest_change(
            batch_df, change_log.old_rows(log_batch), "changed_at"
        )
        stale_versions = materialize(
            _filter_since_earliest_change(
                batch_df, history.old_rows(history_batch), "valid_to"
            )
        )
        # Start the replay from the version in effect just before the earliest new change.
        base_versions = stale_versions.filter(
            F.isnull("valid_from") | (F.col("valid_from") < F.col("since"))
        )
        candidates = batch_df.unionByName(recent_changes.drop("since")).unionByName(
            base_versions.withColumnRenamed("valid_from", "changed_at").to(
                batch_df.schema
            )
        )
        deduplicated_changes = max_row_per_key(
            candidates, ["customer_id", "changed_at"], ["update_id"]
        )
        versions = materialize(
            build_account_versions(materialize(deduplicated_changes))
        )
        history.commit(history_batch, versions, replaced=stale_versions)
        affected_accounts, current_versions = (
            df.withColumnRenamed("customer_id", "id")
            for df in (batch_df, versions.filter(F.isnull("valid_to")))
        )
        current.commit(current.begin(affected_accounts, batch_id), current_versions)

    run_batches(updates, job, process_batch, reduce=lambda df: df.distinct())
    return history.read()


def history_table(job: Folder) -> KeyedTable:
    """Return the table of all account versions."""
    validity_ddl = "valid_from timestamp_ntz, valid_to timestamp_ntz"
    schema = f"customer_id bigint, {validity_ddl}, {to_ddl(ACCOUNT_VALUE_COLUMNS)}"
    return KeyedTable(job / "history", schema, "customer_id", within=["valid_from"])


def current_accounts_table(job: Folder) -> KeyedTable:
    """Return the table of current account versions, with the ``store_customers`` schema."""
    return KeyedTable(job / "current_accounts", to_ddl(TABLES["store_customers"]), "id")


def build_account_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from each account's full sequence of changes.

    Expects one change per account and timestamp. No-op changes, which leave the account's state
    unchanged, are dropped; a deleted account has a null state. Each version is valid until the
    next state change.
    """
    hot_keys = estimate_hot_keys(changes, "customer_id")
    state = F.when(~is_delete(), F.struct(*ACCOUNT_VALUE_COLUMNS)).alias("now")
    states = changes.select(
        "customer_id", F.col("changed_at").alias("valid_from"), state
    )
    lag_window = SkewAwareWindow(
        "customer_id", ["valid_from"], previous={"before": "now"}
    )
    transitions = lag_window.apply(states, hot_keys).filter(
        ~F.col("now").eqNullSafe(F.col("before"))
    )
    lead_window = SkewAwareWindow(
        "customer_id", ["valid_from"], following={"valid_to": "valid_from"}
    )
    versions = lead_window.apply(transitions.drop("before"), hot_keys).filter(
        all_not_null("now")
    )
    return versions.select("customer_id", "valid_from", "valid_to", "now.*")


def _filter_since_earliest_change(
    batch_df: DataFrame, df: DataFrame, ts_col: str
) -> DataFrame:
    """Filter ``df`` to the batch's accounts, keeping rows where ``ts_col`` is null or >= ``since``.

    The added ``since`` column is the account's earliest change in ``batch_df``. The batch-wide
    minimum is applied first so that Parquet predicate pushdown can skip old data.
    """
    earliest_changes = batch_df.groupBy("customer_id").agg(
        F.min("changed_at").alias("since")
    )
    batch_min_ts = F.lit(
        batch_df.agg(F.min("changed_at").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    recent_df = df.filter(F.isnull(ts_col) | (F.col(ts_col) >= batch_min_ts))
    joined_df = lookup(recent_df, earliest_changes, "customer_id", "inner")
    return joined_df.filter(F.isnull(ts_col) | (F.col(ts_col) >= F.col("since")))
