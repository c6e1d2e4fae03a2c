"""Incremental refresh of the order fact table from the order, status and account feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.predicates import all_not_null, is_delete
from tillbook.jobs.order_export import quarantine_table
from tillbook.jobs.order_facts import (
    ACCOUNT_FACT_COLUMNS,
    FACTS_SCHEMA,
    denormalize_orders,
)
from tillbook.operators.ranking import max_row_per_key
from tillbook.operators.skew import repartition_by_key
from tillbook.sources.export_lines import (
    accepted_orders,
    parse_export_lines,
    rejected_lines,
)
from tillbook.sources.schemas import (
    ACCOUNT_VALUE_COLUMNS,
    FEED_TABLES,
    STATUS_VALUE_COLUMNS,
    TABLES,
    to_ddl,
)
from tillbook.sources.shop import Shop
from tillbook.storage.folders import Folder, Output, get_job_folder
from tillbook.storage.keyed_table import KeyedTable
from tillbook.storage.publish import materialize
from tillbook.streaming.feeds import DEFAULT_BATCHES, FeedFolder, read_feed, run_batches

# Each input is stored as a struct whose leading fields are its version (null for warehouse rows).
# The max struct is therefore the latest change, or the max warehouse row if there are no changes.
_ORDER_VALUE_TYPES = {
    name: dtype for name, dtype in TABLES["store_orders"].items() if name != "id"
}
_VERSION_SCHEMA = "changed_at timestamp_ntz, update_id bigint"
_INPUTS_SCHEMA = (
    f"id bigint, sale struct<line_id bigint, {to_ddl(_ORDER_VALUE_TYPES)}>, "
    f"status struct<{_VERSION_SCHEMA}, {to_ddl(STATUS_VALUE_COLUMNS)}>"
)
_ACCOUNTS_SCHEMA = f"customer_id bigint, account struct<{_VERSION_SCHEMA}, {to_ddl(ACCOUNT_VALUE_COLUMNS)}>"


def refresh_order_facts(
    spark: SparkSession,
    source: FeedFolder,
    output: Output = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally refresh the ``order_facts`` table from the three feeds and return it.

    The initial load matches ``build_order_facts``. Each batch upserts only the orders it contains
    and those of changed accounts, which are looked up in a customer-to-order index. A status that
    arrives before its order is buffered until the order arrives. Rejected export lines are
    written to ``quarantine``.
    """
    shop = Shop.from_folder(spark, source).checked(*FEED_TABLES)
    job = get_job_folder(spark, output, "refresh_order_facts")
    store = _FactStore(job, materialize(max_row_per_key(shop.geo, ["country"])))
    store.seed(shop)
    feeds = (
        read_feed(source, table, job, batches).select(F.struct("*").alias(table))
        for table in FEED_TABLES
    )
    run_batches(_union_by_name(*feeds), job, store.take_in)
    return store.facts.read()


def facts_table(job: Folder) -> KeyedTable:
    """Return the fact table, which has one denormalized row per order."""
    return KeyedTable(job / "order_facts", FACTS_SCHEMA, "id")


class _FactStore:
    """Storage for the fact table and the latest inputs needed to recompute any of its rows."""

    def __init__(self, job: Folder, regions: DataFrame):
        self.facts = facts_table(job)
        self._quarantine = quarantine_table(job)
        self._inputs = KeyedTable(job / "order_inputs", _INPUTS_SCHEMA, "id")
        self._accounts = KeyedTable(job / "accounts", _ACCOUNTS_SCHEMA, "customer_id")
        # Append-only index: a stale entry only causes an order to be recomputed unnecessarily.
        self._buyers = KeyedTable(
            job / "buyers", "customer_id bigint, id bigint", "customer_id"
        )
        self._regions = regions

    def seed(self, shop: Shop) -> None:
        if self.facts.exists():
            return
        null_cdc_columns = dict.fromkeys(
            ("line_id", "changed_at", "update_id", "op"), F.lit(None)
        )
        orders, status, customers = (
            df.withColumns(null_cdc_columns)
            for df in (shop.orders, shop.status, shop.customers)
        )
        customers = customers.withColumnRenamed("id", "customer_id")
        inputs = repartition_by_key(
            _union_by_name(_to_sale_structs(orders), _to_status_structs(status)), "id"
        )
        self._inputs.seed(_latest_per_key("id", inputs))
        self._accounts.seed(
            _latest_per_key(
                "customer_id", repartition_by_key(_accounts(customers), "customer_id")
            )
        )
        self._buyers.seed(_buyers(self._inputs.read()))
        self.facts.seed(self._widen(self._inputs.read(), self._accounts.read()))

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        feeds = {
            table: batch_df.filter(all_not_null(table)).select(f"{table}.*")
            for table in FEED_TABLES
        }
        lines = materialize(parse_export_lines(feeds["order_export_lines"]))
        sales = _to_sale_structs(accepted_orders(lines))
        rejected_df = rejected_lines(lines)
        self._quarantine.commit(
            self._quarantine.begin(rejected_df, batch_id), rejected_df.distinct()
        )

        changed_accounts = self._merge_accounts(
            _accounts(feeds["customer_updates"]), batch_id
        )
        account_order_ids = self._buyers.old_rows(
            self._buyers.begin(changed_accounts, batch_id)
        ).select("id")
        self._buyers.append(
            self._buyers.begin(_buyers(sales), batch_id), _buyers(sales).distinct()
        )

        changes = _union_by_name(sales, _to_status_structs(feeds["status_updates"]))
        affected_ids = materialize(changes.select("id").union(account_order_ids))
        old_inputs = self._inputs.old_rows(self._inputs.begin(affected_ids, batch_id))
        versions = _union_by_name(
            old_inputs, changes.withColumn("is_named", F.lit(True))
        )
        inputs = materialize(
            _latest_per_key(
                "id", repartition_by_key(versions, "id", sample_from=changes)
            )
        )
        # Orders affected only by an account change keep their stored inputs.
        self._inputs.commit(
            self._inputs.begin(changes, batch_id), inputs.filter("is_named")
        )
        facts = self._widen(inputs, self._accounts.rows_of(_buyers(inputs)))
        self.facts.commit(self.facts.begin(inputs, batch_id), facts)

    def _merge_accounts(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the latest account versions and return those whose fact table columns changed."""
        batch = self._accounts.begin(changes, batch_id)
        old_accounts = materialize(self._accounts.old_rows(batch))
        new_accounts = _latest_per_key("customer_id", old_accounts, changes)
        self._accounts.commit(batch, new_accounts)
        return materialize(
            _select_account_facts(new_accounts).subtract(
                _select_account_facts(old_accounts)
            )
        )

    def _widen(self, inputs: DataFrame, accounts: DataFrame) -> DataFrame:
        date_columns = (
            f"status.{name}" for name in STATUS_VALUE_COLUMNS if name != "purchase_ts"
        )
        orders = inputs.filter(all_not_null("sale")).select(
            "id", "sale.*", *date_columns
        )
        return denormalize_orders(
            orders, _select_account_facts(accounts), self._regions
        )


def _to_sale_structs(orders: DataFrame) -> DataFrame:
    return orders.select("id", F.struct("line_id", *_ORDER_VALUE_TYPES).alias("sale"))


def _to_status_structs(updates: DataFrame) -> DataFrame:
    return _versions(updates, "order_id", STATUS_VALUE_COLUMNS).toDF("id", "status")


def _accounts(updates: DataFrame) -> DataFrame:
    return _versions(updates, "customer_id", ACCOUNT_VALUE_COLUMNS).toDF(
        "customer_id", "account"
    )


def _versions(updates: DataFrame, key: str, value_columns: dict) -> DataFrame:
    """Pack each update into a versioned struct.

    Deletes get all-null values, which is how a deleted status or account appears on an order.
    """
    value_exprs = (
        F.when(~is_delete(), F.col(name)).alias(name) for name in value_columns
    )
    return updates.select(key, F.struct("changed_at", "update_id", *value_exprs))


def _latest_per_key(key: str, *versions: DataFrame) -> DataFrame:
    df = _union_by_name(*versions).filter(all_not_null(key))
    return df.groupBy(key).agg(
        *(F.max(name).alias(name) for name in df.columns if name != key)
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _buyers(inputs: DataFrame) -> DataFrame:
    return inputs.select("sale.customer_id", "id").filter(all_not_null("customer_id"))


def _select_account_facts(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "customer_id", *(f"account.{name}" for name in ACCOUNT_FACT_COLUMNS)
    )
