"""Union status tables with different schemas into one wide table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField

from tillbook.functions.dates import days_between
from tillbook.functions.measures import is_refund
from tillbook.functions.names import quoted_col, unique_column_name
from tillbook.sources.schemas import SchemaError
from tillbook.sources.shop import Source, open_shop
from tillbook.storage.folders import Output, get_job_folder
from tillbook.storage.publish import publish


def publish_wide_status(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    tables: Sequence[str] = ("order_status", "status_updates"),
) -> DataFrame:
    """Union the status ``tables`` into ``wide_status``, adding days to ship and a refund flag.

    Each table must have the five status columns. Extra columns pass through, matched by name, and
    are null for tables that lack them. A column whose name collides with a derived column is
    prefixed with an underscore. Conflicting types fail the job, since a cast could alter values.
    """
    if not tables:
        raise ValueError("name at least one table")
    shop = open_shop(spark, source)
    sources = [(table, shop.whole(table, like="order_status")) for table in tables]
    fields = _merge_schema_fields(sources)
    wide_df = reduce(
        DataFrame.union, (_align_to_schema(df, fields) for _, df in sources)
    )
    derived_columns = {
        "days_to_ship": days_between("purchase_ts", "ship_ts"),
        "is_refund": is_refund(),
    }
    wide_df = wide_df.withColumnsRenamed(
        {name: unique_column_name(wide_df, name) for name in derived_columns}
    )
    target = get_job_folder(spark, output, "publish_wide_status") / "wide_status"
    return publish(wide_df.withColumns(derived_columns), target)


def _merge_schema_fields(sources: Sequence[tuple[str, DataFrame]]) -> list[StructField]:
    """Return the distinct fields in first-seen order. Names are case-insensitive, as in Spark."""
    fields: dict[str, StructField] = {}
    for table, df in sources:
        for field in df.schema:
            existing = fields.setdefault(field.name.lower(), field)
            field_type = field.dataType.simpleString()
            existing_type = existing.dataType.simpleString()
            if existing.dataType == NullType():
                fields[field.name.lower()] = field
            elif field.dataType != NullType() and field_type != existing_type:
                raise SchemaError(
                    f"column {table}.{field.name} is {field_type}, but {existing_type} elsewhere"
                )
    return list(fields.values())


def _align_to_schema(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    columns_by_name = {name.lower(): quoted_col(name) for name in df.columns}
    names = (field.name for field in fields)
    return df.select(
        *(columns_by_name.get(name.lower(), F.lit(None)).alias(name) for name in names)
    )
