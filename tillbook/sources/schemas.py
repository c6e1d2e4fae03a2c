"""Schema definitions and validation for the shop tables.

All columns are nullable and keys may have duplicates: the warehouse enforces neither constraint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillbook.functions.names import quoted_col

LONG = LongType()
INT = IntegerType()
DATE = DateType()
TEXT = StringType()
MONEY = DecimalType(12, 2)
MOMENT = TimestampNTZType()

STATUS_VALUE_COLUMNS = {
    "purchase_ts": DATE,
    "ship_ts": DATE,
    "delivery_ts": DATE,
    "refund_ts": DATE,
}
ACCOUNT_VALUE_COLUMNS = {
    "loyalty_program": INT,
    "created_on": DATE,
    "account_creation_method": TEXT,
    "marketing_channel": TEXT,
    "country_code": TEXT,
}
CDC_COLUMNS = {"op": TEXT, "changed_at": MOMENT}

TABLES: dict[str, dict[str, DataType]] = {
    "store_orders": {
        "id": LONG,
        "customer_id": LONG,
        "purchase_ts": DATE,
        "product_id": TEXT,
        "product_name": TEXT,
        "currency": TEXT,
        "usd_price": MONEY,
        "purchase_platform": TEXT,
    },
    "order_status": {"order_id": LONG, **STATUS_VALUE_COLUMNS},
    "store_customers": {"id": LONG, **ACCOUNT_VALUE_COLUMNS},
    "geo_lookup": {"country": TEXT, "region": TEXT},
    "status_updates": {
        "update_id": LONG,
        "order_id": LONG,
        **CDC_COLUMNS,
        **STATUS_VALUE_COLUMNS,
    },
    "customer_updates": {
        "update_id": LONG,
        "customer_id": LONG,
        **CDC_COLUMNS,
        **ACCOUNT_VALUE_COLUMNS,
    },
    "order_export_lines": {"line_id": LONG, "file_name": TEXT, "raw_line": TEXT},
    "loyalty_joins": {"customer_id": LONG, "joined_on": DATE},
}
WAREHOUSE_TABLES = ("store_orders", "order_status", "store_customers", "geo_lookup")
FEED_TABLES = ("order_export_lines", "status_updates", "customer_updates")
# Last date covered by the warehouse, unless an analysis overrides it. The feeds cover later dates.
WAREHOUSE_SNAPSHOT_DATE = "2023-12-31"

# Analyses only compare, group and count these columns, so a warehouse may store them as strings.
KEY_COLUMNS = ("id", "customer_id", "order_id")

# Source types that may be cast to each expected type.
COMPATIBLE_TYPES = {
    LONG: IntegralType,
    INT: (IntegralType, BooleanType),
    DATE: (DateType, TimestampType, TimestampNTZType),
    TEXT: StringType,
    MONEY: NumericType,
    MOMENT: (TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when a table or column is missing, or a column has an incompatible type."""


def conform_to_schema(
    df: DataFrame, table: str, *, like: str | None = None, extras: bool = False
) -> DataFrame:
    """Select and cast the columns of ``table``, or raise a ``SchemaError`` listing all mismatches.

    Timestamps in date columns are cast to dates, so that a date range includes its entire last day.
    ``like`` names another table whose schema to use instead. If ``extras`` is true, any extra
    columns are appended unchanged.
    """
    expected_types = TABLES[like or table]
    if [(field.name, field.dataType) for field in df.schema] == list(
        expected_types.items()
    ):
        return df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    columns, errors = [], []
    for name, expected_type in expected_types.items():
        actual_type = actual_types.get(name)
        if actual_type is None:
            errors.append(f"missing column {table}.{name}")
        elif name in KEY_COLUMNS and actual_type == TEXT:
            columns.append(F.col(name).alias(name))
        elif isinstance(actual_type, (COMPATIBLE_TYPES[expected_type], NullType)):
            columns.append(F.col(name).cast(expected_type).alias(name))
        else:
            errors.append(
                f"column {table}.{name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    if extras:
        columns += [
            quoted_col(name)
            for name in df.columns
            if name.lower() not in expected_types
        ]
    return df.select(columns)


def to_ddl(columns: dict[str, DataType]) -> str:
    """Format columns as a DDL string, for building the schemas of derived tables."""
    return ", ".join(
        f"{name} {data_type.simpleString()}" for name, data_type in columns.items()
    )
