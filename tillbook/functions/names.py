"""Helpers for quoting column names and avoiding name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name not used by ``df``, ignoring the case of its columns."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")
