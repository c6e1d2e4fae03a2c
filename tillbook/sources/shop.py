"""A storage-independent interface to the shop tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.schemas import WAREHOUSE_TABLES, SchemaError, conform_to_schema
from tillbook.storage.folders import Folder


class Shop:
    """Accessor for the shop tables. Each is loaded lazily and validated against its schema."""

    def __init__(self, loader: Callable[[str], DataFrame | None]):
        """``loader`` returns the table with a given name, or ``None`` if it does not exist."""
        self._load = loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Shop:
        """Create a shop backed by ``<folder>/<table>.parquet`` files or directories."""

        def load_table(table: str) -> DataFrame | None:
            location = table_location(spark, folder, table)
            return read_parquet(location) if location.exists() else None

        return cls(load_table)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, names: Mapping[str, str] | None = None
    ) -> Shop:
        """Create a shop from a catalog namespace. ``names`` maps shop tables to catalog names."""

        def load_table(table: str) -> DataFrame | None:
            qualified_name = f"{namespace}.{(names or {}).get(table, table)}"
            return (
                spark.table(qualified_name)
                if spark.catalog.tableExists(qualified_name)
                else None
            )

        return cls(load_table)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> Shop:
        """Create a shop from existing DataFrames, keyed by table name."""
        return cls(frames.get)

    def table(self, name: str) -> DataFrame:
        """Return a table with only the columns defined in its schema."""
        return conform_to_schema(self._open(name), name)

    def whole(self, name: str, like: str | None = None) -> DataFrame:
        """Return a table conformed to its schema (or that of ``like``), keeping extra columns."""
        return conform_to_schema(self._open(name), name, like=like, extras=True)

    def checked(self, *extra_tables: str) -> Shop:
        """Eagerly validate the warehouse tables and ``extra_tables``, reporting all errors at once."""
        errors = []
        for name in (*WAREHOUSE_TABLES, *extra_tables):
            try:
                self.table(name)
            except SchemaError as error:
                errors.append(str(error))
        if errors:
            raise SchemaError("; ".join(errors))
        return self

    @property
    def orders(self) -> DataFrame:
        return self.table("store_orders")

    @property
    def status(self) -> DataFrame:
        return self.table("order_status")

    @property
    def customers(self) -> DataFrame:
        return self.table("store_customers")

    @property
    def geo(self) -> DataFrame:
        return self.table("geo_lookup")

    def _open(self, name: str) -> DataFrame:
        if name not in self._opened:
            try:
                df = self._load(name)
            except AnalysisException as error:
                raise SchemaError(
                    f"unreadable table {name}: {error.getMessage()}"
                ) from error
            if df is None:
                raise SchemaError(f"missing table {name}")
            self._opened[name] = df
        return self._opened[name]


Source = Shop | str | os.PathLike


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Return ``source`` if it is already a ``Shop``, otherwise open the shop at that path."""
    return source if isinstance(source, Shop) else Shop.from_folder(spark, source)


def read_parquet(location: Folder) -> DataFrame:
    """Read a Parquet table. Single-file schemas are cached because inference runs a Spark job."""
    reader = location.spark.read
    if location.is_file():
        reader = reader.schema(
            _read_parquet_schema(location.spark, location.path, location.fingerprint())
        )
    return reader.parquet(location.path)


@lru_cache(maxsize=64)
def _read_parquet_schema(
    spark: SparkSession, path: str, fingerprint: str
) -> StructType:
    return spark.read.parquet(path).schema


def table_location(
    spark: SparkSession, folder: str | os.PathLike, table: str
) -> Folder:
    return Folder(spark, folder) / f"{table}.parquet"
