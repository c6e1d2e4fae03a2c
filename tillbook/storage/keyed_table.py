"""Upserts into Parquet, for clusters without a table format that supports ``MERGE``."""

from __future__ import annotations

import math
import sys
from collections.abc import Collection, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.search import bucket_index
from tillbook.operators.skew import join_aggregated, lookup, spread_lookup
from tillbook.storage.folders import Folder, generate_unique_name
from tillbook.storage.publish import read_parts

RANGE_ROWS_SETTING = "spark.tillbook.rangeRows"
DEFAULT_RANGE_ROWS = 4_000_000
MAX_LAYERS = 8

_SEED_BATCH = -1
_MIN_ID = -(2**63)
_SAMPLES_PER_RANGE = 16
_RANGE, _BATCH = "ids_from", "batch"
# True on tombstone rows, which mark rows from earlier batches as deleted.
_TOMBSTONE_COLUMN = "hides_older"


class KeyRange(NamedTuple):
    """The paths of a key range's compacted base data and its delta layers.

    ``changed`` counts the key changes since the last compaction. ``appended`` lists the
    append-only layers, which contain no tombstones.
    """

    base: Sequence[str] = ()
    layers: Sequence[str] = ()
    changed: int = 0
    appended: Sequence[str] = ()


class ChangeBatch(NamedTuple):
    """A batch of changes: its keys, their count and bounds per range, and the prior snapshot."""

    number: int
    keys: DataFrame
    touched: dict[int, Row]
    before: dict[int, KeyRange]


class KeyedTable:
    """A merge-on-read table that applies numbered batches of changes by a numeric key.

    Rows are range-partitioned by key, with about ``spark.tillbook.rangeRows`` rows per range. A
    batch reads only the ranges containing its keys and writes only its own rows, as a delta layer.
    A range with too many layers or changes is compacted, and split if it has grown.

    Data is always written to a new folder, followed by a manifest under ``commits`` that lists the
    current data paths. Readers use the latest manifest, so batches are atomic and replays are
    idempotent.

    If the ``within`` columns identify rows within a key, a batch can replace a subset of them.
    """

    def __init__(
        self, folder: Folder, schema: str, key: str, within: Sequence[str] = ()
    ):
        self._folder = folder
        self._key = key
        self._within = within
        self._schema = StructType.fromDDL(
            f"{schema}, {_BATCH} bigint, {_TOMBSTONE_COLUMN} boolean"
        )
        self.columns = self._schema.names[:-2]
        self._range_rows = int(
            folder.spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS))
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._current(self._ranges().values())

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys`` as of the last committed batch."""
        return self.old_rows(self.begin(keys, sys.maxsize))

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists. Missing columns are null."""
        if not self.exists():
            self._record(_SEED_BATCH, self._settle(df, [_MIN_ID]))

    def exists(self) -> bool:
        return bool(self._batches())

    def begin(self, changes: DataFrame, number: int) -> ChangeBatch:
        """Start a batch for the keys in ``changes``, which must not be null."""
        snapshot = self._ranges(before=number)
        keys = changes.select(self._key).distinct()
        stats = keys.groupBy(self._range_of(snapshot)).agg(
            F.count("*").alias("ids"),
            F.min(self._key).alias("low"),
            F.max(self._key).alias("high"),
        )
        return ChangeBatch(
            number, keys, {row[_RANGE]: row for row in stats.collect()}, snapshot
        )

    def old_rows(self, batch: ChangeBatch) -> DataFrame:
        """Return the rows for the batch's keys as they were before the batch.

        A replayed batch gets the same rows again, so that derived tables can catch up.
        """
        df = self._current([batch.before[start] for start in batch.touched], batch.keys)
        # Files are sorted by key, so these bounds also let Parquet skip pages within a range.
        bounds = [
            bound
            for stats in batch.touched.values()
            for bound in (stats.low, stats.high)
        ]
        return df.filter(
            F.col(self._key).between(min(bounds, default=0), max(bounds, default=0))
        )

    def stored_ids(self, batch: ChangeBatch) -> DataFrame:
        """Return the key of every row in the batch's ranges, to detect hot keys without a join."""
        ranges = (batch.before[start] for start in batch.touched)
        paths = [path for r in ranges for path in (*r.base, *r.layers)]
        return self._read(paths).select(self._key)

    def commit(
        self, batch: ChangeBatch, df: DataFrame, replaced: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows for the batch's keys, or only those in ``replaced``.

        This is a no-op if the batch is already committed.
        """
        if batch.number in self._batches():
            return
        tombstones = (batch.keys if replaced is None else replaced).select(
            self._key, *self._within
        )
        layer = df.select(self.columns).unionByName(
            tombstones.withColumn(_TOMBSTONE_COLUMN, F.lit(True)),
            allowMissingColumns=True,
        )
        ranges, to_compact = dict(batch.before), {}
        for start, path in self._write(
            layer.withColumn(_BATCH, F.lit(batch.number)), ranges
        ).items():
            ranges[start] = _with_layer(ranges[start], path, batch.touched[start].ids)
            if self._wears_out(batch, start):
                to_compact[start] = ranges[start]
        if to_compact:
            ranges |= self._settle(self._current(to_compact.values()), to_compact)
        self._record(batch.number, ranges)

    def append(self, batch: ChangeBatch, df: DataFrame) -> None:
        """Append ``df`` to the rows for the batch's keys, unless the batch is already committed.

        ``df`` may be evaluated several times: rows for a range that is due for compaction are
        merged directly into its base data, without first being written as a delta layer.
        """
        if batch.number in self._batches():
            return
        df, ranges = df.select(self.columns), dict(batch.before)
        to_compact = {
            start: ranges[start]
            for start in batch.touched
            if self._wears_out(batch, start)
        }
        needs_compaction = self._range_of(ranges).isin(list(to_compact))
        layer = df.filter(~needs_compaction).withColumn(_BATCH, F.lit(batch.number))
        for start, path in self._write(layer, ranges).items():
            updated_range = _with_layer(ranges[start], path, batch.touched[start].ids)
            ranges[start] = updated_range._replace(
                appended=[*updated_range.appended, path]
            )
        if to_compact:
            ranges |= self._settle(
                self._current(to_compact.values()).union(df.filter(needs_compaction)),
                to_compact,
            )
        self._record(batch.number, ranges)

    def unused_folders(self) -> list[str]:
        """List the unreferenced data folders, which can be deleted while no job is running.

        Age alone does not show whether a folder is in use. Data from the last two commits is
        retained because the last batch can still be replayed.
        """
        last_batch_id = max(self._batches(), default=_SEED_BATCH)
        ranges = (
            *self._ranges().values(),
            *self._ranges(before=last_batch_id).values(),
        )
        referenced_paths = {path for r in ranges for path in (*r.base, *r.layers)}
        dir_names = (self._folder / "data").children()
        stored_paths = {
            path for name in dir_names for path in self._parts(f"data/{name}").values()
        }
        return sorted(
            (self._folder / path).path for path in stored_paths - referenced_paths
        )

    def _wears_out(self, batch: ChangeBatch, range_start: int) -> bool:
        """Return whether one more layer would push a range past its layer or change limit."""
        key_range = batch.before[range_start]
        change_count = key_range.changed + batch.touched[range_start].ids
        return len(key_range.layers) >= MAX_LAYERS or change_count > self._range_rows

    def _current(
        self, ranges: Collection[KeyRange], keys: DataFrame | None = None
    ) -> DataFrame:
        layer_paths = [path for r in ranges for path in r.layers]
        stored_df = self._read([path for r in ranges for path in r.base] + layer_paths)
        df = stored_df.filter(F.isnull(_TOMBSTONE_COLUMN))
        if keys is not None:
            df = spread_lookup(df, keys, self._key, "left_semi", sample_from=stored_df)
        tombstone_paths = [
            path for r in ranges for path in r.layers if path not in r.appended
        ]
        if not tombstone_paths:
            return df.select(self.columns)

        tombstones = self._read(tombstone_paths).filter(_TOMBSTONE_COLUMN)
        latest_batch = F.max(_BATCH).alias("_newest")
        if self._within:
            composite_key = F.struct(self._key, *self._within).alias("_identity")
            latest_tombstones = tombstones.groupBy(composite_key).agg(latest_batch)
            df = join_aggregated(
                df.select("*", composite_key), latest_tombstones, "_identity"
            )
        else:
            latest_tombstones = tombstones.groupBy(self._key).agg(latest_batch)
            # Rows filtered by key are either few or already repartitioned by the semi join.
            join_fn = spread_lookup if keys is None else lookup
            df = join_fn(df, latest_tombstones, self._key, sample_from=stored_df)
        is_current = F.isnull("_newest") | (F.col(_BATCH) >= F.col("_newest"))
        return df.filter(is_current).select(self.columns)

    def _settle(
        self, df: DataFrame, range_starts: Collection[int]
    ) -> dict[int, KeyRange]:
        """Write ``df`` as the ranges' full base data, splitting large ranges at sampled keys."""
        keys_df = df.select(self._range_of(range_starts), self._key).dropna()
        sample = keys_df.sample(
            min(1.0, _SAMPLES_PER_RANGE / self._range_rows), seed=0
        ).collect()
        bounds = set(range_starts)
        for _, range_sample in groupby(sorted(sample), key=lambda row: row[_RANGE]):
            keys = [key for _, key in range_sample]
            num_splits = math.ceil(len(keys) / _SAMPLES_PER_RANGE)
            bounds.update(
                keys[i * len(keys) // num_splits] for i in range(1, num_splits)
            )
        paths = self._write(df, bounds)
        return {
            start: KeyRange([paths[start]] if start in paths else [])
            for start in bounds
        }

    def _write(self, df: DataFrame, range_starts: Collection[int]) -> dict[int, str]:
        """Write ``df`` to a new folder, partitioned by range, and return each partition's path."""
        data_dir = f"data/{generate_unique_name()}"
        rebalanced_df = (
            df.to(self._schema)
            .select("*", self._range_of(range_starts))
            .hint("rebalance", _RANGE)
        )
        sorted_df = rebalanced_df.sortWithinPartitions(_RANGE, self._key, *self._within)
        sorted_df.write.partitionBy(_RANGE).parquet((self._folder / data_dir).path)
        return self._parts(data_dir)

    def _parts(self, data_dir: str) -> dict[int, str]:
        names = (
            name
            for name in (self._folder / data_dir).children()
            if name.startswith(_RANGE)
        )
        return {
            int(name.removeprefix(f"{_RANGE}=")): f"{data_dir}/{name}" for name in names
        }

    def _range_of(self, range_starts: Collection[int]) -> Column:
        # Pass the bounds as a single string to avoid one JVM call per value.
        bounds = F.split(F.lit(",".join(map(str, sorted(range_starts)))), ",").cast(
            "array<bigint>"
        )
        index = F.greatest(
            bucket_index(F.col(self._key), bounds, len(range_starts)) - 1, F.lit(0)
        )
        return bounds[index].alias(_RANGE)

    def _read(self, paths: list[str]) -> DataFrame:
        return read_parts(self._folder, paths, self._schema)

    def _batches(self) -> list[int]:
        names = (self._folder / "commits").children()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _ranges(self, before: int = sys.maxsize) -> dict[int, KeyRange]:
        """Return the ranges by lower bound, as of the last commit preceding batch ``before``."""
        batch_ids = [batch_id for batch_id in self._batches() if batch_id < before]
        if not batch_ids:
            return {_MIN_ID: KeyRange()}
        manifest = (self._folder / "commits").read_json(f"{max(batch_ids)}.json")
        return {int(start): KeyRange(**fields) for start, fields in manifest.items()}

    def _record(self, number: int, ranges: dict[int, KeyRange]) -> None:
        manifest = {start: key_range._asdict() for start, key_range in ranges.items()}
        (self._folder / "commits").write_json(f"{number}.json", manifest)


def _with_layer(before: KeyRange, path: str, ids: int) -> KeyRange:
    return before._replace(layers=[*before.layers, path], changed=before.changed + ids)
