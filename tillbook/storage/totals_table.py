"""Persisted aggregates, updated incrementally from batches of deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.ranking import max_row_per_key
from tillbook.storage.folders import Folder
from tillbook.storage.publish import publish, read_parts

# Write a full snapshot at this interval, so that readers can skip all earlier versions.
FULL_VERSION_EVERY = 32


class TotalsTable:
    """Additive metrics per key. A key may be null, and is omitted while its ``count`` is 0.

    Each batch writes a new version with the totals of only the keys it affects, and readers use
    the latest row per key. Versions are written atomically, and replayed batches are skipped.
    """

    def __init__(self, folder: Folder, schema: str, key: Sequence[str], count: str):
        self._folder = folder
        self._key = list(key)
        self._count = count
        self._schema = StructType.fromDDL(f"{schema}, version bigint")
        self._figures = [name for name in self._schema.names[:-1] if name not in key]

    def read(self) -> DataFrame:
        """Read the totals as of the last committed batch."""
        latest_df = max_row_per_key(self._stored(), self._key, ["version"])
        return latest_df.filter(F.col(self._count) > 0).drop("version")

    def seed(self, totals: DataFrame) -> None:
        """Write the initial totals that precede the first batch, unless they already exist."""
        self.add(totals, -1)

    def add(self, steps: DataFrame, batch_id: int) -> None:
        """Add the deltas in ``steps`` to the totals. A key can have any number of deltas."""
        version = batch_id + 1
        if version in self._versions():
            return
        is_delta = F.isnull("version")
        grouped = (
            self._stored()
            .unionByName(steps, allowMissingColumns=True)
            .groupBy(self._key)
        )
        agg_exprs = []
        for name in self._figures:
            previous = F.max_by(name, "version")
            delta = F.sum(F.when(is_delta, F.col(name)))
            agg_exprs.append(F.coalesce(previous + delta, previous, delta).alias(name))
        totals_df = grouped.agg(*agg_exprs, F.max(is_delta).alias("touched"))
        if version % FULL_VERSION_EVERY:
            totals_df = totals_df.filter("touched")
        totals_df = totals_df.withColumn("version", F.lit(version)).to(self._schema)
        publish(totals_df, self._folder / str(version))

    def _versions(self) -> list[int]:
        return [int(name) for name in self._folder.children() if name.isdigit()]

    def _stored(self) -> DataFrame:
        versions = self._versions()
        snapshot_version = max(
            (v for v in versions if v % FULL_VERSION_EVERY == 0), default=0
        )
        version_dirs = [str(v) for v in versions if v >= snapshot_version]
        return read_parts(self._folder, version_dirs, self._schema)


def build_signed_changes(old: DataFrame, new: DataFrame, sign_col: str) -> DataFrame:
    """Union ``old`` and ``new``, with ``sign_col`` set to -1 and 1, for computing deltas."""
    return old.withColumn(sign_col, F.lit(-1)).unionByName(
        new.withColumn(sign_col, F.lit(1))
    )
