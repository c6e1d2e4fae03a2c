"""Skew-tolerant deduplication for streams that may be dominated by duplicates of one row.

``dropDuplicates`` alone shuffles every duplicate to the single task that holds the row's state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch containing it. Requires update output mode.

    Partial aggregation combines duplicates before the shuffle. In a stream, ``current_timestamp``
    is the batch timestamp, even on replay, so a row is new if its min and max timestamps are equal.
    """
    timestamped_df = stream.withColumn("_seen", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(stream.columns).agg(
        (F.min("_seen") == F.max("_seen")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")
