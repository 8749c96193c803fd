"""Reduce versioned feeds to their current rows.

Feeds repeat deliveries and publish corrections under the same key with a later version stamp.
The reduction is a hash aggregate on the key with ``max`` over a struct led by the version
column: Spark runs it as a partial (map-side) aggregate, so only one row per key and map task
crosses the shuffle, and a hot key never gathers its whole history in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str,
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Equal versions are resolved by the ``tie_break`` columns (greatest wins), then by the remaining
    columns in schema order, so the result never depends on partitioning. Rows equal in key and
    version that are exact copies collapse into one.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != version and c not in tie_break]
    order = [version, *tie_break, *rest]
    packed = F.max(F.struct(*[F.col(c) for c in order])).alias("_latest")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order])
            .select(*df.columns))


def latest_non_null(df: DataFrame, keys: Sequence[str], version: str, value: str) -> DataFrame:
    """Per key, ``value`` from the latest row where it is not null (largest value on a version tie)."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.max(F.struct(F.col(version), F.col(value))).getField(value).alias(value)))
