"""Running league tables and per-club sequences over a (contest, entity, period) panel.

Cumulative measures are computed in one window per (contest, entity) over a frame that mixes the
entity's own period rows with one "grid" row per period of the contest, so no range join is needed:
a range frame on the period number sums what happened up to (or after) each grid period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_grid(events: DataFrame, contest: Sequence[str], entity: str, period: str) -> DataFrame:
    """Every (contest, entity, period) with the contest's periods crossed with its entities.

    The product is per contest key (clubs of a league x its matchdays), bounded by league size,
    not by the number of rows.
    """
    periods = events.select(*contest, period).distinct()
    entities = events.select(*contest, entity).distinct()
    return periods.join(entities, list(contest))


def cumulative_on_grid(rows: DataFrame, grid: DataFrame, contest: Sequence[str], entity: str, period: str,
                       measures: Sequence[str], lo: int | None = None, hi: int = 0) -> DataFrame:
    """Sum ``measures`` of ``rows`` over the period frame [period + lo, period + hi] at each grid row.

    ``lo=None`` means unbounded preceding; ``hi=None`` unbounded following.
    """
    tagged = rows.select(*contest, entity, period, *measures, F.lit(False).alias("_grid"))
    g = grid.select(*contest, entity, period, *[F.lit(None).cast(rows.schema[m].dataType).alias(m)
                                              for m in measures], F.lit(True).alias("_grid"))
    start = Window.unboundedPreceding if lo is None else lo
    end = Window.unboundedFollowing if hi is None else hi
    w = Window.partitionBy(*contest, entity).orderBy(period).rangeBetween(start, end)
    both = tagged.unionByName(g)
    sums = [F.coalesce(F.sum(m).over(w), F.lit(0)).alias(m) for m in measures]
    return both.select(*contest, entity, period, "_grid", *sums).where("_grid").drop("_grid")


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def run_length(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: str,
               name: str = "streak") -> DataFrame:
    """Length of the current run of equal ``value`` up to and including each row."""
    w = Window.partitionBy(*by).orderBy(*order)
    changed = F.when(F.lag(value).over(w).eqNullSafe(F.col(value)), 0).otherwise(1)
    df = df.withColumn("_run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (df.withColumn(name, F.row_number().over(Window.partitionBy(*by, "_run").orderBy(*order)))
            .drop("_run"))
