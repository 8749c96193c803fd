"""Conversion funnels: volumes, rounded conversion percentages, flows and staged funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import round_half_even, safe_div


def funnel_metrics(df: DataFrame, reach: str = "reach", committed: str = "committed",
                   volume: str = "volume", periods: int = 19) -> DataFrame:
    """Add funnel volumes and percentages to a keyed measure table (one projection, no shuffle).

    avg_volume = volume / periods rounded half to even; committed_volume = committed x periods;
    casual_volume = max(volume - committed_volume, 0). conversion_pct = committed / reach x 100 at 4
    places, committed_pct = committed / avg_volume x 100 and volume_share_pct = committed_volume /
    volume x 100 at 1 place, half to even and never capped. Zero or null denominators give NULL.
    """
    avg_volume = F.rint(F.col(volume).cast("double") / F.lit(float(periods))).cast("bigint")
    committed_volume = F.col(committed) * F.lit(periods)
    return (df
            .withColumn("avg_volume", avg_volume)
            .withColumn("committed_volume", committed_volume.cast("bigint"))
            .withColumn("casual_volume",
                        F.when(F.col("committed_volume").isNotNull(),
                               F.greatest(F.col(volume) - F.col("committed_volume"), F.lit(0)).cast("bigint")))
            .withColumn("conversion_pct", round_half_even(safe_div(F.col(committed), F.col(reach)) * 100, 4))
            .withColumn("committed_pct", round_half_even(safe_div(F.col(committed), F.col("avg_volume")) * 100, 1))
            .withColumn("volume_share_pct",
                        round_half_even(safe_div(F.col("committed_volume"), F.col(volume)) * 100, 1)))


def funnel_flows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Node totals per group, unpivoted into the four links of a flow diagram.

    Links: reach -> committed (people), reach -> not_committed (people, floored at 0),
    committed -> committed_volume and committed_volume -> casual_volume (attendances).
    """
    totals = (df.where(F.col("committed").isNotNull()).groupBy(*by)
              .agg(F.sum("reach").alias("t_reach"), F.sum("committed").alias("t_committed"),
                   F.sum("committed_volume").alias("t_cvol"), F.sum("casual_volume").alias("t_casual")))
    def link(source, target, value, unit):
        return F.struct(F.lit(source).alias("source"), F.lit(target).alias("target"),
                        value.cast("bigint").alias("value"), F.lit(unit).alias("unit"))
    links = F.array(
        link("reach", "committed", F.col("t_committed"), "people"),
        link("reach", "not_committed", F.greatest(F.col("t_reach") - F.col("t_committed"), F.lit(0)), "people"),
        link("committed", "committed_volume", F.col("t_cvol"), "attendances"),
        link("committed_volume", "casual_volume", F.col("t_casual"), "attendances"),
    )
    return (totals.select(*by, F.inline(links))
            .select(*by, "source", "target", F.col("value").cast("bigint").alias("value"), "unit"))


def funnel_stages(units: DataFrame, by: Sequence[str], stages: Sequence[tuple[str, Column]]) -> DataFrame:
    """Population per stage where a unit counts only if it also meets every earlier stage.

    ``units`` has one row per unit with a boolean column per stage (already reduced with
    ``bool_or``); ``stages`` lists (name, flag) in order. Output per group and stage: units, the
    step rate against the previous stage and a flag on the single biggest drop (earliest on ties).
    """
    cumulative, parts = F.lit(True), []
    for i, (name, flag) in enumerate(stages, start=1):
        cumulative = cumulative & F.coalesce(flag, F.lit(False))
        parts.append(F.sum(F.when(cumulative, 1).otherwise(0)).cast("bigint").alias(f"s{i}"))
    counts = units.groupBy(*by).agg(*parts)
    rows = F.array(*[F.struct(F.lit(i).alias("stage_no"), F.lit(name).alias("stage"),
                              F.col(f"s{i}").alias("units"))
                     for i, (name, _) in enumerate(stages, start=1)])
    long = counts.select(*by, F.inline(rows))
    w = Window.partitionBy(*by).orderBy("stage_no")
    long = long.withColumn("step_rate", F.when(F.col("stage_no") > 1,
                                               safe_div(F.col("units"), F.lag("units").over(w))))
    worst = (long.where(F.col("step_rate").isNotNull()).groupBy(*by)
             .agg(F.min(F.struct(F.col("step_rate"), F.col("stage_no"))).getField("stage_no").alias("_drop")))
    return (long.join(worst, list(by), "left")
            .withColumn("biggest_drop", F.coalesce(F.col("stage_no") == F.col("_drop"), F.lit(False)))
            .drop("_drop"))
