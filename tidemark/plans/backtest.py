"""Backtests of season forecasts: does a simple run rate beat fitted models?

Each club's season is one row that holds its results in order and how far it was behind the leader after each
matchday. Every model forecasts the final points from every cut in one pass over those rows, and
sees only what the cut leaves it; of later matches just their number is known.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.common import club_rows, played_matches
from tidemark.plans.forecast import ARIMA_ORDERS, best_arima
from tidemark.plans.league import CONTEST, standings_table
from tidemark.session import feed_table_dir

CLUB = [*CONTEST, "club_id"]
RACE_GAP = 5            # points behind the leader with which a club still is in the race
SHORT_SERIES = 8        # shorter series support no more than their mean
# what is plausible before seeing results: variance of match points, change in points a match
# per matchday, and effect of being in the race
POINTS_VAR, TREND_SD, RACE_SD = 1.7, 0.01, 0.2


def club_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club season: results (matchday, points) in order and gaps (matchday, gap) after each matchday."""
    results = (club_rows(played_matches(spark, data_dir)).groupBy(*CLUB)
               .agg(F.array_sort(F.collect_list(F.struct("matchday", "match_id", "points"))).alias("results")))
    gaps = standings_table(spark, data_dir).groupBy(*CLUB).agg(F.array_sort(F.collect_list(F.struct("matchday", "gap"))).alias("gaps"))
    return results.join(gaps, CLUB)


def arima_points(y: np.ndarray, ahead: int) -> float:
    """Points from the next ``ahead`` matches under the ARIMA order that suits the series best."""
    forecaster = best_arima(y, ARIMA_ORDERS if len(y) >= SHORT_SERIES else ARIMA_ORDERS[:1])[2]
    return float(np.clip(forecaster(ahead, y[-1]), 0, 3).sum())


def additive_points(y: np.ndarray, days: np.ndarray, raced: np.ndarray, later: np.ndarray, racing: bool) -> float:
    """Points from matches on the ``later`` matchdays under a trend plus an effect of being in the race.

    Both are held back by how large they plausibly are, so that a short series is not carried away.
    """
    x = np.column_stack([np.ones(len(y)), days - days.mean(), raced])
    held = np.diag([0, POINTS_VAR / TREND_SD ** 2, POINTS_VAR / RACE_SD ** 2])
    effects = np.linalg.solve(x.T @ x + held, x.T @ y)
    ahead = np.column_stack([np.ones(len(later)), later - days.mean(), np.full(len(later), racing)])
    return float(np.clip(ahead @ effects, 0, 3).sum())


@F.pandas_udf(T.StructType([T.StructField("arima", T.DoubleType()), T.StructField("additive", T.DoubleType())]))
def _fitted_points(cut: pd.Series, days: pd.Series, points: pd.Series, gap_days: pd.Series, gaps: pd.Series) -> pd.DataFrame:
    rows = []
    for c, day, y, gap_day, gap in zip(cut, days, points, gap_days, gaps):
        day, y = np.asarray(day, float), np.asarray(y, float)
        gap_day, in_race = np.asarray(gap_day), np.append(np.asarray(gap) <= RACE_GAP, True)
        past = day <= c
        # a club's standing before a match is the one after the last earlier matchday; all start level
        before = in_race[np.searchsorted(gap_day, np.append(day[past], c + 1), "left") - 1]
        rows.append((arima_points(y[past], int((~past).sum())), additive_points(y[past], day[past], before[:-1], day[~past], before[-1])))
    return pd.DataFrame(rows, columns=["arima", "additive"])


def forecast_finals(series: DataFrame, cuts: Sequence[int]) -> DataFrame:
    """Per cut, club and model: forecast and actual final points, ranks, and the model's error over the contest."""
    done = lambda r: r["matchday"] <= F.col("cut")
    total = lambda rows: F.aggregate(rows, F.lit(0), lambda a, r: a + r["points"])
    rows = (series.withColumn("cut", F.explode(F.array(*map(F.lit, cuts)))).withColumn("past", F.filter("results", done))
            .filter((F.size("past") > 0) & (F.size("past") < F.size("results"))))
    rows = rows.select("cut", *CLUB, total(F.col("results")).cast("int").alias("actual"), total(F.col("past")).alias("so_far"),
                       F.size("past").alias("n"), (F.size("results") - F.size("past")).alias("ahead"),
                       _fitted_points("cut", "results.matchday", "results.points", "gaps.matchday", "gaps.gap").alias("fitted"))
    models = F.array(*[F.struct(F.lit(name).alias("model"), (F.col("so_far") + points).alias("forecast")) for name, points in (
        ("run_rate", F.col("so_far") / F.col("n") * F.col("ahead")), ("arima", F.col("fitted.arima")), ("additive", F.col("fitted.additive")))])
    contest = Window.partitionBy("cut", *CONTEST, "model")
    rows = (rows.select("cut", *CLUB, "actual", F.inline(models))
            .withColumn("forecast_position", F.row_number().over(contest.orderBy(F.desc("forecast"), "club_id")))
            .withColumn("actual_position", F.row_number().over(contest.orderBy(F.desc("actual"), "club_id")))
            .withColumn("rmse", F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("actual"), 2)).over(contest))))
    run_rate = F.max(F.when(F.col("model") == "run_rate", F.col("rmse"))).over(Window.partitionBy("cut", *CONTEST))
    return rows.withColumn("beats_run_rate", F.col("rmse") < run_rate)


def summarise(forecasts: DataFrame) -> DataFrame:
    """Per cut and model: contests, mean RMSE, top-four hits and contests in which the model beats the run rate."""
    hit = (F.col("forecast_position") <= 4) & (F.col("actual_position") <= 4)
    contests = forecasts.groupBy("cut", "model", *CONTEST).agg(F.first("rmse").alias("rmse"), F.count_if(hit).alias("hits"),
                                                               F.first("beats_run_rate").alias("won"))
    return contests.groupBy("cut", "model").agg(F.count("*").alias("contests"), F.avg("rmse").alias("mean_rmse"),
                                                F.sum("hits").alias("top4_hits"), F.count_if("won").alias("won"))


def season_forecast_comparison(spark: SparkSession, data_dir: str, cut: int = 19) -> DataFrame:
    """Run-rate, ARIMA and additive forecasts of final points from mid-season; writes a summary per model."""
    forecasts = forecast_finals(club_series(spark, data_dir), [cut]).checkpoint()
    summarise(forecasts).coalesce(1).write.mode("overwrite").parquet(feed_table_dir(spark, "season_forecast_summary", data_dir))
    return forecasts.select(*CLUB, "model", "forecast", "actual", "forecast_position", "actual_position", "rmse", "beats_run_rate")


def rolling_forecast_backtest(spark: SparkSession, data_dir: str, cuts: Sequence[int] = (5, 10, 15, 20, 25, 30)) -> DataFrame:
    """How early in a season is each forecast worth anything? Errors per model from several cuts."""
    return summarise(forecast_finals(club_series(spark, data_dir), cuts))
