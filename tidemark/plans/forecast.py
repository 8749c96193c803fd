"""Season forecasting jobs: per-club ARIMA and additive forecasts of points, weekly top-four
probabilities and their paths.

A series is one club in one competition season: at most one row per matchday, so per-series fits
run in grouped pandas functions over bounded groups, and there are as many groups as club seasons.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.regression import Separation, logistic_fit
from tidemark.plans.common import club_rows, current_matches
from tidemark.plans.league import historical_base_rate, season_snapshot_features, standings_table
from tidemark.session import work_dir

SEASON_LEN = 38
RIDGE = 1.0
TOP_N = 4
L2 = 1.0
MEAN_POINTS = 1.35     # a side's average points per match, for clubs without a result yet
SERIES = ["competition", "season", "club_id"]

FORECAST_SCHEMA = T.StructType([
    T.StructField("competition", T.StringType()), T.StructField("season", T.StringType()),
    T.StructField("club_id", T.LongType()), T.StructField("matchday", T.IntegerType()),
    T.StructField("actual", T.DoubleType()), T.StructField("forecast", T.DoubleType()),
    T.StructField("model", T.StringType()), T.StructField("aic", T.DoubleType())])


def with_cut(rows: DataFrame) -> DataFrame:
    """Adds ``cut``, the matchday at half of the contest's season: 19 for a league of 20 clubs."""
    contest = ["competition", "season"]
    return rows.join(rows.groupBy(*contest).agg(F.floor(F.max("matchday") / 2).cast("int").alias("cut")), contest)


def weekly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per club and matchday; null where the match is yet to be played."""
    points = F.when(F.col("status") == "played", F.col("points"))
    return club_rows(current_matches(spark, data_dir)).groupBy(*SERIES, "matchday").agg(F.sum(points).cast("double").alias("y"))


def _css_fit(y: np.ndarray, model: str):
    """Conditional least squares of a small ARIMA: returns (aic, forecaster).

    Every order is judged on the same points, all but the first.
    """
    n = len(y)
    if model == "ARIMA(0,0,0)":
        mu = y.mean()
        resid, k = (y - mu)[min(1, n - 1):], 1
        fc = lambda h, last: np.full(h, mu)
    elif model == "ARIMA(1,0,0)":
        if n < 4:
            return None
        x, t = y[:-1], y[1:]
        a = np.column_stack([np.ones_like(x), x])
        (c, phi), *_ = np.linalg.lstsq(a, t, rcond=None)
        resid, k = t - a @ np.array([c, phi]), 2

        def fc(h, last, c=c, phi=phi):
            out, v = [], last
            for _ in range(h):
                v = c + phi * v
                out.append(v)
            return np.array(out)
    else:
        if n < 3:
            return None
        dy = np.diff(y)
        drift = dy.mean()
        resid, k = dy - drift, 1
        fc = lambda h, last, d=drift: last + d * np.arange(1, h + 1)
    m = len(resid)
    sigma2 = max(float(resid @ resid) / m, 1e-12)
    aic = m * math.log(sigma2) + 2 * (k + 1)
    return aic, fc


ARIMA_ORDERS = ["ARIMA(0,0,0)", "ARIMA(1,0,0)", "ARIMA(0,1,0)"]


def best_arima(y: np.ndarray, orders: list[str] = ARIMA_ORDERS):
    """The order with the lowest AIC for a series: (order, aic, forecaster of h steps from the last value)."""
    fits = [(o, f) for o in orders if (f := _css_fit(y, o)) is not None]
    order, (aic, forecaster) = min(fits, key=lambda x: (x[1][0], orders.index(x[0])))
    return order, aic, forecaster


def points_forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly points in the second half of the season per club series from the ARIMA order with the lowest AIC
    (conditional least squares over mean, AR(1) and random walk with drift) fitted on the first half.
    Matches yet to be played are forecast too; their ``actual`` is null."""
    w = with_cut(weekly_points(spark, data_dir))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("matchday")
        early = pdf["matchday"] <= pdf["cut"]
        train, test = pdf[early & pdf["y"].notna()], pdf[~early]
        if test.empty:
            return pd.DataFrame(columns=FORECAST_SCHEMA.fieldNames())
        y = train["y"].to_numpy(float) if len(train) else np.array([MEAN_POINTS])
        order, aic, fc = best_arima(y)
        pred = fc(len(test), y[-1])
        return pd.DataFrame({"competition": test["competition"], "season": test["season"], "club_id": test["club_id"],
                             "matchday": test["matchday"].astype("int32"), "actual": test["y"].astype(float),
                             "forecast": pred, "model": order, "aic": aic})
    return w.groupBy(*SERIES).applyInPandas(fit, FORECAST_SCHEMA)


ADDITIVE_SCHEMA = T.StructType([
    T.StructField("competition", T.StringType()), T.StructField("season", T.StringType()),
    T.StructField("club_id", T.LongType()), T.StructField("matchday", T.IntegerType()),
    T.StructField("actual_cumulative", T.DoubleType()), T.StructField("forecast_cumulative", T.DoubleType()),
    T.StructField("forecast_points", T.DoubleType())])


def points_forecast_additive(spark: SparkSession, data_dir: str, ridge: float = RIDGE,
                             changepoint: int = 10) -> DataFrame:
    """Cumulative points in the second half of the season per club series from a ridge fit of match points on a
    trend with a changepoint, home advantage, opponent strength and yearly Fourier terms.

    Opponents are judged by their results up to the cut. A series with fewer than three results by
    then is forecast at its mean."""
    rows = with_cut(club_rows(current_matches(spark, data_dir)))
    played = (F.col("status") == "played") & F.col("points").isNotNull()
    strength = rows.where(played & (F.col("matchday") <= F.col("cut"))).groupBy("competition", "season", "club_id").agg(F.avg("points").alias("s"))
    opp = strength.select("competition", "season", F.col("club_id").alias("opponent_id"), F.col("s").alias("opp"))
    r = rows.join(opp, ["competition", "season", "opponent_id"], "left").select(
        *SERIES, "matchday", "cut", F.col("is_home").cast("double").alias("home"), F.coalesce("opp", F.lit(MEAN_POINTS)).alias("opp"),
        F.when(played, F.col("points").cast("double")).alias("y"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("matchday")
        t, cut = pdf["matchday"].to_numpy(float), pdf["cut"].iloc[0]
        x = np.column_stack([np.ones_like(t), t, np.maximum(t - changepoint, 0), pdf["home"].to_numpy(float),
                             pdf["opp"].to_numpy(float), np.sin(2 * np.pi * t / SEASON_LEN),
                             np.cos(2 * np.pi * t / SEASON_LEN)])
        y = pdf["y"].to_numpy(float)
        tr = (t <= cut) & ~np.isnan(y)
        fut = t > cut
        if not fut.any():
            return pd.DataFrame(columns=ADDITIVE_SCHEMA.fieldNames())
        if tr.sum() < 3:
            pred = np.full(fut.sum(), y[tr].mean() if tr.any() else MEAN_POINTS)
        else:
            pen = ridge * np.eye(x.shape[1])
            pen[0, 0] = 0.0
            beta = np.linalg.solve(x[tr].T @ x[tr] + pen, x[tr].T @ y[tr])
            pred = np.clip(x[fut] @ beta, 0.0, 3.0)
        start = np.nansum(y[t <= cut])
        actual_cum = start + np.cumsum(np.nan_to_num(y[fut]))
        return pd.DataFrame({"competition": pdf["competition"].iloc[0], "season": pdf["season"].iloc[0],
                             "club_id": pdf["club_id"].iloc[0], "matchday": t[fut].astype("int32"),
                             "actual_cumulative": actual_cum, "forecast_cumulative": start + np.cumsum(pred),
                             "forecast_points": pred})
    return r.groupBy(*SERIES).applyInPandas(fit, ADDITIVE_SCHEMA)


# the snapshot's schedule difficulty rates opponents by their whole season, which is not known yet
PROPENSITY_FEATURES = ["ppg", "projected", "base_rate", "remaining"]


def propensity_rows(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Per club and matchday: snapshot features, the historical base rate and the final top-n label."""
    snap = season_snapshot_features(spark, data_dir)
    base = historical_base_rate(spark, data_dir).select("competition", "season", "matchday", "bucket", "base_rate")
    st = standings_table(spark, data_dir)
    last = st.groupBy("competition", "season").agg(F.max("matchday").alias("matchday"))
    final = st.join(last, ["competition", "season", "matchday"]).select(
        "competition", "season", "club_id", (F.col("position") <= top_n).cast("int").alias("top"))
    s = (snap.withColumn("bucket", F.floor(F.col("points") / 3).cast("int"))
         .join(base, ["competition", "season", "matchday", "bucket"], "left")
         .join(final, ["competition", "season", "club_id"], "left"))
    return s.select("competition", "season", "matchday", "club_id", "top",
                    (F.col("points") / F.col("played")).alias("ppg"), "projected",
                    F.coalesce("base_rate", F.lit(top_n / 20.0)).alias("base_rate"),
                    F.col("remaining").cast("double").alias("remaining"))


def _linear(beta, names) -> F.Column:
    return sum(F.lit(float(b)) * (F.lit(1.0) if n == "intercept" else F.col(n)) for b, n in zip(beta, names))


def title_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly probability of a top-four finish per club from snapshot features and base rates.

    A ridge-penalised logistic model is fitted on the earlier seasons and Platt-calibrated on the
    most recent labelled seasons; both fits are Newton steps over distributed sums. When the data cannot
    support a fit (too few seasons, or separable classes), the historical base rate is returned.
    """
    # the features feed two fits and the scoring pass: cut their lineage once
    work_dir(spark)
    r = propensity_rows(spark, data_dir).checkpoint()
    seasons = sorted(x[0] for x in r.select("season").distinct().collect())
    fit_s = seasons[: max(1, len(seasons) - 2)]
    cal_s = seasons[len(fit_s):] or fit_s
    names = ["intercept", *PROPENSITY_FEATURES]
    xs = {n: (F.lit(1.0) if n == "intercept" else F.col(n)) for n in names}
    try:
        _, beta, _ = logistic_fit(r.where(F.col("season").isin(fit_s)), xs, F.col("top"), l2=L2)
        score = _linear(beta, names)
        cal = r.where(F.col("season").isin(cal_s)).withColumn("_s", score)
        try:
            _, ab, _ = logistic_fit(cal, {"intercept": F.lit(1.0), "b": F.col("_s")}, F.col("top"), l2=L2)
            prob = F.lit(1.0) / (1 + F.exp(-(F.lit(float(ab[0])) + F.lit(float(ab[1])) * score)))
            method = "platt"
        except Separation:
            prob = F.lit(1.0) / (1 + F.exp(-score))
            method = "logistic"
    except Separation:
        prob, method = F.col("base_rate"), "base_rate"
    return r.select("competition", "season", "matchday", "club_id", prob.alias("probability"),
                    F.lit(method).alias("method"), "top")


def probability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club season: the weekly top-four probability path, its mean and its variance (drama)."""
    p = title_propensity(spark, data_dir)
    return p.groupBy("competition", "season", "club_id").agg(
        F.array_sort(F.collect_list(F.struct("matchday", "probability"))).alias("path"),
        F.avg("probability").alias("mean_probability"), F.var_pop("probability").alias("drama"),
        F.max("top").alias("finished_top"))
