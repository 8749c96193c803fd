import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans import backtest
from tidemark.plans.league import run_rate_backtest


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def series(spark, sf01):
    return backtest.club_series(spark, sf01).cache()


def test_every_model_forecasts_every_club(spark, sf01):
    rows = backtest.season_forecast_comparison(spark, sf01).toPandas()
    clubs = rows.groupby(["competition", "season", "club_id"]).model.agg(set)
    assert len(clubs) > 50 and all(m == {"run_rate", "arima", "additive"} for m in clubs)
    want = {(r.competition, r.season): r.rmse for r in run_rate_backtest(spark, sf01).collect()}
    per_model = rows.groupby(["competition", "season", "model"]).rmse.first().unstack()
    assert {k: pytest.approx(v) for k, v in want.items()} == per_model.run_rate.to_dict()
    assert (per_model[["arima", "additive"]].mean() <= 1.25 * per_model.run_rate.mean()).all()
    assert (rows.beats_run_rate == (rows.rmse < rows.set_index(["competition", "season"]).index.map(want))).all()


def test_later_results_change_no_forecast(series):
    changed = series.withColumn("results", F.transform("results", lambda r: F.struct(
        r["matchday"].alias("matchday"), r["match_id"].alias("match_id"), F.when(r["matchday"] <= 10, r["points"]).otherwise(3).alias("points"))))
    changed = changed.withColumn("gaps", F.transform("gaps", lambda g: F.struct(
        g["matchday"].alias("matchday"), F.when(g["matchday"] <= 10, g["gap"]).otherwise(0).alias("gap"))))
    before, after = ({(*r[:4], r.model): r.forecast for r in backtest.forecast_finals(s, [10]).collect()} for s in (series, changed))
    assert before and before == after


def test_errors_shrink_as_the_season_goes_on(spark, sf01):
    errors = backtest.rolling_forecast_backtest(spark, sf01).toPandas().pivot(index="cut", columns="model", values="mean_rmse").sort_index()
    assert list(errors.index) == [5, 10, 15, 20, 25, 30]
    assert (errors.loc[30] < errors.loc[10]).all()


def test_models_find_planted_patterns():
    y = np.tile([3.0, 0.0], 12)
    assert backtest.arima_points(y, 1) > 2 and backtest.arima_points(y[:-1], 1) < 1
    assert backtest.arima_points(np.array([1.0]), 4) == 4
    days = np.arange(1.0, 39)
    rising = np.clip(days / 13, 0, 3)
    later = np.arange(39.0, 49)
    steady = backtest.additive_points(np.full(38, 1.5), days, np.zeros(38), later, False)
    assert steady == pytest.approx(15) and backtest.additive_points(rising, days, np.zeros(38), later, False) > steady
