import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans import forecast
from tidemark.plans.common import club_rows, current_matches


def test_css_fit_prefers_ar1_on_planted_series():
    rng = np.random.default_rng(2)
    y = [1.0]
    for _ in range(60):
        y.append(0.5 + 0.8 * y[-1] + rng.normal(scale=0.1))
    y = np.array(y)
    aics = {o: forecast._css_fit(y, o)[0] for o in forecast.ARIMA_ORDERS}
    assert min(aics, key=aics.get) == "ARIMA(1,0,0)"


def test_forecasts_and_probabilities(spark, sf001):
    a = forecast.points_forecast_arima(spark, sf001).collect()
    assert all(r.model in forecast.ARIMA_ORDERS for r in a)
    p = forecast.title_propensity(spark, sf001).collect()
    assert all(r.probability is None or 0 <= r.probability <= 1 for r in p)


def test_forecasts_cover_every_match_and_ignore_later_results(spark, sf001, tmp_path):
    matches = spark.read.parquet(f"{sf001}/matches.parquet")
    matches, late = forecast.with_cut(matches), F.col("matchday") > F.col("cut")
    # made up for the test: all later home sides score nine goals
    kind = matches.schema["home_goals"].dataType
    matches.withColumn("home_goals", F.when(late, F.lit(9).cast(kind)).otherwise(F.col("home_goals"))).drop("cut").write.parquet(
        f"{tmp_path}/matches.parquet")
    due = forecast.with_cut(club_rows(current_matches(spark, sf001))).where(late).select(*forecast.SERIES, "matchday").distinct().count()
    for job, value in ((forecast.points_forecast_arima, "forecast"), (forecast.points_forecast_additive, "forecast_points")):
        before, after = ({(r.competition, r.season, r.club_id, r.matchday): r[value] for r in job(spark, d).collect()}
                         for d in (sf001, str(tmp_path)))
        assert len(before) == due > 0
        assert before == pytest.approx(after)
