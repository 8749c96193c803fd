import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.plans import outlook
from tidemark.session import feed_table_dir


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


def test_every_fixture_gets_chances(spark, sf01):
    rows = outlook.fixture_outlook(spark, sf01).toPandas()
    assert rows.fixture_id.is_unique and len(rows) == spark.read.parquet(f"{sf01}/season_fixtures.parquet").select("fixture_id").distinct().count()
    chances = rows[["p_home", "p_draw", "p_away"]]
    assert ((chances >= 0) & (chances <= 1)).all().all() and chances.sum(axis=1).tolist() == pytest.approx([1] * len(rows))
    table = spark.read.parquet(feed_table_dir(spark, "projected_table", sf01)).toPandas()
    open_matches = rows[rows.status != "played"]
    assert table.expected.sum() == pytest.approx((open_matches.home_points + open_matches.away_points).sum())


def test_chances_beat_the_usual_shares(spark, sf01):
    rows = outlook.fixture_outlook(spark, sf01).toPandas().merge(outlook.games(spark, sf01).filter("fixture_id is not null").toPandas(), on="fixture_id", suffixes=("", "_"))
    played = rows[(rows.status == "played") & rows.home_goals.notna()]
    past = outlook.games(spark, sf01).filter("fixture_id is null and status = 'played'").toPandas().dropna(subset=["home_goals", "away_goals"])
    outcomes = lambda df: pd.concat([df.home_goals > df.away_goals, df.home_goals == df.away_goals, df.home_goals < df.away_goals], axis=1).to_numpy(float)
    error = lambda forecast: ((outcomes(played) - forecast) ** 2).sum(axis=1).mean()
    assert error(played[["p_home", "p_draw", "p_away"]].to_numpy()) < error(outcomes(past).mean(axis=0))


def test_attendance_is_close_and_fits_the_stadium(spark, sf01):
    clubs = spark.read.parquet(f"{sf01}/clubs.parquet").toPandas().set_index("club_id").stadium_capacity
    rows = outlook.attendance_forecast(spark, sf01).toPandas()
    capacity = rows.home_club_id.map(clubs)
    assert rows.predicted.notna().all() and ((rows.predicted >= 0) & (rows.predicted <= capacity)).all()
    past = outlook.games(spark, sf01).filter("fixture_id is null and status = 'played'").toPandas()
    usual = (past.attendance / past.home_club_id.map(clubs)).mean()
    known = rows.actual.notna()
    error = lambda forecast: (forecast - rows.actual)[known].abs().mean()
    assert known.sum() > 30 and error(rows.predicted) <= 1.05 * error(usual * capacity)
    drivers = spark.read.parquet(feed_table_dir(spark, "attendance_drivers", sf01)).collect()
    assert {r.feature for r in drivers} == set(outlook.CROWD_FEATURES)


def test_own_and_later_results_change_nothing(spark, sf01):
    games, clubs = outlook.games(spark, sf01), spark.read.parquet(f"{sf01}/clubs.parquet")
    moments = sorted(r.kickoff for r in games.filter("fixture_id is not null and status = 'played'").collect())
    moment = moments[len(moments) // 2]
    later = F.col("kickoff") >= F.lit(moment)
    changed = games.withColumns({c: F.when(later, F.lit(7)).otherwise(F.col(c)).cast(games.schema[c].dataType) for c in ("home_goals", "attendance")})
    known = [outlook.with_history(g, clubs).filter(F.col("kickoff") <= F.lit(moment)).select(
        "match_id", "home_form", "away_form", "usual_fill", "last_fill").orderBy("match_id").collect() for g in (games, changed)]
    assert known[0] and known[0] == known[1]
