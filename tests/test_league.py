import pytest
from oracle import assert_matches

from tidemark.plans import league

ORACLES = [
    (league.current_matches, league.CURRENT_MATCHES_TABLE_SQL),
    (league.club_season_summary, league.CLUB_SEASON_SUMMARY_SQL),
    (league.season_date_check, league.SEASON_DATE_CHECK_SQL),
    (league.league_standings, league.LEAGUE_STANDINGS_SQL),
    (league.form_streaks, league.FORM_STREAKS_SQL),
    (league.historical_base_rate, league.HISTORICAL_BASE_RATE_SQL),
    (league.run_rate_backtest, league.RUN_RATE_BACKTEST_SQL),
    (league.forecast_evaluation_card, league.FORECAST_EVALUATION_CARD_SQL),
    (league.season_snapshot_features, league.SEASON_SNAPSHOT_FEATURES_SQL),
    (league.engagement_features, league.ENGAGEMENT_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def test_current_matches_rerun_is_stable(spark, sf0001):
    first = sorted(league.current_matches(spark, sf0001).collect())
    again = sorted(league.current_matches(spark, sf0001).collect())
    assert first == again
