import pytest
from oracle import assert_matches

from tidemark.plans import players

ORACLES = [
    (players.ingest_player_panel, players.INGEST_PLAYER_PANEL_SQL, ()),
    (players.latest_qualifying_season, players.LATEST_QUALIFYING_SEASON_SQL, ()),
    (players.era_pooled_panel, players.ERA_POOLED_PANEL_SQL, ()),
    (players.standardized_features, players.STANDARDIZED_FEATURES_SQL, ()),
    (players.impute_median_features, players.IMPUTE_MEDIAN_FEATURES_SQL, ()),
    (players.player_lookup, players.PLAYER_LOOKUP_SQL, ()),
    (players.position_profiles, players.POSITION_PROFILES_SQL, ()),
    (players.position_dominant_trait, players.POSITION_DOMINANT_TRAIT_SQL, ()),
    (players.position_rule_labels, players.POSITION_RULE_LABELS_SQL, ()),
    (players.position_centroid_distance, players.POSITION_CENTROID_DISTANCE_SQL, ()),
    (players.position_season_entropy, players.POSITION_SEASON_ENTROPY_SQL, ()),
    (players.position_anova, players.POSITION_ANOVA_SQL, ("p_value",)),
]


@pytest.mark.parametrize("job,sql,ignore", ORACLES, ids=[j.__name__ for j, _, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which, job, sql, ignore):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql, ignore=ignore)


def test_anova_p_value(spark):
    # three groups with known F = 7.0 on (2, 6) degrees of freedom; upper tail 0.0270
    rows = [("s", g, float(v)) for g, vs in (("a", [1, 2, 3]), ("b", [3, 4, 5]), ("c", [5, 6, 7])) for v in vs]
    df = spark.createDataFrame(rows, "season string, position string, usg_pct double")
    r = players.anova_oneway(df, ["season"], "position", "usg_pct").collect()[0]
    assert r.f_stat == pytest.approx(12.0)
    assert r.p_value == pytest.approx(0.0080, abs=1e-4)
