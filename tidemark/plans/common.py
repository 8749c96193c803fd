"""Current views of the sports tables shared by the jobs.

Every job starts from these: versioned feeds reduced to their current rows, exact repeats removed
and matches reshaped into one row per club and match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null, result_points, trimmed_type
from tidemark.sources.current import latest_per_key
from tidemark.sources.tables import load

CORE_RATES = ["usg_pct", "ast_pct", "reb_pct", "oreb_pct", "dreb_pct", "ts_pct", "e_tov_pct", "pace"]
DOUBLE_COLS = ["min", *CORE_RATES, "stl_pct", "blk_pct", "win_shares"]

# Era boundaries of the panel by season text (inclusive).
ERAS = [("early", "2014-15", "2016-17"), ("middle", "2017-18", "2019-20"), ("modern", "2020-21", "2023-24")]
LAST_SEASON = "2023-24"
FIRST_SEASON = "2014-15"


def era_of(season_col) -> F.Column:
    expr = None
    for name, lo, hi in ERAS:
        cond = (season_col >= F.lit(lo)) & (season_col <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def current_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match_id: the latest feed version (exact repeats collapse)."""
    return latest_per_key(load(spark, data_dir, "matches"), ["match_id"], "updated_at")


def played_matches(spark: SparkSession, data_dir: str, scored: bool = True) -> DataFrame:
    """Current matches with status played; with ``scored`` only those whose goals are recorded."""
    m = current_matches(spark, data_dir).where(F.col("status") == "played")
    return m.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()) if scored else m


def club_rows(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side, with for/against measures and 3/1/0 points.

    A narrow ``inline`` of a two-element array: no shuffle.
    """
    def side(club, opp, gf, ga, xf, xa, home):
        return F.struct(F.col(club).alias("club_id"), F.col(opp).alias("opponent_id"),
                        F.lit(home).alias("is_home"), F.col(gf).alias("goals_for"),
                        F.col(ga).alias("goals_against"), F.col(xf).alias("xg_for"),
                        F.col(xa).alias("xg_against"))
    sides = F.array(side("home_club_id", "away_club_id", "home_goals", "away_goals", "home_xg", "away_xg", True),
                    side("away_club_id", "home_club_id", "away_goals", "home_goals", "away_xg", "home_xg", False))
    keep = ["match_id", "competition", "season", "matchday", "kickoff", "status", "attendance"]
    return (matches.select(*keep, F.inline(sides))
            .withColumn("points", F.when(F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull(),
                                         result_points("goals_for", "goals_against"))))


def player_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """player_seasons with NaN as NULL, the name trimmed and exact repeats removed."""
    ps = load(spark, data_dir, "player_seasons")
    cols = []
    for f in ps.schema.fields:
        if f.name in DOUBLE_COLS:
            cols.append(nan_to_null(f.name).alias(f.name))
        elif f.name == "player_name":
            cols.append(F.trim(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return ps.select(*cols).dropDuplicates()


def player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listed position per player: trimmed, upper-cased, the alphabetically first non-null value."""
    pos = load(spark, data_dir, "player_positions")
    return (pos.select(F.col("person_id").alias("player_id"), F.upper(F.trim("position")).alias("position"))
            .where(F.col("position").isNotNull())
            .groupBy("player_id").agg(F.min("position").alias("position")))


def with_position(players: DataFrame, positions: DataFrame) -> DataFrame:
    """Left-join the position dimension; players without one get ``Unknown``.

    The dimension has one row per player, so it grows with the data; Catalyst broadcasts it only
    while it is under the broadcast threshold and otherwise shuffles both sides on player_id.
    """
    return (players.join(positions, "player_id", "left")
            .withColumn("position", F.coalesce(F.col("position"), F.lit("Unknown"))))


def current_events(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event_id: the latest arrival; ``etype`` holds the trimmed, lower-cased type.

    ``columns`` limits the reduction to what the caller reads: rows equal in (event_id,
    ingested_at) are copies, so the pruned reduction keeps the same rows while the scan reads
    and the shuffle carries only those columns.
    """
    ev = load(spark, data_dir, "match_events")
    if columns:
        keep = ["event_id", "ingested_at"] + [c for c in columns if c not in ("event_id", "ingested_at")]
        ev = ev.select(*keep)
    ev = latest_per_key(ev, ["event_id"], "ingested_at")
    return ev.withColumn("etype", trimmed_type("event_type"))


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post_id: the latest version."""
    return latest_per_key(load(spark, data_dir, "fan_posts"), ["post_id"], "ingested_at")


# Both sides of every played match, also of those without recorded goals.
PLAYED_SIDES_SQL = """
played_sides AS (
  SELECT match_id, competition, season, matchday, kickoff, home_club_id AS club_id, home_xg AS xg_for
  FROM current_matches WHERE status = 'played'
  UNION ALL
  SELECT match_id, competition, season, matchday, kickoff, away_club_id, away_xg
  FROM current_matches WHERE status = 'played')"""

# DuckDB statements of the same current views, used to check the jobs against SQL.
CURRENT_MATCHES_SQL = """
current_matches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC,
      competition DESC NULLS LAST, season DESC NULLS LAST, matchday DESC NULLS LAST, kickoff DESC NULLS LAST, home_club_id DESC NULLS LAST, away_club_id DESC NULLS LAST, status DESC NULLS LAST, home_goals DESC NULLS LAST, away_goals DESC NULLS LAST, home_xg DESC NULLS LAST, away_xg DESC NULLS LAST, attendance DESC NULLS LAST, odds_home DESC NULLS LAST, odds_draw DESC NULLS LAST, odds_away DESC NULLS LAST, temperature_c DESC NULLS LAST, rain_mm DESC NULLS LAST, wind_kmh DESC NULLS LAST) AS rn
    FROM matches)
  WHERE rn = 1),
played AS (
  SELECT * FROM current_matches
  WHERE status = 'played' AND home_goals IS NOT NULL AND away_goals IS NOT NULL),
club_rows AS (
  SELECT match_id, competition, season, matchday, kickoff, home_club_id AS club_id, away_club_id AS opponent_id,
         true AS is_home, home_goals AS goals_for, away_goals AS goals_against, home_xg AS xg_for,
         away_xg AS xg_against, attendance,
         CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END AS points
  FROM played
  UNION ALL
  SELECT match_id, competition, season, matchday, kickoff, away_club_id, home_club_id, false, away_goals,
         home_goals, away_xg, home_xg, attendance,
         CASE WHEN away_goals > home_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END
  FROM played)"""

PLAYER_PANEL_SQL = """
panel AS (
  SELECT DISTINCT player_id, trim(player_name) AS player_name, season, club_id, age, gp,
    CASE WHEN isnan(min) THEN NULL ELSE min END AS min,
    CASE WHEN isnan(usg_pct) THEN NULL ELSE usg_pct END AS usg_pct,
    CASE WHEN isnan(ast_pct) THEN NULL ELSE ast_pct END AS ast_pct,
    CASE WHEN isnan(reb_pct) THEN NULL ELSE reb_pct END AS reb_pct,
    CASE WHEN isnan(oreb_pct) THEN NULL ELSE oreb_pct END AS oreb_pct,
    CASE WHEN isnan(dreb_pct) THEN NULL ELSE dreb_pct END AS dreb_pct,
    CASE WHEN isnan(ts_pct) THEN NULL ELSE ts_pct END AS ts_pct,
    CASE WHEN isnan(e_tov_pct) THEN NULL ELSE e_tov_pct END AS e_tov_pct,
    CASE WHEN isnan(pace) THEN NULL ELSE pace END AS pace,
    CASE WHEN isnan(stl_pct) THEN NULL ELSE stl_pct END AS stl_pct,
    CASE WHEN isnan(blk_pct) THEN NULL ELSE blk_pct END AS blk_pct,
    CASE WHEN isnan(win_shares) THEN NULL ELSE win_shares END AS win_shares,
    salary, award_rank, nominated
  FROM player_seasons),
positions AS (
  SELECT person_id AS player_id, min(upper(trim(position))) AS position
  FROM player_positions WHERE position IS NOT NULL AND trim(position) <> '' OR position IS NOT NULL
  GROUP BY 1)"""
