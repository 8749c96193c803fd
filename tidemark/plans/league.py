"""League jobs: current fixtures, season summaries, running tables, streaks, snapshots and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import result_letter, safe_div, season_start_year, season_text
from tidemark.operators.standings import cumulative_on_grid, period_grid, run_length
from tidemark.plans.common import CURRENT_MATCHES_SQL, PLAYED_SIDES_SQL, club_rows, played_matches
from tidemark.plans.common import current_matches as _current_matches
from tidemark.session import feed_table_dir
from tidemark.sources.current import latest_per_key
from tidemark.sources.tables import load, table_path
from tidemark.sources.versioned import VersionedTable

CONTEST = ["competition", "season"]


# ---------------------------------------------------------------- current fixtures and summaries

def current_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fixture feed into the current matches table keyed by match_id and return it.

    The table keeps committed versions; a new version holds, per match_id, the latest updated_at
    over the previous version and the new arrivals, so re-running the same feed changes nothing.
    """
    table = VersionedTable(spark, feed_table_dir(spark, "current_matches", data_dir))
    feed = load(spark, data_dir, "matches")
    # a version per landed file set: loading the same files again commits nothing new
    version = table.fingerprint(table_path(data_dir, "matches"))
    loaded = [v for v in table.versions() if v.endswith("-" + version)]
    if loaded:
        return table.read(loaded[-1]).select(*feed.columns)
    merged = table.upsert(feed, lambda df: latest_per_key(df, ["match_id"], "updated_at"),
                          version=f"{len(table.versions()) + 1:08d}-{version}")
    return merged.select(*feed.columns)


def club_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per club, competition and season; written as a table partitioned by season."""
    rows = club_rows(_current_matches(spark, data_dir))
    played = (F.col("status") == "played") & F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    summary = rows.groupBy("club_id", *CONTEST).agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count(F.when(played, 1)).alias("played"),
        F.sum(F.when(played, F.col("points"))).cast("bigint").alias("points"),
        F.sum(F.when(played, F.col("goals_for"))).cast("bigint").alias("goals_for"),
        F.sum(F.when(played, F.col("goals_against"))).cast("bigint").alias("goals_against"),
        F.sum(F.when(played, F.col("xg_for"))).alias("xg_for"),
        F.sum(F.when(played, F.col("xg_against"))).alias("xg_against"),
        F.sum(F.when(played & F.col("is_home"), F.col("attendance"))).cast("bigint").alias("home_attendance"))
    cols = ["club_id", "competition", "season", "scheduled", "played", "points", "goals_for", "goals_against",
            "xg_for", "xg_against", "home_attendance"]
    out = feed_table_dir(spark, "club_season_summary", data_dir)
    summary.select(*cols).write.mode("overwrite").partitionBy("season").parquet(out)
    return spark.read.parquet(out).select(*cols)


def season_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do all kickoffs of a competition season fall inside 1 July .. 30 June of the season?"""
    m = load(spark, data_dir, "matches")
    agg = m.groupBy(*CONTEST).agg(F.min("kickoff").alias("first_kickoff"), F.max("kickoff").alias("last_kickoff"))
    y = season_start_year(F.col("season"))
    lo = F.make_timestamp_ntz(y, F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(y + 1, F.lit(6), F.lit(30), F.lit(23), F.lit(59), F.lit(59.999999))
    return agg.select(*CONTEST, "first_kickoff", "last_kickoff",
                      ((F.col("first_kickoff") >= lo) & (F.col("last_kickoff") <= hi)).alias("within"))


# ---------------------------------------------------------------- standings

def _club_matchday(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = club_rows(played_matches(spark, data_dir))
    return rows.groupBy(*CONTEST, "club_id", "matchday").agg(
        F.count(F.lit(1)).alias("played"), F.sum("points").alias("points"),
        F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"))


def standings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative table after every matchday for clubs that have played by then."""
    per_day = _club_matchday(spark, data_dir)
    grid = period_grid(per_day, CONTEST, "club_id", "matchday")
    cum = cumulative_on_grid(per_day, grid, CONTEST, "club_id", "matchday",
                             ["played", "points", "goals_for", "goals_against"])
    cum = cum.where(F.col("played") > 0).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    w = Window.partitionBy(*CONTEST, "matchday")
    ordered = w.orderBy(F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(), "club_id")
    return (cum.withColumn("position", F.row_number().over(ordered))
            .withColumn("gap", F.max("points").over(w) - F.col("points")))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running league table after every matchday: points, goal difference, position, gap to leader."""
    t = standings_table(spark, data_dir)
    return t.select(*CONTEST, "matchday", "club_id",
                    *[F.col(c).cast("int").alias(c) for c in
                      ["played", "points", "goals_for", "goals_against", "goal_diff", "position", "gap"]])


def form_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club match: the run of equal results, mean points of the previous five, rest days."""
    rows = club_rows(played_matches(spark, data_dir)).withColumn("result", result_letter("goals_for", "goals_against"))
    by = [*CONTEST, "club_id"]
    order = [F.col("kickoff"), F.col("match_id")]
    w = Window.partitionBy(*by).orderBy(*order)
    rows = run_length(rows, by, order, "result")
    secs = F.col("kickoff").cast("timestamp").cast("long")
    return rows.select(
        "match_id", "club_id", "result", F.col("streak").cast("int"),
        F.avg("points").over(w.rowsBetween(-5, -1)).alias("form5"),
        F.lag("points").over(w).cast("int").alias("prev_points"),
        F.floor((secs - F.lag(secs).over(w)) / 86400).cast("int").alias("rest_days"))


def _strength_and_schedule(spark: SparkSession, data_dir: str):
    cur = club_rows(_current_matches(spark, data_dir))
    is_played = (F.col("status") == "played") & F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    strength = (cur.where(is_played).groupBy(*CONTEST, "club_id")
                .agg(F.avg("points").alias("strength")))
    sched = (cur.join(strength.withColumnRenamed("club_id", "opponent_id")
                      .withColumnRenamed("strength", "opp_strength"), [*CONTEST, "opponent_id"], "left")
             .groupBy(*CONTEST, "club_id", "matchday")
             .agg(F.count(F.lit(1)).alias("n_sched"), F.sum("opp_strength").alias("opp_sum"),
                  F.count("opp_strength").alias("opp_n")))
    return cur, strength, sched


def season_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each matchday: points, projected final points at the current pace, schedule difficulty."""
    per_day = _club_matchday(spark, data_dir)
    _, _, sched = _strength_and_schedule(spark, data_dir)
    grid = period_grid(per_day, CONTEST, "club_id", "matchday")
    done = cumulative_on_grid(per_day, grid, CONTEST, "club_id", "matchday", ["played", "points"])
    ahead = cumulative_on_grid(sched, grid, CONTEST, "club_id", "matchday", ["n_sched", "opp_sum", "opp_n"],
                               lo=1, hi=None)
    t = done.join(ahead, [*CONTEST, "club_id", "matchday"]).where(F.col("played") > 0)
    return t.select(
        *CONTEST, "matchday", "club_id", F.col("points").cast("int"), F.col("played").cast("int"),
        F.col("n_sched").cast("int").alias("remaining"),
        (F.col("points") + F.col("points") / F.col("played") * F.col("n_sched")).alias("projected"),
        F.when(F.col("opp_n") > 0, F.col("opp_sum") / F.col("opp_n")).alias("difficulty"))


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stakes of each played match per club: gap to the leader before it, games left, importance."""
    per_day = _club_matchday(spark, data_dir)
    _, _, sched = _strength_and_schedule(spark, data_dir)
    rows = club_rows(played_matches(spark, data_dir, scored=False)).select("match_id", *CONTEST, "matchday", "club_id")
    grid = period_grid(rows, CONTEST, "club_id", "matchday")
    before = cumulative_on_grid(per_day, grid, CONTEST, "club_id", "matchday", ["points"], hi=-1)
    before = before.withColumn("gap", F.max("points").over(Window.partitionBy(*CONTEST, "matchday"))
                               - F.col("points"))
    left = cumulative_on_grid(sched, grid, CONTEST, "club_id", "matchday", ["n_sched"], lo=0, hi=None)
    t = rows.join(before, [*CONTEST, "club_id", "matchday"], "left").join(
        left, [*CONTEST, "club_id", "matchday"], "left")
    gap = F.coalesce(F.col("gap"), F.lit(0)).cast("int")
    rem = F.coalesce(F.col("n_sched"), F.lit(0)).cast("int")
    return t.select("match_id", "club_id", gap.alias("gap"), rem.alias("remaining"),
                    (gap.cast("bigint") * rem).alias("importance"), (gap <= 5).alias("in_race"))


# ---------------------------------------------------------------- forecasts and backtests

def _season_totals(spark: SparkSession, data_dir: str, cut: int) -> DataFrame:
    rows = club_rows(played_matches(spark, data_dir))
    return rows.groupBy(*CONTEST, "club_id").agg(
        F.sum(F.when(F.col("matchday") <= cut, F.col("points"))).alias("pts_cut"),
        F.count(F.when(F.col("matchday") <= cut, 1)).alias("n_cut"),
        F.count(F.when(F.col("matchday") > cut, 1)).alias("n_after"),
        F.sum("points").alias("actual"))


def run_rate_forecasts(spark: SparkSession, data_dir: str, cut: int = 19) -> DataFrame:
    t = _season_totals(spark, data_dir, cut).where((F.col("n_cut") > 0) & (F.col("n_after") > 0))
    t = t.withColumn("forecast", F.col("pts_cut") + F.col("pts_cut") / F.col("n_cut") * F.col("n_after"))
    allt = _season_totals(spark, data_dir, cut)
    prev = allt.select("competition", "club_id",
                       season_text(season_start_year(F.col("season")) + 1).alias("season"),
                       F.col("actual").alias("baseline"))
    return t.join(prev, ["competition", "season", "club_id"], "left")


def run_rate_backtest(spark: SparkSession, data_dir: str, cut: int = 19) -> DataFrame:
    """Forecast final points from the first half at the run rate; score it per competition season."""
    f = run_rate_forecasts(spark, data_dir, cut)
    w = Window.partitionBy(*CONTEST)
    f = (f.withColumn("f_rank", F.row_number().over(w.orderBy(F.col("forecast").desc(), "club_id")))
         .withColumn("a_rank", F.row_number().over(w.orderBy(F.col("actual").desc(), "club_id")))
         .withColumn("mean_actual", F.avg("actual").over(w)))
    agg = f.groupBy(*CONTEST).agg(
        F.count(F.lit(1)).alias("clubs"),
        F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("actual"), 2))).alias("rmse"),
        F.sum(F.pow(F.col("forecast") - F.col("actual"), 2)).alias("sse"),
        F.sum(F.pow(F.col("actual") - F.col("mean_actual"), 2)).alias("sst"),
        F.count(F.when((F.col("f_rank") <= 4) & (F.col("a_rank") <= 4), 1)).alias("top4_hits"),
        F.sqrt(F.avg(F.pow(F.col("baseline") - F.col("actual"), 2))).alias("baseline_rmse"))
    return agg.select(*CONTEST, "clubs", "rmse",
                      F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
                      F.col("top4_hits").cast("int"), "baseline_rmse",
                      F.when(F.col("baseline_rmse").isNotNull(), F.col("rmse") < F.col("baseline_rmse"))
                      .alias("wins"))


def forecast_evaluation_card(spark: SparkSession, data_dir: str, cut: int = 19) -> DataFrame:
    """Run-rate forecast metrics beside a previous-season baseline, one metric per row."""
    f = run_rate_forecasts(spark, data_dir, cut).where(F.col("baseline").isNotNull())
    agg = f.agg(
        F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("actual"), 2))).alias("m_rmse"),
        F.sqrt(F.avg(F.pow(F.col("baseline") - F.col("actual"), 2))).alias("b_rmse"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("m_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("b_mae"),
        F.sum(F.pow(F.col("forecast") - F.col("actual"), 2)).alias("m_sse"),
        F.sum(F.pow(F.col("baseline") - F.col("actual"), 2)).alias("b_sse"),
        (F.sum(F.pow(F.col("actual"), 2)) - F.pow(F.sum("actual"), 2) / F.count(F.lit(1))).alias("sst"),
        F.avg(F.col("forecast") - F.col("actual")).alias("m_bias"),
        F.avg(F.col("baseline") - F.col("actual")).alias("b_bias"))
    r2m = F.when(F.col("sst") != 0, 1 - F.col("m_sse") / F.col("sst"))
    r2b = F.when(F.col("sst") != 0, 1 - F.col("b_sse") / F.col("sst"))

    def metric(name, m, b, higher_better=False):
        better = (m > b) if higher_better else (F.abs(m) < F.abs(b))
        return F.struct(F.lit(name).alias("metric"), m.alias("model"), b.alias("baseline"), better.alias("better"))
    rows = F.array(metric("rmse", F.col("m_rmse"), F.col("b_rmse")), metric("mae", F.col("m_mae"), F.col("b_mae")),
                   metric("r2", r2m, r2b, True), metric("bias", F.col("m_bias"), F.col("b_bias")))
    return agg.select(F.inline(rows))


def historical_base_rate(spark: SparkSession, data_dir: str, top_n: int = 4) -> DataFrame:
    """Share of clubs with the same points bucket at the same matchday that finished top 4 before."""
    t = standings_table(spark, data_dir)
    last = t.groupBy(*CONTEST).agg(F.max("matchday").alias("matchday"))
    final = (t.join(last, [*CONTEST, "matchday"])
             .select(*CONTEST, "club_id", (F.col("position") <= top_n).alias("top")))
    rows = (t.select(*CONTEST, "matchday", "club_id", F.floor(F.col("points") / 3).cast("int").alias("bucket"))
            .join(final, [*CONTEST, "club_id"], "left"))
    cells = rows.groupBy(*CONTEST, "matchday", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("top"), 1)).alias("hits"))
    w = (Window.partitionBy("competition", "matchday", "bucket").orderBy("season")
         .rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint")
    return cells.select(*CONTEST, "matchday", "bucket", earlier.alias("earlier"),
                        safe_div(F.sum("hits").over(w), F.sum("n").over(w)).alias("base_rate"))


# ---------------------------------------------------------------- DuckDB statements of the results


CURRENT_MATCHES_TABLE_SQL = f"WITH {CURRENT_MATCHES_SQL} SELECT * FROM current_matches"

CLUB_SEASON_SUMMARY_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
r AS (SELECT match_id, competition, season, status, attendance, home_club_id AS club_id, true AS home,
             home_goals AS gf, away_goals AS ga, home_xg AS xf, away_xg AS xa FROM current_matches
      UNION ALL
      SELECT match_id, competition, season, status, attendance, away_club_id, false, away_goals, home_goals,
             away_xg, home_xg FROM current_matches),
p AS (SELECT *, status = 'played' AND gf IS NOT NULL AND ga IS NOT NULL AS ok FROM r)
SELECT club_id, competition, season, count(*) AS scheduled, count(*) FILTER (WHERE ok) AS played,
       sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) FILTER (WHERE ok)::BIGINT AS points,
       sum(gf) FILTER (WHERE ok)::BIGINT AS goals_for, sum(ga) FILTER (WHERE ok)::BIGINT AS goals_against,
       sum(xf) FILTER (WHERE ok) AS xg_for, sum(xa) FILTER (WHERE ok) AS xg_against,
       sum(attendance) FILTER (WHERE ok AND home)::BIGINT AS home_attendance
FROM p GROUP BY 1, 2, 3"""

SEASON_DATE_CHECK_SQL = """
SELECT competition, season, min(kickoff) AS first_kickoff, max(kickoff) AS last_kickoff,
       min(kickoff) >= make_timestamp(CAST(substr(season, 1, 4) AS INT), 7, 1, 0, 0, 0)
       AND max(kickoff) <= make_timestamp(CAST(substr(season, 1, 4) AS INT) + 1, 6, 30, 23, 59, 59.999999)
       AS within
FROM matches GROUP BY 1, 2"""

STANDINGS_SQL = f"""
{CURRENT_MATCHES_SQL},
days AS (SELECT DISTINCT competition, season, matchday FROM club_rows),
clubs AS (SELECT DISTINCT competition, season, club_id FROM club_rows),
cum AS (
  SELECT d.competition, d.season, d.matchday, c.club_id,
         count(r.match_id) AS played, coalesce(sum(r.points), 0) AS points,
         coalesce(sum(r.goals_for), 0) AS goals_for, coalesce(sum(r.goals_against), 0) AS goals_against
  FROM days d JOIN clubs c USING (competition, season)
  LEFT JOIN club_rows r ON r.competition = d.competition AND r.season = d.season AND r.club_id = c.club_id
                       AND r.matchday <= d.matchday
  GROUP BY 1, 2, 3, 4),
standings AS (
  SELECT *, goals_for - goals_against AS goal_diff,
         row_number() OVER (PARTITION BY competition, season, matchday
                            ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, club_id)
           AS position,
         max(points) OVER (PARTITION BY competition, season, matchday) - points AS gap
  FROM cum WHERE played > 0)"""

LEAGUE_STANDINGS_SQL = f"""
WITH {STANDINGS_SQL}
SELECT competition, season, matchday, club_id, played::INT AS played, points::INT AS points,
       goals_for::INT AS goals_for, goals_against::INT AS goals_against, goal_diff::INT AS goal_diff,
       position::INT AS position, gap::INT AS gap FROM standings"""

FORM_STREAKS_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
r AS (SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END
               AS result FROM club_rows),
o AS (SELECT *, row_number() OVER w AS i,
             row_number() OVER (PARTITION BY competition, season, club_id, result ORDER BY kickoff, match_id) AS j,
             avg(points) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form5,
             lag(points) OVER w AS prev_points, lag(kickoff) OVER w AS prev_kick
      FROM r WINDOW w AS (PARTITION BY competition, season, club_id ORDER BY kickoff, match_id))
SELECT match_id, club_id, result,
       row_number() OVER (PARTITION BY competition, season, club_id, result, i - j ORDER BY kickoff, match_id)::INT
         AS streak,
       form5, prev_points::INT AS prev_points,
       floor(epoch(kickoff - prev_kick) / 86400)::INT AS rest_days
FROM o"""

HISTORICAL_BASE_RATE_SQL = f"""
WITH {STANDINGS_SQL},
last AS (SELECT competition, season, max(matchday) AS matchday FROM standings GROUP BY 1, 2),
final AS (SELECT s.competition, s.season, s.club_id, s.position <= 4 AS top
          FROM standings s JOIN last USING (competition, season, matchday)),
cells AS (SELECT s.competition, s.season, s.matchday, floor(s.points / 3)::INT AS bucket, count(*) AS n,
                 count(*) FILTER (WHERE f.top) AS hits
          FROM standings s LEFT JOIN final f USING (competition, season, club_id) GROUP BY 1, 2, 3, 4)
SELECT a.competition, a.season, a.matchday, a.bucket, coalesce(sum(b.n), 0)::BIGINT AS earlier,
       CASE WHEN sum(b.n) > 0 THEN sum(b.hits) / sum(b.n) END AS base_rate
FROM cells a LEFT JOIN cells b ON a.competition = b.competition AND a.matchday = b.matchday
                              AND a.bucket = b.bucket AND b.season < a.season
GROUP BY 1, 2, 3, 4"""

RUN_RATE_ROWS_SQL = f"""
{CURRENT_MATCHES_SQL},
tot AS (SELECT competition, season, club_id,
               sum(points) FILTER (WHERE matchday <= 19) AS pts_cut, count(*) FILTER (WHERE matchday <= 19) AS n_cut,
               count(*) FILTER (WHERE matchday > 19) AS n_after, sum(points) AS actual
        FROM club_rows GROUP BY 1, 2, 3),
prev AS (SELECT competition, club_id,
                CAST(CAST(substr(season, 1, 4) AS INT) + 1 AS VARCHAR) || '-' ||
                lpad(CAST((CAST(substr(season, 1, 4) AS INT) + 2) % 100 AS VARCHAR), 2, '0') AS season,
                actual AS baseline FROM tot),
fc AS (SELECT t.*, t.pts_cut + t.pts_cut / t.n_cut * t.n_after AS forecast, p.baseline
       FROM tot t LEFT JOIN prev p USING (competition, season, club_id) WHERE n_cut > 0 AND n_after > 0)"""

RUN_RATE_BACKTEST_SQL = f"""
WITH {RUN_RATE_ROWS_SQL},
rk AS (SELECT *, row_number() OVER (PARTITION BY competition, season ORDER BY forecast DESC, club_id) AS fr,
              row_number() OVER (PARTITION BY competition, season ORDER BY actual DESC, club_id) AS ar,
              avg(actual) OVER (PARTITION BY competition, season) AS ma FROM fc),
a AS (SELECT competition, season, count(*) AS clubs, sqrt(avg((forecast - actual) ^ 2)) AS rmse,
             sum((forecast - actual) ^ 2) AS sse, sum((actual - ma) ^ 2) AS sst,
             count(*) FILTER (WHERE fr <= 4 AND ar <= 4) AS top4_hits,
             sqrt(avg((baseline - actual) ^ 2)) AS baseline_rmse FROM rk GROUP BY 1, 2)
SELECT competition, season, clubs, rmse, CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2,
       top4_hits::INT AS top4_hits, baseline_rmse,
       CASE WHEN baseline_rmse IS NOT NULL THEN rmse < baseline_rmse END AS wins FROM a"""

FORECAST_EVALUATION_CARD_SQL = f"""
WITH {RUN_RATE_ROWS_SQL},
f AS (SELECT * FROM fc WHERE baseline IS NOT NULL),
a AS (SELECT sqrt(avg((forecast - actual) ^ 2)) AS mr, sqrt(avg((baseline - actual) ^ 2)) AS br,
             avg(abs(forecast - actual)) AS mm, avg(abs(baseline - actual)) AS bm,
             1 - sum((forecast - actual) ^ 2) / nullif(sum((actual - (SELECT avg(actual) FROM f)) ^ 2), 0) AS m2,
             1 - sum((baseline - actual) ^ 2) / nullif(sum((actual - (SELECT avg(actual) FROM f)) ^ 2), 0) AS b2,
             avg(forecast - actual) AS mb, avg(baseline - actual) AS bb FROM f)
SELECT 'rmse' AS metric, mr AS model, br AS baseline, abs(mr) < abs(br) AS better FROM a
UNION ALL SELECT 'mae', mm, bm, abs(mm) < abs(bm) FROM a
UNION ALL SELECT 'r2', m2, b2, m2 > b2 FROM a
UNION ALL SELECT 'bias', mb, bb, abs(mb) < abs(bb) FROM a"""

_SCHEDULE_SQL = f"""
{STANDINGS_SQL},
all_rows AS (SELECT competition, season, matchday, home_club_id AS club_id, away_club_id AS opp FROM current_matches
             UNION ALL SELECT competition, season, matchday, away_club_id, home_club_id FROM current_matches),
strength AS (SELECT competition, season, club_id, avg(points) AS s FROM club_rows GROUP BY 1, 2, 3)"""

SEASON_SNAPSHOT_FEATURES_SQL = f"""
WITH {_SCHEDULE_SQL}
SELECT s.competition, s.season, s.matchday, s.club_id, s.points::INT AS points, s.played::INT AS played,
       count(a.opp)::INT AS remaining, s.points + s.points / s.played * count(a.opp) AS projected,
       avg(st.s) AS difficulty
FROM standings s
LEFT JOIN all_rows a ON a.competition = s.competition AND a.season = s.season AND a.club_id = s.club_id
                    AND a.matchday > s.matchday
LEFT JOIN strength st ON st.competition = a.competition AND st.season = a.season AND st.club_id = a.opp
GROUP BY s.competition, s.season, s.matchday, s.club_id, s.points, s.played"""

ENGAGEMENT_FEATURES_SQL = f"""
WITH {_SCHEDULE_SQL}, {PLAYED_SIDES_SQL},
before AS (
  SELECT r.match_id, r.club_id, r.competition, r.season, r.matchday,
         (SELECT coalesce(sum(x.points), 0) FROM club_rows x WHERE x.competition = r.competition
            AND x.season = r.season AND x.club_id = r.club_id AND x.matchday <= r.matchday - 1) AS pts
  FROM played_sides r),
lead AS (
  SELECT b.*, (SELECT coalesce(max(t), 0) FROM (
                 SELECT sum(x.points) AS t FROM club_rows x WHERE x.competition = b.competition
                   AND x.season = b.season AND x.matchday <= b.matchday - 1 GROUP BY x.club_id)) AS leader,
         (SELECT count(*) FROM all_rows a WHERE a.competition = b.competition AND a.season = b.season
            AND a.club_id = b.club_id AND a.matchday >= b.matchday) AS remaining
  FROM before b)
SELECT match_id, club_id, (leader - pts)::INT AS gap, remaining::INT AS remaining,
       ((leader - pts) * remaining)::BIGINT AS importance, leader - pts <= 5 AS in_race FROM lead"""
