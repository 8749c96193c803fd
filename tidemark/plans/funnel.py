"""Fan funnel jobs: audience reach -> season-ticket holders -> home attendance, per club and season."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import safe_div
from tidemark.functions.stats import chi2_pvalue, pearson_p
from tidemark.operators.funnel import funnel_flows as _flows
from tidemark.operators.funnel import funnel_metrics
from tidemark.plans.common import CURRENT_MATCHES_SQL, current_matches
from tidemark.session import run_dir
from tidemark.sources.tables import load, write_table

PERIODS = 19

FAN_FUNNEL_SCHEMA = T.StructType([
    T.StructField("club_id", T.LongType()), T.StructField("season", T.StringType()),
    T.StructField("reach", T.LongType()), T.StructField("committed", T.LongType()),
    T.StructField("volume", T.LongType()), T.StructField("avg_volume", T.LongType()),
    T.StructField("committed_volume", T.LongType()), T.StructField("casual_volume", T.LongType()),
    T.StructField("conversion_pct", T.DoubleType()), T.StructField("committed_pct", T.DoubleType()),
    T.StructField("volume_share_pct", T.DoubleType()),
])


def audience_current(audience: DataFrame) -> DataFrame:
    """One audience row per (club_id, season) in a single partial aggregate.

    followers_social from the latest snapshot; followers_video and season_tickets from the latest
    snapshot that captured them (a later null does not erase an earlier value); ties in
    captured_at take the largest value.
    """
    def latest(col):
        return F.max(F.when(F.col(col).isNotNull(), F.struct(F.col("captured_at"), F.col(col)))).getField(col)
    return (audience.groupBy("club_id", "season")
            .agg(F.max(F.struct("captured_at", "followers_social")).getField("followers_social")
                 .alias("followers_social"),
                 latest("followers_video").alias("followers_video"),
                 latest("season_tickets").alias("season_tickets"),
                 F.countDistinct("captured_at").alias("snapshots"))
            .withColumn("reach", F.col("followers_social") + F.coalesce(F.col("followers_video"), F.lit(0)))
            .select("club_id", "season", "followers_social", "followers_video", "season_tickets",
                    F.col("reach").cast("bigint").alias("reach"), "snapshots"))


def current_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience snapshots reduced to one current row per club and season."""
    return audience_current(load(spark, data_dir, "club_audience"))


def home_attendance(matches: DataFrame) -> DataFrame:
    played = matches.where(F.col("status") == "played")
    return (played.groupBy(F.col("home_club_id").alias("club_id"), "season")
            .agg(F.sum("attendance").alias("volume"), F.count(F.lit(1)).alias("home_games")))


def fan_funnel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per club and season (no write): the input of every funnel report."""
    aud = current_audience(spark, data_dir).select("club_id", "season", "reach",
                                                   F.col("season_tickets").alias("committed"))
    vol = home_attendance(current_matches(spark, data_dir)).select("club_id", "season", "volume")
    base = (aud.join(vol, ["club_id", "season"], "left")
            .withColumn("volume", F.coalesce(F.col("volume"), F.lit(0)).cast("bigint")))
    return funnel_metrics(base, periods=PERIODS).select(*FAN_FUNNEL_SCHEMA.fieldNames())


def fan_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan funnel per club and season, written as CSV with a header, one folder per season."""
    out = os.path.join(run_dir(spark, "fan_funnel"), "fan_funnel_csv")
    return write_table(fan_funnel_rows(spark, data_dir), out, FAN_FUNNEL_SCHEMA.fieldNames(), ["season"], fmt="csv")


def funnel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, node totals as the four links of a flow diagram."""
    return _flows(fan_funnel_rows(spark, data_dir), ["season"])


def funnel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: chi-square of committed vs not, Pearson tests, fitted line and mean percentages."""
    return funnel_tests(fan_funnel_rows(spark, data_dir), ["season"])


def funnel_tests(f: DataFrame, by: list[str], chi_total: str = "reach") -> DataFrame:
    """Per group of funnel rows: independence chi-square of [committed, chi_total - committed]
    (floored at 0; Yates only with one degree of freedom; ``chi_total`` is reach by default,
    avg_volume tests commitment against the average crowd instead), Pearson r and p of reach against conversion and of committed
    share against average volume, the fitted line of conversion on reach and the unweighted means
    of the rounded percentages. Rows missing any used value are skipped; undefined statistics
    (n < 3, zero variance) are NULL."""
    used = ["reach", "committed", "avg_volume", "conversion_pct", "committed_pct", "volume_share_pct"]
    for c in used:
        f = f.where(F.col(c).isNotNull())
    f = f.withColumn("not_committed", F.greatest(F.col(chi_total) - F.col("committed"), F.lit(0)))
    w = Window.partitionBy(*by)
    g = (f.withColumn("row_tot", (F.col("committed") + F.col("not_committed")).cast("double"))
         .withColumn("c1", F.sum("committed").over(w).cast("double"))
         .withColumn("c2", F.sum("not_committed").over(w).cast("double"))
         .withColumn("k", F.count(F.lit(1)).over(w)))
    g = g.withColumn("grand", F.col("c1") + F.col("c2"))
    yates = F.col("k") == 2

    def cell(obs, col_tot):
        e = F.try_divide(F.col("row_tot") * F.col(col_tot), F.col("grand"))
        diff = F.col(obs).cast("double") - e
        adj = F.when(yates, F.greatest(F.abs(diff) - F.lit(0.5), F.lit(0.0))).otherwise(F.abs(diff))
        return F.when(e > 0, adj * adj / e)
    g = (g.withColumn("cell", cell("committed", "c1") + cell("not_committed", "c2"))
         .withColumn("bad", F.when((F.col("row_tot") <= 0), 1).otherwise(0)))
    agg = g.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("cell").alias("chi2_raw"), F.max("bad").alias("bad"),
        F.min("c1").alias("c1"), F.min("c2").alias("c2"),
        F.corr("reach", "conversion_pct").alias("r1"),
        F.corr("committed_pct", "avg_volume").alias("r2"),
        F.regr_slope("conversion_pct", "reach").alias("slope"),
        F.regr_intercept("conversion_pct", "reach").alias("intercept"),
        F.avg("conversion_pct").alias("mean_conversion_pct"),
        F.avg("committed_pct").alias("mean_committed_pct"),
        F.avg("volume_share_pct").alias("mean_volume_share_pct"))
    chi_ok = (F.col("n") >= 2) & (F.col("bad") == 0) & (F.col("c1") > 0) & (F.col("c2") > 0)
    r_ok1 = (F.col("n") >= 3) & F.col("r1").isNotNull() & ~F.isnan("r1")
    r_ok2 = (F.col("n") >= 3) & F.col("r2").isNotNull() & ~F.isnan("r2")
    out = (agg
           .withColumn("chi2", F.when(chi_ok, F.col("chi2_raw")))
           .withColumn("chi2_dof", F.when(chi_ok, F.col("n") - 1).cast("bigint"))
           .withColumn("chi2_p", chi2_pvalue(F.col("chi2"), F.col("chi2_dof")))
           .withColumn("significant", F.col("chi2_p") < 0.05)
           .withColumn("r_reach_conv", F.when(r_ok1, F.col("r1")))
           .withColumn("p_reach_conv", pearson_p(F.col("r_reach_conv"), F.col("n")))
           .withColumn("r_commit_avg", F.when(r_ok2, F.col("r2")))
           .withColumn("p_commit_avg", pearson_p(F.col("r_commit_avg"), F.col("n")))
           .withColumn("slope", F.when(F.col("n") >= 3, F.col("slope")))
           .withColumn("intercept", F.when(F.col("n") >= 3, F.col("intercept"))))
    return out.select(*by, "n", "chi2", "chi2_dof", "chi2_p", "significant", "r_reach_conv",
                      "p_reach_conv", "r_commit_avg", "p_commit_avg", "slope", "intercept",
                      "mean_conversion_pct", "mean_committed_pct", "mean_volume_share_pct")


def funnel_big_clubs(spark: SparkSession, data_dir: str, big_n: int = 6) -> DataFrame:
    """Conversion of each season's largest-reach clubs against the rest, plus best and worst clubs."""
    return big_club_comparison(fan_funnel_rows(spark, data_dir), ["season"], "club_id", big_n)


def big_club_comparison(f: DataFrame, by: list[str], key: str, big_n: int = 6) -> DataFrame:
    """Unweighted mean conversion of the ``big_n`` largest-reach units (ties: lower key) against
    the rest, their ratio, and the best and worst converting units (ties: lower key)."""
    f = f.where(F.col("reach").isNotNull() & F.col("conversion_pct").isNotNull())
    w = Window.partitionBy(*by).orderBy(F.col("reach").desc(), F.col(key))
    f = f.withColumn("big", F.row_number().over(w) <= big_n)
    agg = f.groupBy(*by).agg(
        F.avg(F.when(F.col("big"), F.col("conversion_pct"))).alias("big_mean"),
        F.avg(F.when(~F.col("big"), F.col("conversion_pct"))).alias("rest_mean"),
        F.max(F.struct(F.col("conversion_pct"), (-F.col(key)).alias("neg_id"))).alias("best"),
        F.min(F.struct(F.col("conversion_pct"), F.col(key).alias("id"))).alias("worst"))
    return agg.select(
        *by, "big_mean", "rest_mean",
        F.when(F.col("big_mean") != 0, F.col("rest_mean") / F.col("big_mean")).alias("ratio"),
        (-F.col("best.neg_id")).alias(f"best_{key}"), F.col("best.conversion_pct").alias("best_pct"),
        F.col("worst.id").alias(f"worst_{key}"), F.col("worst.conversion_pct").alias("worst_pct"))


def funnel_leaderboard(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Top clubs per season by conversion, flagged when strictly above the season mean."""
    f = fan_funnel_rows(spark, data_dir).where(F.col("conversion_pct").isNotNull())
    w = Window.partitionBy("season").orderBy(F.col("conversion_pct").desc(), F.col("club_id"))
    f = (f.withColumn("rank", F.row_number().over(w))
         .withColumn("mean", F.avg("conversion_pct").over(Window.partitionBy("season"))))
    return (f.where(F.col("rank") <= top_n)
            .select("season", F.col("rank").cast("int"), "club_id", "conversion_pct",
                    (F.col("conversion_pct") > F.col("mean")).alias("above_mean")))


def attendance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season attendance per club against the season's peak club (100 = peak) and its share."""
    a = home_attendance(current_matches(spark, data_dir)).where(F.col("volume").isNotNull())
    w = Window.partitionBy("season")
    return a.select(
        "season", "club_id", F.col("home_games").cast("bigint"),
        F.col("volume").cast("bigint").alias("attendance"),
        (safe_div(F.col("volume"), F.max("volume").over(w)) * 100).alias("index"),
        safe_div(F.col("volume"), F.sum("volume").over(w)).alias("share"))


FAN_FUNNEL_ROWS_SQL = """
vol AS (SELECT home_club_id AS club_id, season, sum(attendance) AS volume
        FROM current_matches WHERE status = 'played' GROUP BY 1, 2),
soc AS (SELECT club_id, season, followers_social FROM (
          SELECT *, row_number() OVER (PARTITION BY club_id, season
                                       ORDER BY captured_at DESC, followers_social DESC) AS rn
          FROM club_audience) WHERE rn = 1),
vid AS (SELECT club_id, season, followers_video FROM (
          SELECT *, row_number() OVER (PARTITION BY club_id, season
                                       ORDER BY captured_at DESC, followers_video DESC) AS rn
          FROM club_audience WHERE followers_video IS NOT NULL) WHERE rn = 1),
tix AS (SELECT club_id, season, season_tickets FROM (
          SELECT *, row_number() OVER (PARTITION BY club_id, season
                                       ORDER BY captured_at DESC, season_tickets DESC) AS rn
          FROM club_audience WHERE season_tickets IS NOT NULL) WHERE rn = 1),
base AS (SELECT s.club_id, s.season, s.followers_social + coalesce(v.followers_video, 0) AS reach,
                t.season_tickets AS committed, coalesce(vol.volume, 0)::BIGINT AS volume
         FROM soc s LEFT JOIN vid v USING (club_id, season) LEFT JOIN tix t USING (club_id, season)
                    LEFT JOIN vol USING (club_id, season)),
f1 AS (SELECT *, round_even(volume / 19.0, 0)::BIGINT AS avg_volume, committed * 19 AS committed_volume
       FROM base),
funnel AS (
  SELECT club_id, season, reach, committed, volume, avg_volume, committed_volume,
         CASE WHEN committed_volume IS NOT NULL THEN greatest(volume - committed_volume, 0) END AS casual_volume,
         CASE WHEN reach <> 0 THEN round_even(committed / reach * 100, 4) END AS conversion_pct,
         CASE WHEN avg_volume <> 0 THEN round_even(committed / avg_volume * 100, 1) END AS committed_pct,
         CASE WHEN volume <> 0 THEN round_even(committed_volume / volume * 100, 1) END AS volume_share_pct
  FROM f1)"""


FAN_FUNNEL_SQL = f"WITH {CURRENT_MATCHES_SQL}, {FAN_FUNNEL_ROWS_SQL} SELECT * FROM funnel"

CURRENT_AUDIENCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM club_audience),
soc AS (SELECT club_id, season, followers_social FROM (
          SELECT *, row_number() OVER (PARTITION BY club_id, season
                                       ORDER BY captured_at DESC, followers_social DESC) AS rn FROM d)
        WHERE rn = 1),
vid AS (SELECT club_id, season, max_by(followers_video, (captured_at, followers_video)) AS followers_video
        FROM d WHERE followers_video IS NOT NULL GROUP BY 1, 2),
tix AS (SELECT club_id, season, max_by(season_tickets, (captured_at, season_tickets)) AS season_tickets
        FROM d WHERE season_tickets IS NOT NULL GROUP BY 1, 2),
snaps AS (SELECT club_id, season, count(DISTINCT captured_at) AS snapshots FROM d GROUP BY 1, 2)
SELECT s.club_id, s.season, s.followers_social, v.followers_video, t.season_tickets,
       s.followers_social + coalesce(v.followers_video, 0) AS reach, n.snapshots
FROM soc s LEFT JOIN vid v USING (club_id, season) LEFT JOIN tix t USING (club_id, season)
           JOIN snaps n USING (club_id, season)"""

FUNNEL_FLOWS_SQL = f"""
WITH {CURRENT_MATCHES_SQL}, {FAN_FUNNEL_ROWS_SQL},
t AS (SELECT season, sum(reach) AS r, sum(committed) AS c, sum(committed_volume) AS cv,
             sum(casual_volume) AS ca FROM funnel WHERE committed IS NOT NULL GROUP BY 1)
SELECT season, 'reach' AS source, 'committed' AS target, c::BIGINT AS value, 'people' AS unit FROM t
UNION ALL SELECT season, 'reach', 'not_committed', greatest(r - c, 0)::BIGINT, 'people' FROM t
UNION ALL SELECT season, 'committed', 'committed_volume', cv::BIGINT, 'attendances' FROM t
UNION ALL SELECT season, 'committed_volume', 'casual_volume', ca::BIGINT, 'attendances' FROM t"""

FUNNEL_LEADERBOARD_SQL = f"""
WITH {CURRENT_MATCHES_SQL}, {FAN_FUNNEL_ROWS_SQL},
r AS (SELECT season, row_number() OVER (PARTITION BY season ORDER BY conversion_pct DESC, club_id) AS rank,
             club_id, conversion_pct, avg(conversion_pct) OVER (PARTITION BY season) AS m
      FROM funnel WHERE conversion_pct IS NOT NULL)
SELECT season, rank::INTEGER AS rank, club_id, conversion_pct, conversion_pct > m AS above_mean
FROM r WHERE rank <= 10"""

FUNNEL_BIG_CLUBS_SQL = f"""
WITH {CURRENT_MATCHES_SQL}, {FAN_FUNNEL_ROWS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY reach DESC, club_id) <= 6 AS big
      FROM funnel WHERE reach IS NOT NULL AND conversion_pct IS NOT NULL),
a AS (SELECT season, avg(CASE WHEN big THEN conversion_pct END) AS big_mean,
             avg(CASE WHEN NOT big THEN conversion_pct END) AS rest_mean,
             arg_max(club_id, (conversion_pct, -club_id)) AS best_club_id, max(conversion_pct) AS best_pct,
             arg_min(club_id, (conversion_pct, club_id)) AS worst_club_id, min(conversion_pct) AS worst_pct
      FROM r GROUP BY 1)
SELECT season, big_mean, rest_mean, CASE WHEN big_mean <> 0 THEN rest_mean / big_mean END AS ratio,
       best_club_id, best_pct, worst_club_id, worst_pct FROM a"""

ATTENDANCE_INDEX_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
a AS (SELECT season, home_club_id AS club_id, count(*) AS home_games, sum(attendance) AS attendance
      FROM current_matches WHERE status = 'played' GROUP BY 1, 2)
SELECT season, club_id, home_games, attendance::BIGINT AS attendance,
       CASE WHEN max(attendance) OVER (PARTITION BY season) <> 0
            THEN 100.0 * attendance / max(attendance) OVER (PARTITION BY season) END AS index,
       CASE WHEN sum(attendance) OVER (PARTITION BY season) <> 0
            THEN attendance / sum(attendance) OVER (PARTITION BY season) END AS share
FROM a WHERE attendance IS NOT NULL"""
