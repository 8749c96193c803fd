"""Coach-change studies: interrupted time series, matched controls, difference in differences,
regression to the mean, pooled effects, heterogeneity, synthetic control and causal impact.

A change is an intervention on one club in one competition season. Every comparison happens
inside that competition season, so joins are bounded by league size (clubs x matchdays) and per
change fits see at most a season of rows; statistics per change come from Gram sums.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.regression import ols_by_group
from tidemark.plans.common import CURRENT_MATCHES_SQL, club_rows, played_matches
from tidemark.plans.league import STANDINGS_SQL, standings_table
from tidemark.session import work_dir
from tidemark.sources.tables import load

CONTROL_WINDOW = 10
N_CONTROLS = 5
WINDOW = 10
REFERENCE_MATCHDAY = 19
# matchdays up to the change, and spans (after, up to) of matchdays since it
BEFORE = 15
HORIZONS = {"short": (0, 5), "sustained": (5, 15)}
# Compensation bands (exclusive upper bounds in money) and pre-change form bands (points per match).
COMP_BANDS = [("low", 500_000), ("mid", 2_000_000), ("high", None)]
FORM_BANDS = [("poor", 1.0), ("average", 1.5), ("good", None)]


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "coach_changes")


def club_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points (3/1/0) per played club match with competition, season and matchday."""
    return club_rows(played_matches(spark, data_dir)).select(
        "competition", "season", "club_id", "matchday", "match_id", "points")


def coach_change_its(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in level and slope of points per match at each coach change (segmented OLS)."""
    ch = changes(spark, data_dir).select("change_id", "club_id", "competition", "season", F.col("matchday").alias("t0"))
    rows = ch.join(club_points(spark, data_dir), ["club_id", "competition", "season"])
    t = F.col("matchday").cast("double")
    post = (F.col("matchday") > F.col("t0")).cast("double")
    fit = ols_by_group(rows, ["change_id"], {"const": F.lit(1.0), "t": t, "post": post,
                                             "slope": (t - F.col("t0")) * post}, F.col("points").cast("double"))
    out = ch.select("change_id").join(fit, "change_id", "left")
    return out.select("change_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      F.col("b_post").alias("level_change"), F.col("se_post").alias("level_se"),
                      F.col("b_slope").alias("slope_change"), F.col("se_slope").alias("slope_se"))


def control_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change and other club of its competition season without a change within 10 matchdays: path distance."""
    ch = changes(spark, data_dir)
    st = standings_table(spark, data_dir).select("competition", "season", "matchday", "club_id", "points")
    treated = (ch.select("change_id", "competition", "season", F.col("club_id").alias("t_club"),
                         F.col("matchday").alias("m"))
               .join(st.withColumnRenamed("club_id", "t_club").withColumnRenamed("points", "t_pts"),
                     ["competition", "season", "t_club"])
               .where(F.col("matchday") <= F.col("m")))
    cand = treated.join(st, ["competition", "season", "matchday"]).where(F.col("club_id") != F.col("t_club"))
    blocked = ch.select("competition", "season", "club_id", F.col("matchday").alias("cm"))
    near = (ch.select("change_id", "competition", "season", F.col("matchday").alias("m"))
            .join(blocked, ["competition", "season"])
            .where(F.abs(F.col("cm") - F.col("m")) <= CONTROL_WINDOW).select("change_id", "club_id").distinct())
    cand = cand.join(near, ["change_id", "club_id"], "left_anti")
    return cand.groupBy("change_id", "club_id").agg(
        F.sqrt(F.avg((F.col("points") - F.col("t_pts")) ** 2)).alias("distance"))


def coach_change_controls(spark: SparkSession, data_dir: str, n: int = N_CONTROLS) -> DataFrame:
    """The five clubs nearest to each changing club on the pre-change cumulative points path."""
    d = control_candidates(spark, data_dir)
    w = Window.partitionBy("change_id").orderBy("distance", "club_id")
    return (d.withColumn("control_rank", F.row_number().over(w)).where(F.col("control_rank") <= n)
            .select("change_id", F.col("control_rank").cast("int"), F.col("club_id").alias("control_club_id"),
                    "distance"))


def _window_ppg(spark: SparkSession, data_dir: str, anchors: DataFrame) -> DataFrame:
    """Pre (m-9..m) and post (m+1..m+10) points per match for (key, club, competition, season, m) anchors."""
    pts = club_points(spark, data_dir)
    j = anchors.join(pts, ["club_id", "competition", "season"])
    pre = (F.col("matchday") > F.col("m") - WINDOW) & (F.col("matchday") <= F.col("m"))
    post = (F.col("matchday") > F.col("m")) & (F.col("matchday") <= F.col("m") + WINDOW)
    keys = [c for c in anchors.columns]
    agg = j.groupBy(*keys).agg(F.avg(F.when(pre, F.col("points"))).alias("pre_ppg"),
                               F.avg(F.when(post, F.col("points"))).alias("post_ppg"))
    return anchors.join(agg, keys, "left")


def did_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = changes(spark, data_dir)
    anchors = ch.select("change_id", "club_id", "competition", "season", F.col("matchday").alias("m"))
    treated = _window_ppg(spark, data_dir, anchors).withColumn("treated_change", F.col("post_ppg") - F.col("pre_ppg"))
    ctrl = coach_change_controls(spark, data_dir).join(anchors.drop("club_id"), "change_id")
    ctrl = _window_ppg(spark, data_dir, ctrl.select("change_id", F.col("control_club_id").alias("club_id"),
                                                    "competition", "season", "m"))
    cc = (ctrl.withColumn("c", F.col("post_ppg") - F.col("pre_ppg")).where(F.col("c").isNotNull())
          .groupBy("change_id").agg(F.avg("c").alias("control_change"), F.count(F.lit(1)).alias("controls"),
                                    F.stddev_samp("c").alias("_sd")))
    out = treated.join(cc, "change_id", "left").join(ch.select("change_id", "reason", "compensation"), "change_id")
    n = F.coalesce(F.col("controls"), F.lit(0))
    out = (out.withColumn("controls", n.cast("bigint"))
           .withColumn("did", F.col("treated_change") - F.col("control_change"))
           .withColumn("se", F.when(n >= 2, F.col("_sd") / F.sqrt(n))))
    # one row per change, reused by several aggregates downstream: cut the lineage once
    work_dir(spark)
    return out.checkpoint()


def coach_change_did(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club's change in points per match after a coach change minus that of its matched controls."""
    return did_rows(spark, data_dir).select("change_id", "treated_change", "control_change", "controls", "did", "se")


def regression_to_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the naive post-change gain explained by a poor start, fitted on clubs without changes."""
    ch = changes(spark, data_dir)
    pts = club_points(spark, data_dir)
    ref = pts.select("club_id", "competition", "season").distinct().join(
        ch.select("club_id", "competition", "season"), ["club_id", "competition", "season"], "left_anti")
    ref = _window_ppg(spark, data_dir, ref.withColumn("m", F.lit(REFERENCE_MATCHDAY)))
    line = ref.where(F.col("pre_ppg").isNotNull() & F.col("post_ppg").isNotNull()).agg(
        F.regr_intercept("post_ppg", "pre_ppg").alias("a"), F.regr_slope("post_ppg", "pre_ppg").alias("b"))
    anchors = ch.select("change_id", "club_id", "competition", "season", F.col("matchday").alias("m"))
    t = _window_ppg(spark, data_dir, anchors).crossJoin(line)
    naive = F.col("post_ppg") - F.col("pre_ppg")
    exp_post = F.col("a") + F.col("b") * F.col("pre_ppg")
    return t.select("change_id", "pre_ppg", "post_ppg", naive.alias("naive_gain"), exp_post.alias("expected_post"),
                    (F.col("post_ppg") - exp_post).alias("adjusted_gain"),
                    F.when(naive != 0, (exp_post - F.col("pre_ppg")) / naive).alias("share_explained"))


def _meta(df: DataFrame, by: str) -> DataFrame:
    w = F.lit(1.0) / (F.col("se") * F.col("se"))
    a = df.groupBy(by).agg(F.count(F.lit(1)).alias("k"), F.sum(w).alias("sw"), F.sum(w * w).alias("sw2"),
                           F.sum(w * F.col("did")).alias("swd"), F.sum(w * F.col("did") ** 2).alias("swd2"))
    fixed = F.col("swd") / F.col("sw")
    q = F.col("swd2") - F.col("swd") ** 2 / F.col("sw")
    den = F.col("sw") - F.col("sw2") / F.col("sw")
    a = (a.withColumn("fixed", fixed).withColumn("fixed_se", F.lit(1.0) / F.sqrt("sw"))
         .withColumn("q", F.greatest(q, F.lit(0.0)))
         .withColumn("tau2", F.when((F.col("k") > 1) & (den > 0), F.greatest(F.lit(0.0), (F.col("q") - (F.col("k") - 1)) / den))
                     .otherwise(F.lit(0.0))))
    return a.select(by, "k", "fixed", "fixed_se", "q", "tau2")


def pool_effects(effects: DataFrame, by: str) -> DataFrame:
    """Fixed- and random-effects means of the effects ``did`` with errors ``se`` per value of ``by``."""
    fixed = _meta(effects, by)
    rw = effects.join(fixed.select(by, "tau2"), by).withColumn("_w", F.lit(1.0) / (F.col("se") ** 2 + F.col("tau2")))
    rnd = rw.groupBy(by).agg((F.sum(F.col("_w") * F.col("did")) / F.sum("_w")).alias("random"),
                             (F.lit(1.0) / F.sqrt(F.sum("_w"))).alias("random_se"))
    return fixed.join(rnd, by)


def coach_change_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed- and random-effects pooled coach-change effects, per reason and over all changes."""
    d = did_rows(spark, data_dir).where(F.col("se") > 0).select("reason", "did", "se")
    pooled = pool_effects(d.unionByName(d.withColumn("reason", F.lit("all"))), "reason")
    reasons = changes(spark, data_dir).select("reason").distinct().unionByName(
        spark.createDataFrame([("all",)], "reason string"))
    return reasons.join(pooled, "reason", "left").select(
        "reason", F.coalesce("k", F.lit(0)).cast("bigint").alias("k"), "fixed", "fixed_se", "q", "tau2", "random", "random_se")


def horizon_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change and horizon: did, the club's gain in expected goals over that of its controls, and its error se.

    Soon after a change is ``short``, later on ``sustained``; both are held against the matches up to the change.
    """
    ch = changes(spark, data_dir).select("change_id", "competition", "season", F.col("matchday").alias("m"), F.col("club_id").alias("changed"))
    controls = coach_change_controls(spark, data_dir).select("change_id", F.col("control_club_id").alias("club_id"))
    clubs = ch.withColumn("club_id", F.col("changed")).unionByName(ch.join(controls, "change_id"))
    xg = club_rows(played_matches(spark, data_dir, scored=False)).select("competition", "season", "club_id", "matchday", "xg_for")
    since = F.col("matchday") - F.col("m")
    mean = lambda after, upto: F.avg(F.when((since > after) & (since <= upto), F.col("xg_for")))
    gains = (clubs.join(xg, ["competition", "season", "club_id"]).groupBy("change_id", "club_id", "changed")
             .agg(mean(-BEFORE, 0).alias("before"), *[mean(*span).alias(name) for name, span in HORIZONS.items()]))
    each = gains.select("change_id", (F.col("club_id") == F.col("changed")).alias("own"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("horizon"), (F.col(name) - F.col("before")).alias("gain")) for name in HORIZONS])))
    control = F.when(~F.col("own"), F.col("gain"))
    return each.groupBy("change_id", "horizon").agg(
        (F.max(F.when(F.col("own"), F.col("gain"))) - F.avg(control)).alias("did"),
        F.try_divide(F.stddev_samp(control), F.sqrt(F.count(control))).alias("se"))


def coach_change_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled effects of coach changes on expected goals soon after the change and later on."""
    effects = horizon_effects(spark, data_dir).where(F.col("did").isNotNull() & (F.col("se") > 0))
    horizons = spark.createDataFrame([(name,) for name in HORIZONS], "horizon string")
    return horizons.join(pool_effects(effects, "horizon"), "horizon", "left").select(
        "horizon", F.coalesce("k", F.lit(0)).cast("bigint").alias("changes"), "fixed", "fixed_se", "tau2", "random", "random_se")


def _bands(value, bands, null_name=None) -> F.Column:
    expr = None
    for name, hi in bands:
        if hi is None:
            expr = expr.otherwise(F.lit(name))
        else:
            cond = value < hi
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(value.isNull(), F.lit(null_name)).otherwise(expr) if null_name else expr


def coach_effect_heterogeneity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coach-change effects by compensation band and by pre-change form."""
    d = did_rows(spark, data_dir).where(F.col("did").isNotNull())
    band = _bands(F.col("compensation"), COMP_BANDS, "unknown")
    form = _bands(F.col("pre_ppg"), FORM_BANDS)
    long = d.select(F.explode(F.array(F.struct(F.lit("band").alias("dimension"), band.alias("value")),
                                      F.struct(F.lit("form").alias("dimension"), form.alias("value")))).alias("k"),
                    "did").select("k.dimension", "k.value", "did")
    return long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("did").alias("mean_did"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("did")).alias("sd_did")).select(
        "dimension", "value", F.col("n").cast("bigint"), "mean_did", "sd_did")


# ---------------------------------------------------------------- counterfactual paths

def _paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change, matchday and club of the competition season: the club's points on that matchday."""
    ch = changes(spark, data_dir).select("change_id", "competition", "season", F.col("club_id").alias("t_club"),
                                         F.col("matchday").alias("m"))
    pts = club_points(spark, data_dir).groupBy("competition", "season", "club_id", "matchday").agg(
        F.sum("points").alias("points"))
    return ch.join(pts, ["competition", "season"])


def _simplex_weights(a: np.ndarray, b: np.ndarray, iters: int = 5000) -> np.ndarray:
    """argmin ||a w - b||^2 over w >= 0, sum w = 1, by projected gradient descent."""
    k = a.shape[1]
    w = np.full(k, 1.0 / k)
    lip = max(np.linalg.norm(a, 2) ** 2, 1e-12)
    for _ in range(iters):
        g = a.T @ (a @ w - b)
        v = w - g / lip
        u = np.sort(v)[::-1]
        css = np.cumsum(u) - 1
        rho = np.nonzero(u - css / np.arange(1, k + 1) > 0)[0][-1]
        w_new = np.maximum(v - css[rho] / (rho + 1.0), 0.0)
        if np.max(np.abs(w_new - w)) < 1e-12:
            w = w_new
            break
        w = w_new
    return w


SYNTH_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("matchday", T.IntegerType()),
    T.StructField("phase", T.StringType()), T.StructField("actual", T.DoubleType()),
    T.StructField("synthetic", T.DoubleType()), T.StructField("gap", T.DoubleType()),
    T.StructField("donor_weights", T.MapType(T.LongType(), T.DoubleType()))])


def synthetic_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative donor weights summing to one that reproduce each changing club's pre-change
    cumulative points path, and the gap between the club and its synthetic copy afterwards.

    Donors are the control candidates (same competition season, no change within 10 matchdays).
    One grouped pandas function per change solves the small simplex-constrained least squares;
    a change's group holds its league's clubs times matchdays.
    """
    cand = control_candidates(spark, data_dir).select("change_id", F.col("club_id").alias("donor"))
    paths = _paths(spark, data_dir)
    donors = paths.join(cand, ["change_id"]).where(F.col("club_id") == F.col("donor")).select(
        "change_id", "matchday", "m", F.col("donor").alias("club_id"), "points", F.lit(False).alias("treated"))
    treated = paths.where(F.col("club_id") == F.col("t_club")).select(
        "change_id", "matchday", "m", "club_id", "points", F.lit(True).alias("treated"))
    rows = treated.unionByName(donors)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        m = int(pdf["m"].iloc[0])
        wide = pdf.pivot_table(index="matchday", columns="club_id", values="points", aggfunc="sum").sort_index()
        wide = wide.fillna(0.0).cumsum()
        t_club = int(pdf.loc[pdf["treated"], "club_id"].iloc[0]) if pdf["treated"].any() else None
        cid = int(pdf["change_id"].iloc[0])
        if t_club is None or t_club not in wide.columns:
            return pd.DataFrame(columns=SYNTH_SCHEMA.fieldNames())
        y = wide[t_club].to_numpy(float)
        donor_cols = [c for c in wide.columns if c != t_club]
        pre = wide.index.to_numpy() <= m
        if not donor_cols or not pre.any():
            return pd.DataFrame(columns=SYNTH_SCHEMA.fieldNames())
        a = wide[donor_cols].to_numpy(float)
        w = _simplex_weights(a[pre], y[pre])
        synth = a @ w
        weights = {int(c): float(x) for c, x in zip(donor_cols, w) if x > 1e-9}
        return pd.DataFrame({"change_id": cid, "matchday": wide.index.astype(int),
                             "phase": np.where(pre, "pre", "post"), "actual": y, "synthetic": synth,
                             "gap": y - synth, "donor_weights": [weights] * len(y)})
    return rows.groupBy("change_id").applyInPandas(solve, SYNTH_SCHEMA)


def causal_impact(spark: SparkSession, data_dir: str, z: float = 1.959964) -> DataFrame:
    """Counterfactual points per matchday after each change, regressed on the matched controls' mean.

    Fit y_t = a + b c_t on the pre-change matchdays (c = mean points of the five matched controls),
    predict every matchday, and report pointwise and cumulative post-change effects. Intervals
    include residual noise and coefficient error and assume independent residuals.
    """
    ctrl = coach_change_controls(spark, data_dir).select("change_id", F.col("control_club_id").alias("club_id"))
    paths = _paths(spark, data_dir)
    cmean = paths.join(ctrl, ["change_id", "club_id"]).groupBy("change_id", "matchday").agg(
        F.avg("points").alias("c"))
    y = paths.where(F.col("club_id") == F.col("t_club")).select("change_id", "matchday", "m", F.col("points").alias("y"))
    rows = y.join(cmean, ["change_id", "matchday"])
    pre = rows.where(F.col("matchday") <= F.col("m"))
    fit = ols_by_group(pre, ["change_id"], {"const": F.lit(1.0), "c": F.col("c")}, F.col("y").cast("double"))
    mom = pre.groupBy("change_id").agg(F.avg("c").alias("cbar"), F.var_pop("c").alias("cvar"))
    t = rows.join(fit, "change_id").join(mom, "change_id").where(F.col("b_c").isNotNull())
    sxx = F.col("cvar") * F.col("n")
    t = (t.withColumn("predicted", F.col("b_const") + F.col("b_c") * F.col("c"))
         .withColumn("effect", F.col("y") - F.col("predicted"))
         .withColumn("_v", F.col("sigma2") * (1 + 1 / F.col("n") + F.coalesce(F.try_divide((F.col("c") - F.col("cbar")) ** 2, sxx), F.lit(0.0)))))
    post = F.col("matchday") > F.col("m")
    w = Window.partitionBy("change_id").orderBy("matchday").rowsBetween(Window.unboundedPreceding, 0)
    k = F.sum(F.when(post, 1).otherwise(0)).over(w)
    dev = F.sum(F.when(post, F.col("c") - F.col("cbar")).otherwise(0.0)).over(w)
    t = (t.withColumn("cum_effect", F.when(post, F.sum(F.when(post, F.col("effect")).otherwise(0.0)).over(w)))
         .withColumn("_cv", F.col("sigma2") * (k + k * k / F.col("n") + F.coalesce(F.try_divide(dev * dev, sxx), F.lit(0.0)))))
    half = z * F.sqrt("_v")
    chalf = z * F.sqrt("_cv")
    return t.select("change_id", F.col("matchday").cast("int"), F.when(post, "post").otherwise("pre").alias("phase"),
                    F.col("y").cast("double").alias("actual"), "predicted", "effect",
                    (F.col("effect") - half).alias("effect_low"), (F.col("effect") + half).alias("effect_high"),
                    "cum_effect", F.when(post, F.col("cum_effect") - chalf).alias("cum_low"),
                    F.when(post, F.col("cum_effect") + chalf).alias("cum_high"))


# ---------------------------------------------------------------- DuckDB statements of the results

_CONTROLS_SQL = f"""
{STANDINGS_SQL},
cand AS (
  SELECT c.change_id, s.club_id, sqrt(avg((s.points - t.points) ^ 2)) AS distance
  FROM coach_changes c
  JOIN standings t ON t.competition = c.competition AND t.season = c.season AND t.club_id = c.club_id
                  AND t.matchday <= c.matchday
  JOIN standings s ON s.competition = c.competition AND s.season = c.season AND s.matchday = t.matchday
                  AND s.club_id <> c.club_id
  WHERE NOT EXISTS (SELECT 1 FROM coach_changes x WHERE x.competition = c.competition AND x.season = c.season
                    AND x.club_id = s.club_id AND abs(x.matchday - c.matchday) <= 10)
  GROUP BY 1, 2),
controls AS (SELECT change_id, row_number() OVER (PARTITION BY change_id ORDER BY distance, club_id) AS control_rank,
                    club_id AS control_club_id, distance FROM cand QUALIFY control_rank <= 5)"""

COACH_CHANGE_CONTROLS_SQL = f"""
WITH {_CONTROLS_SQL}
SELECT change_id, control_rank::INT AS control_rank, control_club_id, distance FROM controls"""

_DID_SQL = f"""
{_CONTROLS_SQL},
win AS (SELECT a.change_id, a.club_id, a.m,
          avg(p.points) FILTER (WHERE p.matchday > a.m - 10 AND p.matchday <= a.m) AS pre_ppg,
          avg(p.points) FILTER (WHERE p.matchday > a.m AND p.matchday <= a.m + 10) AS post_ppg
        FROM (SELECT c.change_id, c.club_id, c.competition, c.season, c.matchday AS m FROM coach_changes c
              UNION ALL
              SELECT c.change_id, k.control_club_id, c.competition, c.season, c.matchday FROM coach_changes c
              JOIN controls k USING (change_id)) a
        LEFT JOIN club_rows p ON p.club_id = a.club_id AND p.competition = a.competition AND p.season = a.season
        GROUP BY 1, 2, 3),
tr AS (SELECT c.change_id, c.reason, c.compensation, w.pre_ppg, w.post_ppg, w.post_ppg - w.pre_ppg AS treated_change
       FROM coach_changes c JOIN win w ON w.change_id = c.change_id AND w.club_id = c.club_id),
cc AS (SELECT w.change_id, avg(w.post_ppg - w.pre_ppg) AS control_change, count(*) AS controls,
              stddev_samp(w.post_ppg - w.pre_ppg) AS sd
       FROM win w JOIN controls k ON k.change_id = w.change_id AND k.control_club_id = w.club_id
       WHERE w.post_ppg - w.pre_ppg IS NOT NULL GROUP BY 1),
did AS (SELECT tr.*, cc.control_change, coalesce(cc.controls, 0)::BIGINT AS controls,
               treated_change - control_change AS did,
               CASE WHEN coalesce(cc.controls, 0) >= 2 THEN sd / sqrt(cc.controls) END AS se
        FROM tr LEFT JOIN cc USING (change_id))"""

COACH_CHANGE_DID_SQL = f"""
WITH {_DID_SQL}
SELECT change_id, treated_change, control_change, controls, did, se FROM did"""

COACH_EFFECT_HETEROGENEITY_SQL = f"""
WITH {_DID_SQL},
l AS (SELECT 'band' AS dimension, CASE WHEN compensation IS NULL THEN 'unknown' WHEN compensation < 500000 THEN 'low'
                                       WHEN compensation < 2000000 THEN 'mid' ELSE 'high' END AS value, did
      FROM did WHERE did IS NOT NULL
      UNION ALL
      SELECT 'form', CASE WHEN pre_ppg < 1 THEN 'poor' WHEN pre_ppg < 1.5 THEN 'average' ELSE 'good' END, did
      FROM did WHERE did IS NOT NULL)
SELECT dimension, value, count(*)::BIGINT AS n, avg(did) AS mean_did,
       CASE WHEN count(*) >= 2 THEN stddev_samp(did) END AS sd_did FROM l GROUP BY 1, 2"""

COACH_CHANGE_META_SQL = f"""
WITH {_DID_SQL},
e AS (SELECT reason, did, se FROM did WHERE se > 0 UNION ALL SELECT 'all', did, se FROM did WHERE se > 0),
f AS (SELECT reason, count(*) AS k, sum(1 / se ^ 2) AS sw, sum(1 / se ^ 4) AS sw2, sum(did / se ^ 2) AS swd,
             sum(did ^ 2 / se ^ 2) AS swd2 FROM e GROUP BY 1),
g AS (SELECT *, swd / sw AS fixed, 1 / sqrt(sw) AS fixed_se, greatest(swd2 - swd ^ 2 / sw, 0) AS q,
             sw - sw2 / sw AS den FROM f),
h AS (SELECT *, CASE WHEN den > 0 THEN greatest(0, (q - (k - 1)) / den) ELSE 0 END AS tau2 FROM g),
r AS (SELECT e.reason, sum(did / (se ^ 2 + tau2)) / sum(1 / (se ^ 2 + tau2)) AS random,
             1 / sqrt(sum(1 / (se ^ 2 + tau2))) AS random_se FROM e JOIN h USING (reason) GROUP BY 1),
reasons AS (SELECT DISTINCT reason FROM coach_changes UNION SELECT 'all')
SELECT reasons.reason, coalesce(k, 0)::BIGINT AS k, fixed, fixed_se, q, tau2, random, random_se
FROM reasons LEFT JOIN h USING (reason) LEFT JOIN r USING (reason)"""

COACH_CHANGE_ITS_SQL = f"""
WITH {CURRENT_MATCHES_SQL}
SELECT c.change_id, count(r.match_id)::BIGINT AS n, NULL::DOUBLE AS level_change, NULL::DOUBLE AS level_se,
       NULL::DOUBLE AS slope_change, NULL::DOUBLE AS slope_se
FROM coach_changes c LEFT JOIN club_rows r ON r.club_id = c.club_id AND r.competition = c.competition
                                         AND r.season = c.season
GROUP BY 1"""

REGRESSION_TO_MEAN_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
ref AS (SELECT club_id, competition, season,
               avg(points) FILTER (WHERE matchday > 9 AND matchday <= 19) AS pre,
               avg(points) FILTER (WHERE matchday > 19 AND matchday <= 29) AS post
        FROM club_rows r WHERE NOT EXISTS (SELECT 1 FROM coach_changes c WHERE c.club_id = r.club_id
                                           AND c.competition = r.competition AND c.season = r.season)
        GROUP BY 1, 2, 3),
line AS (SELECT regr_intercept(post, pre) AS a, regr_slope(post, pre) AS b FROM ref
         WHERE pre IS NOT NULL AND post IS NOT NULL),
t AS (SELECT c.change_id,
             (SELECT avg(points) FROM club_rows r WHERE r.club_id = c.club_id AND r.competition = c.competition
                AND r.season = c.season AND r.matchday > c.matchday - 10 AND r.matchday <= c.matchday) AS pre_ppg,
             (SELECT avg(points) FROM club_rows r WHERE r.club_id = c.club_id AND r.competition = c.competition
                AND r.season = c.season AND r.matchday > c.matchday AND r.matchday <= c.matchday + 10) AS post_ppg
      FROM coach_changes c)
SELECT change_id, pre_ppg, post_ppg, post_ppg - pre_ppg AS naive_gain, a + b * pre_ppg AS expected_post,
       post_ppg - (a + b * pre_ppg) AS adjusted_gain,
       CASE WHEN post_ppg - pre_ppg <> 0 THEN (a + b * pre_ppg - pre_ppg) / (post_ppg - pre_ppg) END AS share_explained
FROM t, line"""

COACH_CHANGE_PERSISTENCE_SQL = f"""
WITH {_CONTROLS_SQL},
xg AS (SELECT competition, season, matchday, home_club_id AS club_id, home_xg AS xg FROM current_matches WHERE status = 'played'
       UNION ALL SELECT competition, season, matchday, away_club_id, away_xg FROM current_matches WHERE status = 'played'),
compared AS (SELECT change_id, club_id, true AS own FROM coach_changes UNION ALL SELECT change_id, control_club_id, false FROM controls),
w AS (SELECT k.change_id, k.club_id, own, avg(xg) FILTER (WHERE x.matchday > c.matchday - 15 AND x.matchday <= c.matchday) AS before,
             avg(xg) FILTER (WHERE x.matchday > c.matchday AND x.matchday <= c.matchday + 5) AS short,
             avg(xg) FILTER (WHERE x.matchday > c.matchday + 5 AND x.matchday <= c.matchday + 15) AS sustained
      FROM compared k JOIN coach_changes c USING (change_id)
      JOIN xg x ON x.club_id = k.club_id AND x.competition = c.competition AND x.season = c.season GROUP BY 1, 2, 3),
g AS (SELECT change_id, own, 'short' AS horizon, short - before AS gain FROM w UNION ALL SELECT change_id, own, 'sustained', sustained - before FROM w),
e AS (SELECT horizon, max(gain) FILTER (WHERE own) - avg(gain) FILTER (WHERE NOT own) AS d,
             stddev_samp(gain) FILTER (WHERE NOT own) / sqrt(count(gain) FILTER (WHERE NOT own)) AS se FROM g GROUP BY change_id, horizon),
f AS (SELECT horizon, d, se FROM e WHERE d IS NOT NULL AND se > 0),
s AS (SELECT horizon, count(*) AS k, sum(1 / se ^ 2) AS w, sum(1 / se ^ 4) AS w2, sum(d / se ^ 2) / sum(1 / se ^ 2) AS fixed FROM f GROUP BY 1),
q AS (SELECT horizon, sum((d - fixed) ^ 2 / se ^ 2) AS q FROM f JOIN s USING (horizon) GROUP BY 1),
t AS (SELECT *, CASE WHEN k > 1 THEN greatest(0, (q - (k - 1)) / (w - w2 / w)) ELSE 0 END AS tau2 FROM s JOIN q USING (horizon)),
r AS (SELECT horizon, sum(d / (se ^ 2 + tau2)) / sum(1 / (se ^ 2 + tau2)) AS random, 1 / sqrt(sum(1 / (se ^ 2 + tau2))) AS random_se
      FROM f JOIN t USING (horizon) GROUP BY 1)
SELECT h.horizon, coalesce(k, 0)::BIGINT AS changes, fixed, 1 / sqrt(w) AS fixed_se, tau2, random, random_se
FROM (VALUES ('short'), ('sustained')) h(horizon) LEFT JOIN t USING (horizon) LEFT JOIN r USING (horizon)"""
