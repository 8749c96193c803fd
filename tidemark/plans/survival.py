"""Career survival jobs: durations with censoring, Kaplan-Meier curves per position, the log-rank
test, a Cox model of career end with its proportional-hazards check, and predicted survival.

A career starts at the debut season and ends at the first later season played below 500 minutes
or not played at all; careers still running in the last panel season are censored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import season_index
from tidemark.functions.stats import chi2_pvalue, normal_pvalue
from tidemark.operators import survival as sv
from tidemark.plans.common import PLAYER_PANEL_SQL, player_panel, player_positions, with_position

FLOOR_MINUTES = 500
PANEL_SEASONS = 10
COX_COVARIATES = ["peak_usg", "peak_ts", "debut_age"]
Z975 = 1.959964


def survival_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = player_panel(spark, data_dir)
    s = p.groupBy("player_id", "season").agg(
        F.coalesce(F.sum("min"), F.lit(0.0)).alias("pt"), F.max("usg_pct").alias("usg"), F.max("ts_pct").alias("ts")
    ).withColumn("idx", season_index(F.col("season")))
    first = s.groupBy("player_id").agg(F.min("idx").alias("debut_idx"), F.min("season").alias("debut"))
    s = s.join(first, "player_id")
    good = s.where((F.col("idx") > F.col("debut_idx")) & (F.col("pt") >= FLOOR_MINUTES))
    good = good.withColumn("_rn", F.row_number().over(Window.partitionBy("player_id").orderBy("idx")))
    run = good.where(F.col("idx") - F.col("debut_idx") == F.col("_rn")).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("run"))
    s = s.join(run, "player_id", "left").withColumn("run", F.coalesce("run", F.lit(0)))
    end = F.col("debut_idx") + F.col("run") + 1
    s = s.withColumn("_end", end)
    agg = s.groupBy("player_id", "debut", "debut_idx", "_end").agg(
        F.max(F.when(F.col("idx") < F.col("_end"), F.col("usg"))).alias("peak_usg"),
        F.max(F.when(F.col("idx") < F.col("_end"), F.col("ts"))).alias("peak_ts"))
    ended = F.col("_end") <= PANEL_SEASONS - 1
    return agg.select("player_id", "debut", "debut_idx",
                      F.when(ended, F.col("_end") - F.col("debut_idx")).otherwise(PANEL_SEASONS - F.col("debut_idx"))
                      .cast("int").alias("duration"),
                      ended.cast("int").alias("event"), "peak_usg", "peak_ts")


def survival_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career duration per player with end event or censoring, peak usage and shooting, position."""
    s = with_position(survival_rows(spark, data_dir), player_positions(spark, data_dir))
    return s.select("player_id", "debut", "duration", "event", "peak_usg", "peak_ts", "position")


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier career survival per position with median survival."""
    km = sv.kaplan_meier(survival_table(spark, data_dir), ["position"])
    return km.select("position", F.col("t").cast("int"), F.col("at_risk").cast("bigint"),
                     F.col("events").cast("bigint"), F.col("censored").cast("bigint"), "survival",
                     F.col("median").cast("int"))


def logrank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do career survival curves differ between positions? k-sample log-rank test."""
    return sv.logrank_test(survival_table(spark, data_dir), "position")


def cox_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = player_panel(spark, data_dir)
    s = survival_rows(spark, data_dir)
    age = (p.join(s.select("player_id", F.col("debut").alias("season")), ["player_id", "season"])
           .where(F.col("age").isNotNull()).groupBy("player_id")
           .agg(F.min(F.struct("club_id", "age")).getField("age").alias("debut_age")))
    return s.join(age, "player_id").where(F.col("peak_usg").isNotNull() & F.col("peak_ts").isNotNull())


def _coef_frame(spark: SparkSession, fit: sv.CoxFit) -> DataFrame:
    se = np.sqrt(np.maximum(np.diag(fit.cov), 0.0))
    rows = [(n, float(b), float(s)) for n, b, s in zip(fit.names, fit.beta, se)]
    return spark.createDataFrame(rows, "covariate string, coef double, se double")


def cox_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox model of career end on peak usage, peak shooting efficiency and debut age (Efron ties)."""
    fit = sv.cox_fit(cox_rows(spark, data_dir), COX_COVARIATES)
    t = _coef_frame(spark, fit)
    return t.select("covariate", "coef", "se", F.exp("coef").alias("hazard_ratio"),
                    F.exp(F.col("coef") - Z975 * F.col("se")).alias("lower"),
                    F.exp(F.col("coef") + Z975 * F.col("se")).alias("upper"),
                    normal_pvalue(F.try_divide(F.col("coef"), F.col("se"))).alias("p_value"))


def _risk_means(rows: DataFrame, fit: sv.CoxFit) -> DataFrame:
    """Per distinct event time: exp(x b)-weighted mean covariates over the risk set."""
    eta = sum(F.lit(float(b)) * F.col(c) for b, c in zip(fit.beta, fit.names))
    w = rows.withColumn("_w", F.exp(eta))
    per = w.groupBy("duration").agg(F.sum("_w").alias("s0"), *[F.sum(F.col("_w") * F.col(c)).alias(f"s_{c}")
                                                                for c in fit.names],
                                    F.sum("event").alias("d"))
    acc = Window.orderBy(F.col("duration").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per = per.select("duration", "d", F.sum("s0").over(acc).alias("r0"),
                     *[F.sum(f"s_{c}").over(acc).alias(f"r_{c}") for c in fit.names])
    return per


def ph_assumption_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schoenfeld residuals of the career model against time: per covariate, the correlation of the
    residuals with event time and a chi-square(1) test of zero slope (n r^2)."""
    rows = cox_rows(spark, data_dir)
    fit = sv.cox_fit(rows, COX_COVARIATES)
    rm = _risk_means(rows, fit)
    ev = rows.where(F.col("event") == 1).join(rm, "duration")
    parts = []
    for c in fit.names:
        res = F.col(c) - F.col(f"r_{c}") / F.col("r0")
        parts.append(ev.select(F.lit(c).alias("covariate"), F.col("duration").cast("double").alias("t"),
                               res.alias("residual")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    a = long.groupBy("covariate").agg(F.count(F.lit(1)).alias("events"), F.corr("residual", "t").alias("rho"))
    stat = F.col("events") * F.col("rho") ** 2
    return a.select("covariate", F.col("events").cast("bigint"), "rho", stat.alias("chi2"),
                    chi2_pvalue(stat, F.lit(1.0)).alias("p_value"))


def survival_prediction(spark: SparkSession, data_dir: str, horizons: int = 5) -> DataFrame:
    """Predicted probability that each active (censored) career lasts 1..5 more seasons.

    Breslow's baseline cumulative hazard H0(t) = sum over event times u <= t of d_u / sum_{risk} exp(x b)
    gives S(t | x) = exp(-H0(t) exp(x b)); a career observed for t0 seasons is conditioned on
    having lasted t0: S(t0 + h) / S(t0). No career is known to end after the last event time, so the
    prediction is null beyond it.
    """
    rows = cox_rows(spark, data_dir)
    fit = sv.cox_fit(rows, COX_COVARIATES)
    rm = _risk_means(rows, fit)
    acc = Window.orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    base = rm.select("duration", F.sum(F.col("d") / F.col("r0")).over(acc).alias("H0"))
    eta = sum(F.lit(float(b)) * F.col(c) for b, c in zip(fit.beta, fit.names))
    active = rows.where(F.col("event") == 0).withColumn("risk", F.exp(eta))
    hs = spark.createDataFrame([(h,) for h in range(1, horizons + 1)], "horizon int")
    grid = active.select("player_id", "duration", "risk").crossJoin(F.broadcast(hs))

    def cum_at(col):
        return (grid.join(base.withColumnRenamed("duration", "_u"), F.col("_u") <= col, "left")
                .groupBy("player_id", "horizon").agg(F.max("H0").alias("_h")))
    now = cum_at(F.col("duration")).withColumnRenamed("_h", "h_now")
    later = cum_at(F.col("duration") + F.col("horizon")).withColumnRenamed("_h", "h_later")
    out = (grid.join(now, ["player_id", "horizon"]).join(later, ["player_id", "horizon"])
           .crossJoin(rm.filter("d > 0").agg(F.max("duration").alias("last_event"))))
    surv = F.exp(-(F.coalesce("h_later", F.lit(0.0)) - F.coalesce("h_now", F.lit(0.0))) * F.col("risk"))
    return out.select("player_id", F.col("duration").alias("seasons_so_far"), "horizon",
                      F.when(F.col("duration") + F.col("horizon") <= F.col("last_event"), surv).alias("survival"))


# ---------------------------------------------------------------- DuckDB statements of the results

_SURVIVAL_SQL = f"""
{PLAYER_PANEL_SQL},
s AS (SELECT player_id, season, CAST(substr(season, 1, 4) AS INT) - 2014 AS idx, coalesce(sum(min), 0) AS pt,
             max(usg_pct) AS usg, max(ts_pct) AS ts FROM panel GROUP BY 1, 2),
f AS (SELECT player_id, min(idx) AS debut_idx, min(season) AS debut FROM s GROUP BY 1),
g AS (SELECT s.player_id, s.idx - f.debut_idx AS off,
             row_number() OVER (PARTITION BY s.player_id ORDER BY s.idx) AS rn
      FROM s JOIN f USING (player_id) WHERE s.idx > f.debut_idx AND s.pt >= 500),
r AS (SELECT f.*, (SELECT count(*) FROM g WHERE g.player_id = f.player_id AND g.off = g.rn) AS run FROM f),
e AS (SELECT r.*, debut_idx + run + 1 AS end_idx FROM r),
st AS (SELECT e.player_id, e.debut,
              CASE WHEN end_idx <= 9 THEN end_idx - debut_idx ELSE 10 - debut_idx END::INT AS duration,
              (end_idx <= 9)::INT AS event,
              (SELECT max(usg) FROM s WHERE s.player_id = e.player_id AND s.idx < e.end_idx) AS peak_usg,
              (SELECT max(ts) FROM s WHERE s.player_id = e.player_id AND s.idx < e.end_idx) AS peak_ts
       FROM e),
survival AS (SELECT st.*, coalesce(p.position, 'Unknown') AS position FROM st LEFT JOIN positions p USING (player_id))"""

SURVIVAL_TABLE_SQL = f"WITH {_SURVIVAL_SQL} SELECT * FROM survival"

KAPLAN_MEIER_SQL = f"""
WITH {_SURVIVAL_SQL},
c AS (SELECT position, duration AS t, sum(event) AS events, count(*) AS n FROM survival GROUP BY 1, 2),
k AS (SELECT *, sum(n) OVER (PARTITION BY position ORDER BY t DESC) AS at_risk FROM c),
k2 AS (SELECT *, product(1 - events / at_risk) OVER (PARTITION BY position ORDER BY t
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival FROM k)
SELECT position, t::INT AS t, at_risk::BIGINT AS at_risk, events::BIGINT AS events, (n - events)::BIGINT AS censored,
       survival, (min(t) FILTER (WHERE survival <= 0.5) OVER (PARTITION BY position))::INT AS median
FROM k2"""
