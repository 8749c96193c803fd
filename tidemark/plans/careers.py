"""Career jobs over the player panel: cohorts, churn, lifetime value, acquisition cost, payback,
activation, award relevance and ranking quality, and transfer fee distributions.

Everything is keyed by player and season index (0 = 2014-15). Per-player sequences use windows
partitioned by player, which hold at most one row per season; per-cohort and per-season
statistics are partial aggregates, and quantiles use the exact two-pass operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import season_index
from tidemark.operators.quantiles import order_statistics, quantiles
from tidemark.operators.ranking import kendall_tau_b, ndcg_at
from tidemark.plans.common import LAST_SEASON, PLAYER_PANEL_SQL, player_panel
from tidemark.plans.players import anova_oneway
from tidemark.sources.tables import load

AGE_CAP = 15
VALUE_PER_WIN = 1_000_000.0
ACTIVATION_LAST_DEBUT = "2019-20"


def season_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (player_id, season) over distinct rows: sums (NULL when all NULL) and counts."""
    p = player_panel(spark, data_dir)
    return p.groupBy("player_id", "season").agg(
        F.sum("min").alias("min"), F.sum("gp").alias("gp"), F.sum("win_shares").alias("ws"),
        F.sum("salary").alias("salary"), F.max("usg_pct").alias("usg_pct"), F.max("ts_pct").alias("ts_pct"),
    ).withColumn("idx", season_index(F.col("season")))


def with_age(rows: DataFrame) -> DataFrame:
    """Add ``cohort`` (first active season), ``cohort_idx`` and ``age`` (1 in the cohort season)."""
    first = rows.groupBy("player_id").agg(F.min("season").alias("cohort"))
    return (rows.join(first, "player_id")
            .withColumn("cohort_idx", season_index(F.col("cohort")))
            .withColumn("age", F.col("idx") - F.col("cohort_idx") + 1))


# ---------------------------------------------------------------- cohorts

def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size and share of the cohort active at each career age (ages never observed are absent)."""
    pairs = player_panel(spark, data_dir).select("player_id", "season").distinct().withColumn(
        "idx", season_index(F.col("season")))
    aged = with_age(pairs).withColumn("age", F.least(F.col("age"), F.lit(AGE_CAP)))
    active = aged.groupBy("cohort", "age").agg(F.countDistinct("player_id").alias("active"))
    sizes = aged.groupBy("cohort", "cohort_idx").agg(F.countDistinct("player_id").alias("cohort_size"))
    last = pairs.agg(F.max("idx").alias("last_idx"))
    grid = sizes.crossJoin(last).select(
        "cohort", "cohort_size",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(AGE_CAP), F.col("last_idx") - F.col("cohort_idx") + 1)))
        .alias("age"))
    out = grid.join(active, ["cohort", "age"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return out.select("cohort", F.col("age").cast("int"), F.col("cohort_size").cast("bigint"),
                      F.col("active").cast("bigint"), (F.col("active") / F.col("cohort_size")).alias("retention"))


def cohort_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median value created per active player by cohort and career age."""
    s = with_age(season_sums(spark, data_dir)).withColumn("age", F.least(F.col("age"), F.lit(AGE_CAP)))
    s = s.where(F.col("ws").isNotNull())
    mean = s.groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("players"), F.avg("ws").alias("mean_value"))
    med = quantiles(s, ["cohort", "age"], "ws", {"median_value": 0.5}).drop("n")
    return mean.join(med, ["cohort", "age"]).select(
        "cohort", F.col("age").cast("int"), F.col("players").cast("bigint"), "mean_value", "median_value")


def lifetime_values(spark: SparkSession, data_dir: str) -> DataFrame:
    s = with_age(season_sums(spark, data_dir))
    return s.groupBy("player_id", "cohort", "cohort_idx").agg(F.sum("ws").alias("value"))


def cohort_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value per debut cohort with its rank, a one-way ANOVA across cohorts and the trend."""
    lv = lifetime_values(spark, data_dir).where(F.col("value").isNotNull())
    per = lv.groupBy("cohort", "cohort_idx").agg(F.count(F.lit(1)).alias("players"),
                                                 F.sum("value").alias("total_value"),
                                                 F.avg("value").alias("mean_value"))
    rank = F.row_number().over(Window.orderBy(F.col("total_value").desc(), F.col("cohort")))
    an = anova_oneway(lv.withColumn("_all", F.lit(1)), ["_all"], "cohort", "value").select(
        F.col("f_stat").alias("anova_f"), F.col("p_value").alias("anova_p"))
    trend = per.agg(F.regr_slope("mean_value", F.col("cohort_idx") + 2014).alias("trend_slope"))
    return per.withColumn("value_rank", rank.cast("int")).crossJoin(an).crossJoin(trend).select(
        "cohort", F.col("players").cast("bigint"), "total_value", "mean_value", "value_rank",
        "anova_f", "anova_p", "trend_slope")


# ---------------------------------------------------------------- churn, lifetime value, cost

def churn_labels(spark: SparkSession, data_dir: str, last_season: str = LAST_SEASON) -> DataFrame:
    """Churned, retained, ambiguous, grew or censored from next-season playing time."""
    s = season_sums(spark, data_dir).where(F.col("min").isNotNull() & (F.col("min") != 0)).select(
        "player_id", "season", "idx", "min")
    nxt = s.select("player_id", (F.col("idx") - 1).alias("idx"), F.col("min").alias("next_min"))
    j = s.join(nxt, ["player_id", "idx"], "left").withColumn("next_min", F.coalesce("next_min", F.lit(0.0)))
    change = F.col("next_min") / F.col("min") - 1
    label = (F.when(F.col("season") == last_season, "censored").when(change < -0.4, "churned")
             .when((change >= -0.2) & (change <= 0.2), "retained").when(change < -0.2, "ambiguous")
             .otherwise("grew"))
    return j.select("player_id", "season", "min", "next_min", label.alias("label"))


def ltv_training_set(spark: SparkSession, data_dir: str, first_season: str = "2014-15",
                     last_season: str = LAST_SEASON) -> DataFrame:
    """Early-career features (ages 1-3) and lifetime value for careers that start and end inside the panel."""
    s = with_age(season_sums(spark, data_dir))

    def at(age, col):
        return F.when(F.count(F.when(F.col("age") == age, 1)) > 0,
                      F.sum(F.when(F.col("age") == age, F.col(col)))).otherwise(F.lit(0.0))
    agg = s.groupBy("player_id", "cohort").agg(
        F.count(F.lit(1)).alias("seasons"), F.max("season").alias("_last"),
        *[at(a, "min").cast("double").alias(f"min_a{a}") for a in (1, 2, 3)],
        *[at(a, "ws").cast("double").alias(f"ws_a{a}") for a in (1, 2, 3)],
        F.sum("ws").alias("target"))
    return (agg.where((F.col("cohort") > first_season) & (F.col("_last") < last_season))
            .select("player_id", "cohort", F.col("seasons").cast("bigint"), "min_a1", "min_a2", "min_a3",
                    "ws_a1", "ws_a2", "ws_a3", "target"))


def first_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's earliest transfer (ties by lower transfer_id): channel and fee (NULL as 0)."""
    t = load(spark, data_dir, "transfers").dropDuplicates()
    first = t.groupBy("player_id").agg(F.min(F.struct("transfer_date", "transfer_id", "kind", "fee")).alias("f"))
    return first.select("player_id", F.col("f.kind").alias("channel"),
                        F.coalesce(F.col("f.fee"), F.lit(0).cast("decimal(18,2)")).alias("fee"))


def acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    s = with_age(season_sums(spark, data_dir))
    sal = s.where(F.col("age") <= 4).groupBy("player_id").agg(F.sum("salary").alias("salaries"))
    a = first_transfers(spark, data_dir).join(sal, "player_id", "left")
    zero = F.lit(0).cast("decimal(18,2)")
    a = a.withColumn("salaries", F.coalesce(F.col("salaries"), zero).cast("decimal(18,2)"))
    return a.withColumn("cac", (F.col("fee") + F.col("salaries")).cast("decimal(18,2)"))


def acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """First transfer fee plus salaries of the first four career seasons, with the channel."""
    return acquisition(spark, data_dir).select("player_id", "channel", "fee", "salaries", "cac")


def ltv_cac_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value over acquisition cost per player, summarised per acquisition channel."""
    lv = lifetime_values(spark, data_dir).select("player_id", (F.col("value") * VALUE_PER_WIN).alias("ltv"))
    a = acquisition(spark, data_dir).join(lv, "player_id", "left")
    a = a.withColumn("ratio", F.when(F.col("cac") != 0, F.col("ltv") / F.col("cac").cast("double")))
    a = a.where(F.col("ratio").isNotNull())
    q = quantiles(a, ["channel"], "ratio", {"median_ratio": 0.5, "q1": 0.25, "q3": 0.75})
    ext = a.groupBy("channel").agg(
        F.max(F.struct(F.col("ratio"), (-F.col("player_id")).alias("n"))).alias("best"),
        F.min(F.struct(F.col("ratio"), F.col("player_id"))).alias("worst"))
    return q.join(ext, "channel").select(
        "channel", F.col("n").cast("bigint").alias("players"), "median_ratio", "q1", "q3",
        (-F.col("best.n")).alias("best_player_id"), F.col("worst.player_id").alias("worst_player_id"))


def payback_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """First career age at which cumulative value covers cumulative acquisition and salary cost."""
    ft = first_transfers(spark, data_dir)
    s = with_age(season_sums(spark, data_dir)).join(ft.select("player_id", "fee"), "player_id")
    s = (s.withColumn("value", F.coalesce(F.col("ws"), F.lit(0.0)) * VALUE_PER_WIN)
         .withColumn("cost", F.coalesce(F.col("salary").cast("double"), F.lit(0.0))
                     + F.when(F.col("age") == 1, F.col("fee").cast("double")).otherwise(F.lit(0.0))))
    w = Window.partitionBy("player_id").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_cv", F.sum("value").over(w)).withColumn("_cc", F.sum("cost").over(w))
    per = s.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("seasons"), F.sum("value").alias("total_value"), F.sum("cost").alias("total_cost"),
        F.min(F.when(F.col("_cv") >= F.col("_cc"), F.col("age"))).alias("payback_age"))
    out = ft.join(per, "player_id", "left")
    return out.select("player_id", F.coalesce("seasons", F.lit(0)).cast("bigint").alias("seasons"),
                      F.coalesce("total_value", F.lit(0.0)).alias("total_value"),
                      F.coalesce("total_cost", F.col("fee").cast("double")).alias("total_cost"),
                      F.col("payback_age").cast("int"))


# ---------------------------------------------------------------- activation

def activation_labels(spark: SparkSession, data_dir: str, last_debut: str = ACTIVATION_LAST_DEBUT) -> DataFrame:
    """Success = at least five seasons of 1,000+ minutes; first-season features from the debut."""
    p = player_panel(spark, data_dir)
    pt = p.groupBy("player_id", "season").agg(F.coalesce(F.sum("min"), F.lit(0.0)).alias("pt"),
                                              F.sum("gp").alias("gp"))
    debut = pt.groupBy("player_id").agg(F.min("season").alias("debut"),
                                        F.count(F.when(F.col("pt") >= 1000, 1)).alias("_good"))
    first = pt.join(debut, "player_id").where(F.col("season") == F.col("debut"))
    row = (p.join(debut.select("player_id", F.col("debut").alias("season")), ["player_id", "season"])
           .groupBy("player_id").agg(F.max(F.struct(F.col("min"), (-F.col("club_id")).alias("nc"),
                                                    "usg_pct", "ts_pct", "age")).alias("r")))
    out = first.join(row, "player_id").where(F.col("debut") <= last_debut)
    return out.select("player_id", "debut", (F.col("_good") >= 5).alias("success"),
                      F.col("pt").alias("first_min"), F.col("gp").cast("bigint").alias("first_gp"),
                      F.col("r.usg_pct").alias("first_usg"), F.col("r.ts_pct").alias("first_ts"),
                      F.col("r.age").alias("first_age"))


def aha_thresholds(spark: SparkSession, data_dir: str, min_side: int = 30) -> DataFrame:
    """Decile thresholds of first-season features: success rates above and below, lift, best."""
    feats = ["first_min", "first_gp", "first_usg", "first_ts"]
    a = activation_labels(spark, data_dir)
    long = a.select("player_id", "success", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in feats])).alias("kv")) \
        .select("player_id", "success", "kv.feature", "kv.v").where(F.col("v").isNotNull())
    n = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    deciles = a.sparkSession.createDataFrame([(d,) for d in range(1, 10)], "decile int")
    ranks = n.crossJoin(F.broadcast(deciles)).select(
        "feature", F.col("decile").cast("string").alias("stat"),
        F.floor((F.col("decile") * F.col("n") + 9) / 10).alias("r"))
    thr = order_statistics(long, ["feature"], "v", ranks).select(
        "feature", F.col("stat").cast("int").alias("decile"), F.col("x").alias("threshold"))
    j = long.join(thr, "feature")
    above = F.col("v") >= F.col("threshold")
    agg = j.groupBy("feature", "decile", "threshold").agg(
        F.count(F.when(above, 1)).alias("n_above"), F.count(F.when(~above, 1)).alias("n_below"),
        F.avg(F.when(above, F.col("success").cast("double"))).alias("rate_above"),
        F.avg(F.when(~above, F.col("success").cast("double"))).alias("rate_below"))
    ok = (F.col("n_above") >= min_side) & (F.col("n_below") >= min_side) & (F.col("rate_below") != 0)
    agg = agg.withColumn("lift", F.when(ok, F.col("rate_above") / F.col("rate_below")))
    w = Window.orderBy(F.col("lift").desc_nulls_last(), F.col("feature"), F.col("threshold"))
    return agg.withColumn("best", (F.row_number().over(w) == 1) & F.col("lift").isNotNull()).select(
        "feature", "decile", "threshold", F.col("n_above").cast("bigint"), F.col("n_below").cast("bigint"),
        "rate_above", "rate_below", "lift", "best")


# ---------------------------------------------------------------- award relevance and ranking

def relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    p = player_panel(spark, data_dir)
    r = p.groupBy("player_id", "season").agg(F.min("award_rank").alias("award_rank"),
                                             F.max(F.col("nominated").cast("int")).cast("boolean").alias("nominated"),
                                             F.coalesce(F.sum("win_shares"), F.lit(0.0)).alias("score"))
    ar = F.col("award_rank")
    rel = (F.when(ar == 1, 5).when(ar <= 5, 4).when(ar <= 10, 3).when(ar <= 30, 2)
           .when(F.col("nominated"), 1).otherwise(0))
    return r.withColumn("relevance", rel.cast("int"))


def relevance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded relevance per player and season from award votes (5 winner .. 0 unranked)."""
    return relevance(spark, data_dir).select("player_id", "season", F.col("award_rank").cast("int"),
                                             "nominated", "relevance")


def ranking_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG at 10 and 30 of ranking players by value created against award relevance."""
    r = relevance(spark, data_dir)
    return ndcg_at(r, ["season"], "score", "relevance", "player_id").select(
        "season", F.col("k").cast("int"), "dcg", "idcg", "ndcg")


def rank_disagreement(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Most over- and underrated players by value rank against award order, with Kendall's tau-b."""
    r = relevance(spark, data_dir).where(F.col("relevance") >= 1)
    w = Window.partitionBy("season")
    r = (r.withColumn("value_rank", F.row_number().over(w.orderBy(F.col("score").desc(), "player_id")))
         .withColumn("award_pos", F.row_number().over(
             w.orderBy(F.col("relevance").desc(), F.col("award_rank").asc_nulls_last(), "player_id")))
         .withColumn("gap", F.col("value_rank") - F.col("award_pos")))
    tau = kendall_tau_b(r, ["season"], "score", "relevance", [1, 2, 3, 4, 5])
    over = r.withColumn("_o", F.row_number().over(w.orderBy(F.col("gap").desc(), "player_id")))
    under = r.withColumn("_o", F.row_number().over(w.orderBy(F.col("gap").asc(), "player_id")))
    picked = (over.where(F.col("_o") <= n).withColumn("side", F.lit("overrated"))
              .unionByName(under.where(F.col("_o") <= n).withColumn("side", F.lit("underrated"))))
    return picked.join(tau, "season").select(
        "season", "side", "player_id", F.col("value_rank").cast("int"), F.col("award_pos").cast("int"),
        F.col("gap").cast("int"), "kendall_tau_b")


def transfer_fee_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, totals and counts of disclosed transfer fees by kind of move and season."""
    t = load(spark, data_dir, "transfers").dropDuplicates()
    q = quantiles(t.where(F.col("fee").isNotNull()), ["kind", "season"], "fee",
                  {"q1": 0.25, "median": 0.5, "q3": 0.75})
    tot = t.groupBy("kind", "season").agg(F.sum("fee").cast("decimal(18,2)").alias("total_fee"),
                                          F.count(F.when(F.col("fee").isNull(), 1)).alias("undisclosed"))
    return q.join(tot, ["kind", "season"]).select(
        "kind", "season", F.col("n").cast("bigint"), "total_fee", "q1", "median", "q3",
        F.col("undisclosed").cast("bigint"))


# ---------------------------------------------------------------- DuckDB statements of the results

_SEASON_SUMS_SQL = f"""
{PLAYER_PANEL_SQL},
ss AS (SELECT player_id, season, CAST(substr(season, 1, 4) AS INT) - 2014 AS idx, sum(min) AS min, sum(gp) AS gp,
              sum(win_shares) AS ws, sum(salary) AS salary, max(usg_pct) AS usg_pct, max(ts_pct) AS ts_pct
       FROM panel GROUP BY 1, 2),
aged AS (SELECT ss.*, f.cohort, CAST(substr(f.cohort, 1, 4) AS INT) - 2014 AS cohort_idx,
                idx - (CAST(substr(f.cohort, 1, 4) AS INT) - 2014) + 1 AS age
         FROM ss JOIN (SELECT player_id, min(season) AS cohort FROM ss GROUP BY 1) f USING (player_id))"""

COHORT_RETENTION_SQL = f"""
WITH {_SEASON_SUMS_SQL},
a AS (SELECT player_id, cohort, cohort_idx, least(age, 15) AS age FROM aged),
act AS (SELECT cohort, age, count(DISTINCT player_id) AS active FROM a GROUP BY 1, 2),
sz AS (SELECT cohort, cohort_idx, count(DISTINCT player_id) AS cohort_size FROM a GROUP BY 1, 2),
g AS (SELECT cohort, cohort_size, unnest(range(1, least(15, (SELECT max(idx) FROM ss) - cohort_idx + 1) + 1)) AS age
      FROM sz)
SELECT g.cohort, g.age::INT AS age, cohort_size::BIGINT AS cohort_size, coalesce(active, 0)::BIGINT AS active,
       coalesce(active, 0) / cohort_size AS retention
FROM g LEFT JOIN act USING (cohort, age)"""

COHORT_VALUE_MATRIX_SQL = f"""
WITH {_SEASON_SUMS_SQL}
SELECT cohort, least(age, 15)::INT AS age, count(*)::BIGINT AS players, avg(ws) AS mean_value,
       median(ws) AS median_value
FROM aged WHERE ws IS NOT NULL GROUP BY 1, 2"""

COHORT_VALUE_SUMMARY_SQL = f"""
WITH {_SEASON_SUMS_SQL},
lv AS (SELECT player_id, cohort, cohort_idx, sum(ws) AS value FROM aged GROUP BY 1, 2, 3),
v AS (SELECT * FROM lv WHERE value IS NOT NULL),
per AS (SELECT cohort, cohort_idx, count(*) AS players, sum(value) AS total_value, avg(value) AS mean_value
        FROM v GROUP BY 1, 2),
g AS (SELECT cohort, count(*) AS ng, avg(value) AS mg, var_pop(value) AS vg FROM v GROUP BY 1),
a AS (SELECT sum(ng) AS n, count(*) AS k, sum(ng * (mg - (SELECT avg(value) FROM v)) ^ 2) AS ssb,
             sum(ng * vg) AS ssw FROM g),
f AS (SELECT CASE WHEN k >= 2 AND n - k >= 1 AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS anova_f
      FROM a)
SELECT cohort, players::BIGINT AS players, total_value, mean_value,
       row_number() OVER (ORDER BY total_value DESC, cohort)::INT AS value_rank, f.anova_f, NULL::DOUBLE AS anova_p,
       (SELECT regr_slope(mean_value, cohort_idx + 2014) FROM per) AS trend_slope
FROM per, f"""

CHURN_LABELS_SQL = f"""
WITH {_SEASON_SUMS_SQL},
s AS (SELECT player_id, season, idx, min FROM ss WHERE min IS NOT NULL AND min <> 0),
j AS (SELECT a.player_id, a.season, a.min, coalesce(b.min, 0.0) AS next_min
      FROM s a LEFT JOIN s b ON a.player_id = b.player_id AND b.idx = a.idx + 1)
SELECT player_id, season, min, next_min,
       CASE WHEN season = '{LAST_SEASON}' THEN 'censored' WHEN next_min / min - 1 < -0.4 THEN 'churned'
            WHEN next_min / min - 1 BETWEEN -0.2 AND 0.2 THEN 'retained' WHEN next_min / min - 1 < -0.2 THEN 'ambiguous'
            ELSE 'grew' END AS label
FROM j"""

LTV_TRAINING_SET_SQL = f"""
WITH {_SEASON_SUMS_SQL},
a AS (SELECT player_id, cohort, count(*) AS seasons, max(season) AS last,
        {', '.join(f"CASE WHEN count(*) FILTER (WHERE age = {a}) > 0 THEN sum({c}) FILTER (WHERE age = {a}) ELSE 0 END::DOUBLE AS {n}_a{a}" for n, c in (('min', 'min'), ('ws', 'ws')) for a in (1, 2, 3))},
        sum(ws) AS target
      FROM aged GROUP BY 1, 2)
SELECT player_id, cohort, seasons::BIGINT AS seasons, min_a1, min_a2, min_a3, ws_a1, ws_a2, ws_a3, target
FROM a WHERE cohort > '2014-15' AND last < '{LAST_SEASON}'"""

_ACQ_SQL = f"""
{_SEASON_SUMS_SQL},
t AS (SELECT DISTINCT * FROM transfers),
ft AS (SELECT player_id, kind AS channel, coalesce(fee, 0)::DECIMAL(18,2) AS fee FROM (
         SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY transfer_date, transfer_id) AS rn FROM t)
       WHERE rn = 1),
sal AS (SELECT player_id, sum(salary) AS salaries FROM aged WHERE age <= 4 GROUP BY 1),
acq AS (SELECT ft.*, coalesce(sal.salaries, 0)::DECIMAL(18,2) AS salaries,
               (ft.fee + coalesce(sal.salaries, 0))::DECIMAL(18,2) AS cac
        FROM ft LEFT JOIN sal USING (player_id))"""

ACQUISITION_COST_SQL = f"WITH {_ACQ_SQL} SELECT player_id, channel, fee, salaries, cac FROM acq"

LTV_CAC_BY_CHANNEL_SQL = f"""
WITH {_ACQ_SQL},
lv AS (SELECT player_id, sum(ws) * 1000000.0 AS ltv FROM aged GROUP BY 1),
r AS (SELECT acq.*, CASE WHEN cac <> 0 THEN ltv / cac::DOUBLE END AS ratio FROM acq LEFT JOIN lv USING (player_id))
SELECT channel, count(*)::BIGINT AS players, quantile_cont(ratio, 0.5) AS median_ratio,
       quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.75) AS q3,
       arg_max(player_id, (ratio, -player_id)) AS best_player_id, arg_min(player_id, (ratio, player_id)) AS worst_player_id
FROM r WHERE ratio IS NOT NULL GROUP BY 1"""

PAYBACK_PERIOD_SQL = f"""
WITH {_ACQ_SQL},
s AS (SELECT a.player_id, a.age, coalesce(a.ws, 0) * 1000000.0 AS value,
             coalesce(a.salary::DOUBLE, 0) + CASE WHEN a.age = 1 THEN ft.fee::DOUBLE ELSE 0 END AS cost
      FROM aged a JOIN ft USING (player_id)),
c AS (SELECT *, sum(value) OVER w AS cv, sum(cost) OVER w AS cc FROM s
      WINDOW w AS (PARTITION BY player_id ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
per AS (SELECT player_id, count(*) AS seasons, sum(value) AS tv, sum(cost) AS tc,
               min(age) FILTER (WHERE cv >= cc) AS payback_age FROM c GROUP BY 1)
SELECT ft.player_id, coalesce(seasons, 0)::BIGINT AS seasons, coalesce(tv, 0.0) AS total_value,
       coalesce(tc, ft.fee::DOUBLE) AS total_cost, payback_age::INT AS payback_age
FROM ft LEFT JOIN per USING (player_id)"""

ACTIVATION_LABELS_SQL = f"""
WITH {PLAYER_PANEL_SQL},
pt AS (SELECT player_id, season, coalesce(sum(min), 0.0) AS pt, sum(gp) AS gp FROM panel GROUP BY 1, 2),
d AS (SELECT player_id, min(season) AS debut, count(*) FILTER (WHERE pt >= 1000) AS good FROM pt GROUP BY 1),
r AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY p.player_id ORDER BY min DESC NULLS LAST, club_id) AS rn
                     FROM panel p JOIN d ON p.player_id = d.player_id AND p.season = d.debut) WHERE rn = 1)
SELECT d.player_id, d.debut, d.good >= 5 AS success, pt.pt AS first_min, pt.gp::BIGINT AS first_gp,
       r.usg_pct AS first_usg, r.ts_pct AS first_ts, r.age AS first_age
FROM d JOIN pt ON pt.player_id = d.player_id AND pt.season = d.debut JOIN r ON r.player_id = d.player_id
WHERE d.debut <= '{ACTIVATION_LAST_DEBUT}'"""

AHA_THRESHOLDS_SQL = f"""
WITH al AS ({ACTIVATION_LABELS_SQL}),
long AS (SELECT * FROM (
  SELECT success, 'first_min' AS feature, first_min::DOUBLE AS v FROM al UNION ALL
  SELECT success, 'first_gp', first_gp::DOUBLE FROM al UNION ALL
  SELECT success, 'first_usg', first_usg FROM al UNION ALL
  SELECT success, 'first_ts', first_ts FROM al) WHERE v IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY v) AS rn, count(*) OVER (PARTITION BY feature) AS n FROM long),
thr AS (SELECT o.feature, d.decile, o.v AS threshold FROM o, (SELECT unnest(range(1, 10)) AS decile) d
        WHERE o.rn = (d.decile * o.n + 9) // 10),
a AS (SELECT t.feature, t.decile, t.threshold,
             count(*) FILTER (WHERE l.v >= t.threshold) AS n_above, count(*) FILTER (WHERE l.v < t.threshold) AS n_below,
             avg(l.success::INT::DOUBLE) FILTER (WHERE l.v >= t.threshold) AS rate_above,
             avg(l.success::INT::DOUBLE) FILTER (WHERE l.v < t.threshold) AS rate_below
      FROM thr t JOIN long l USING (feature) GROUP BY 1, 2, 3),
b AS (SELECT *, CASE WHEN n_above >= 30 AND n_below >= 30 AND rate_below <> 0 THEN rate_above / rate_below END AS lift FROM a)
SELECT feature, decile::INT AS decile, threshold, n_above::BIGINT AS n_above, n_below::BIGINT AS n_below, rate_above,
       rate_below, lift,
       lift IS NOT NULL AND row_number() OVER (ORDER BY lift DESC NULLS LAST, feature, threshold) = 1 AS best
FROM b"""

_RELEVANCE_SQL = f"""
{PLAYER_PANEL_SQL},
rl AS (SELECT player_id, season, min(award_rank) AS award_rank, bool_or(nominated) AS nominated,
              coalesce(sum(win_shares), 0.0) AS score FROM panel GROUP BY 1, 2),
rel AS (SELECT *, (CASE WHEN award_rank = 1 THEN 5 WHEN award_rank <= 5 THEN 4 WHEN award_rank <= 10 THEN 3
                        WHEN award_rank <= 30 THEN 2 WHEN nominated THEN 1 ELSE 0 END)::INT AS relevance FROM rl)"""

RELEVANCE_LABELS_SQL = f"""
WITH {_RELEVANCE_SQL} SELECT player_id, season, award_rank::INT AS award_rank, nominated, relevance FROM rel"""

RANKING_NDCG_SQL = f"""
WITH {_RELEVANCE_SQL},
m AS (SELECT season, relevance, row_number() OVER (PARTITION BY season ORDER BY score DESC, player_id) AS r FROM rel),
i AS (SELECT season, relevance, row_number() OVER (PARTITION BY season ORDER BY relevance DESC, player_id) AS r FROM rel),
k AS (SELECT DISTINCT season, unnest([10, 30]) AS k FROM rel),
d AS (SELECT k.season, k.k,
        coalesce((SELECT sum((2.0 ^ relevance - 1) / log2(r + 1)) FROM m WHERE m.season = k.season AND r <= k.k), 0) AS dcg,
        coalesce((SELECT sum((2.0 ^ relevance - 1) / log2(r + 1)) FROM i WHERE i.season = k.season AND r <= k.k), 0) AS idcg
      FROM k)
SELECT season, k::INT AS k, dcg, idcg, CASE WHEN idcg <> 0 THEN dcg / idcg END AS ndcg FROM d"""

RANK_DISAGREEMENT_SQL = f"""
WITH {_RELEVANCE_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY score DESC, player_id) AS value_rank,
             row_number() OVER (PARTITION BY season ORDER BY relevance DESC, award_rank ASC NULLS LAST, player_id) AS award_pos
      FROM rel WHERE relevance >= 1),
g AS (SELECT *, value_rank - award_pos AS gap FROM r),
pairs AS (SELECT a.season, sum(sign(a.score - b.score) * sign(a.relevance - b.relevance)) / 2 AS s,
                 count(*) FILTER (WHERE a.score = b.score AND a.player_id <> b.player_id) / 2 AS tx,
                 count(*) FILTER (WHERE a.relevance = b.relevance AND a.player_id <> b.player_id) / 2 AS ty
          FROM r a JOIN r b ON a.season = b.season GROUP BY 1),
n AS (SELECT season, count(*) * (count(*) - 1) / 2 AS n0 FROM r GROUP BY 1),
tau AS (SELECT season, CASE WHEN (n0 - tx) * (n0 - ty) > 0 THEN s / sqrt((n0 - tx) * (n0 - ty)) END AS kendall_tau_b
        FROM pairs JOIN n USING (season)),
o AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY gap DESC, player_id) AS o1,
             row_number() OVER (PARTITION BY season ORDER BY gap ASC, player_id) AS o2 FROM g)
SELECT season, 'overrated' AS side, player_id, value_rank::INT AS value_rank, award_pos::INT AS award_pos, gap::INT AS gap,
       kendall_tau_b FROM o JOIN tau USING (season) WHERE o1 <= 5
UNION ALL
SELECT season, 'underrated', player_id, value_rank::INT, award_pos::INT, gap::INT, kendall_tau_b
FROM o JOIN tau USING (season) WHERE o2 <= 5"""

TRANSFER_FEE_DISTRIBUTION_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers)
SELECT kind, season, count(fee)::BIGINT AS n, sum(fee)::DECIMAL(18,2) AS total_fee, quantile_cont(fee::DOUBLE, 0.25) AS q1,
       quantile_cont(fee::DOUBLE, 0.5) AS median, quantile_cont(fee::DOUBLE, 0.75) AS q3,
       count(*) FILTER (WHERE fee IS NULL)::BIGINT AS undisclosed
FROM t GROUP BY 1, 2 HAVING count(fee) > 0"""
