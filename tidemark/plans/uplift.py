"""Treatment-effect jobs on club seasons, where the treatment is a coach change: propensity-score
matching with a balance report, two-model and single-model uplift learners, uplift segments and
the Qini curve.

A unit is (club, competition, season); the outcome is points per match; covariates are known at
the start of the season (previous season's points and goal difference per match, squad value).
Matching pairs each treated unit with the control of nearest score in its competition, within a caliper.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import season_start_year, season_text
from tidemark.operators.matching import nearest_match
from tidemark.operators.ranking import global_running_sum
from tidemark.operators.regression import logistic_fit
from tidemark.plans.common import club_rows, played_matches
from tidemark.session import work_dir
from tidemark.sources.tables import load

COVARIATES = ["prev_ppg", "prev_gd", "squad_value_m"]
INTERACTIONS = [f"treated_{c}" for c in COVARIATES]
UNIT = ["club_id", "competition", "season"]
FOLDS = 3
CALIPER = 0.2           # standard deviations of the log-odds; pairs further apart are not comparable


def units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club seasons with outcome, treatment flag and start-of-season covariates (gaps filled with means)."""
    r = club_rows(played_matches(spark, data_dir))
    cs = r.groupBy(*UNIT).agg(F.avg("points").alias("ppg"),
                              F.avg(F.col("goals_for") - F.col("goals_against")).alias("gd"))
    prev = cs.select("club_id", "competition", season_text(season_start_year(F.col("season")) + 1).alias("season"),
                     F.col("ppg").alias("prev_ppg"), F.col("gd").alias("prev_gd"))
    sv = (load(spark, data_dir, "squad_values").groupBy(*UNIT)
          .agg((F.sum("squad_value").cast("double") / 1e6).alias("squad_value_m")))
    treated = load(spark, data_dir, "coach_changes").select(*UNIT).distinct().withColumn("treated", F.lit(1))
    u = (cs.join(prev, UNIT, "left").join(sv, UNIT, "left").join(treated, UNIT, "left")
         .withColumn("treated", F.coalesce("treated", F.lit(0))))
    means = u.agg(*[F.avg(c).alias(c) for c in COVARIATES]).collect()[0]
    u = u.fillna({c: float(means[c] or 0.0) for c in COVARIATES})
    work_dir(spark)
    return u.checkpoint()


def propensity_match(spark: SparkSession, data_dir: str, caliper: float = CALIPER) -> DataFrame:
    """Each treated club season matched (with replacement) to the unchanged club season of nearest
    propensity score in its competition, if one lies within the caliper; columns of the control are null otherwise.

    Standardised mean differences before and after matching are repeated on every row as the balance report.
    """
    u = units(spark, data_dir)
    names = ["intercept", *COVARIATES]
    xs = {n: (F.lit(1.0) if n == "intercept" else F.col(n)) for n in names}
    _, beta, _ = logistic_fit(u, xs, F.col("treated"), l2=0.1)
    # the caliper counts in log-odds, which unlike probabilities don't bunch up at the ends
    scored = u.withColumn("log_odds", sum(F.lit(float(b)) * xs[n] for b, n in zip(beta, names))).checkpoint()
    spread = scored.agg(F.stddev_samp("log_odds")).first()[0] or 0.0
    pairs = nearest_match(scored, "competition", ["club_id", "season"], "log_odds", F.col("treated") == 1, caliper * spread).checkpoint()
    return pairs.select(*UNIT, _probability("log_odds").alias("score"), F.col("control.club_id").alias("control_club_id"),
                        F.col("control.season").alias("control_season"), _probability("control.log_odds").alias("control_score"),
                        (F.col("ppg") - F.col("control.ppg")).alias("effect")).crossJoin(balance_report(scored, pairs))


def _probability(log_odds: str) -> F.Column:
    return 1 / (1 + F.exp(-F.col(log_odds)))


def balance_report(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row: per covariate the difference in means of treated and control rows, in standard deviations,
    over all rows (smd_before) and over matched pairs (smd_after)."""
    treated = F.col("treated") == 1
    before = rows.agg(*[(F.avg(F.when(treated, F.col(c))) - F.avg(F.when(~treated, F.col(c)))).alias(f"before_{c}") for c in COVARIATES],
                      *[F.stddev_samp(c).alias(f"sd_{c}") for c in COVARIATES])
    after = pairs.filter("control is not null").agg(*[(F.avg(c) - F.avg(f"control.{c}")).alias(f"after_{c}") for c in COVARIATES])
    return before.crossJoin(after).select(*[
        F.create_map(*[x for c in COVARIATES for x in (F.lit(c), F.try_divide(f"{when}_{c}", f"sd_{c}"))]).alias(f"smd_{when}")
        for when in ("before", "after")])


def _lr(df: DataFrame, features, label: str = "ppg"):
    asm = VectorAssembler(inputCols=list(features), outputCol="features")
    return asm, LinearRegression(featuresCol="features", labelCol=label, regParam=0.1, elasticNetParam=0.0).fit(
        asm.transform(df))


def _with_interactions(df: DataFrame) -> DataFrame:
    """Treatment times each covariate, so that one linear model can give every unit its own uplift."""
    return df.withColumns({i: F.col("treated") * F.col(c) for i, c in zip(INTERACTIONS, COVARIATES)})


def uplift_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    u = units(spark, data_dir)
    asm, m1 = _lr(u.where(F.col("treated") == 1), COVARIATES)
    _, m0 = _lr(u.where(F.col("treated") == 0), COVARIATES)
    a2, ms = _lr(_with_interactions(u), [*COVARIATES, "treated", *INTERACTIONS])
    x = asm.transform(u)
    p1 = m1.transform(x).select(*UNIT, F.col("prediction").alias("mu1"))
    p0 = m0.transform(x).select(*UNIT, F.col("prediction").alias("mu0"))
    s1 = ms.transform(a2.transform(_with_interactions(u.withColumn("treated", F.lit(1))))).select(*UNIT, F.col("prediction").alias("s1"))
    s0 = ms.transform(a2.transform(_with_interactions(u.withColumn("treated", F.lit(0))))).select(*UNIT, F.col("prediction").alias("s0"))
    out = u.join(p1, UNIT).join(p0, UNIT).join(s1, UNIT).join(s0, UNIT)
    return out.select(*UNIT, "treated", "ppg", "mu1", "mu0", (F.col("mu1") - F.col("mu0")).alias("uplift_t"),
                      (F.col("s1") - F.col("s0")).alias("uplift_s"))


def uplift_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club season, the uplift of a coach change on points per match from a T-learner (separate
    treated and control models) and an S-learner (one model scored with and without treatment)."""
    return uplift_rows(spark, data_dir)


def uplift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persuadable, sure thing, lost cause or sleeping dog: each prediction against the mean outcome."""
    r = uplift_rows(spark, data_dir)
    thr = r.agg(F.avg("ppg").alias("thr"))
    hi1, hi0 = F.col("mu1") >= F.col("thr"), F.col("mu0") >= F.col("thr")
    seg = (F.when(hi1 & ~hi0, "persuadable").when(hi1 & hi0, "sure thing").when(~hi1 & ~hi0, "lost cause")
           .otherwise("sleeping dog"))
    return r.crossJoin(thr).select(*UNIT, "treated", "mu1", "mu0", "uplift_t", seg.alias("segment"))


def cross_fitted_uplift(u: DataFrame, folds: int = FOLDS) -> DataFrame:
    """The units with ``uplift``, predicted by models that never saw the unit's club.

    Separate models of treated and untreated units are fitted on all folds but the unit's own.
    """
    fold = F.pmod(F.xxhash64("club_id"), F.lit(folds))
    parts = []
    for k in range(folds):
        others, own = u.where(fold != k), u.where(fold == k)
        predicted = own
        for name, treated in (("_mu1", 1), ("_mu0", 0)):
            group = others.where(F.col("treated") == treated)
            if group.isEmpty():
                predicted = predicted.withColumn(name, F.lit(None).cast("double"))
                continue
            asm, model = _lr(group, COVARIATES)
            predicted = model.setPredictionCol(name).transform(asm.transform(predicted)).drop("features")
        parts.append(predicted)
    return (reduce(DataFrame.unionByName, parts).withColumn("uplift", F.coalesce(F.col("_mu1") - F.col("_mu0"), F.lit(0.0)))
            .drop("_mu1", "_mu0"))


def qini_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative incremental points per match by descending uplift, the random line and the area between them.

    Uplift is cross-fitted, so no club season is ranked by a model that saw its result.
    """
    return qini(cross_fitted_uplift(units(spark, data_dir)))


def qini(r: DataFrame) -> DataFrame:
    """The curve over units ordered by ``uplift``, one global order; the area is repeated on every row."""
    t = F.col("treated") == 1
    r = r.select(*UNIT, F.col("uplift").alias("uplift_t"), F.lit(1).alias("one"), F.when(t, 1).otherwise(0).alias("is_t"),
                 F.when(~t, 1).otherwise(0).alias("is_c"), F.when(t, F.col("ppg")).otherwise(0.0).alias("y_t"),
                 F.when(~t, F.col("ppg")).otherwise(0.0).alias("y_c"))
    order = [F.col("uplift_t").desc(), *[F.col(u) for u in UNIT]]
    c = global_running_sum(r, order, ["one", "is_t", "is_c", "y_t", "y_c"], prefix="")
    c = c.withColumnRenamed("one", "n").withColumnRenamed("is_t", "nt").withColumnRenamed("is_c", "nc") \
        .withColumnRenamed("y_t", "yt").withColumnRenamed("y_c", "yc")
    c = c.withColumn("qini", F.col("yt") - F.when(F.col("nc") > 0, F.col("yc") * F.col("nt") / F.col("nc"))
                     .otherwise(F.lit(0.0)))
    total = c.agg(F.count(F.lit(1)).alias("_total_n"), F.max(F.struct("n", "qini"))["qini"].alias("_total_q"))
    c = c.crossJoin(total).withColumn("random", F.col("_total_q") * F.col("n") / F.col("_total_n"))
    area = c.agg((F.sum(F.col("qini") - F.col("random")) / F.first("_total_n")).alias("area"))
    return c.crossJoin(area).select(*UNIT, F.col("n").cast("bigint").alias("position"), "uplift_t", "qini",
                                    "random", "area")
