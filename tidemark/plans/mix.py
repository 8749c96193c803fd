"""Home-advantage mix model: a Bayesian linear regression of home goal difference on rest, travel,
weather, form and carried-over chance creation, its posterior predictive check and the split of
each prediction into additive factor contributions.

The posterior is conjugate (normal prior on the coefficients, noise variance plugged in from the
least-squares residuals), so one aggregate of X'X and X'y over all matches is the whole fit; only
the p x p matrices reach the driver, and predictions are Column expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequences import sequence_context
from tidemark.plans.common import club_rows
from tidemark.plans.markets import adstock_features, match_context_rows
from tidemark.session import work_dir

FACTORS = ["rest_diff", "travel_100km", "rain_mm", "temperature_c", "wind_kmh", "form_diff", "carry_diff"]
PRIOR_SD = 10.0
Z = 1.959964


def mix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played matches with the model's factors and the home goal difference (rows with gaps dropped)."""
    ctx = match_context_rows(spark, data_dir).where(
        (F.col("status") == "played") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    sides = club_rows(ctx).select("match_id", "club_id", "is_home", "kickoff",
                                  F.col("points").cast("double").alias("points"))
    sides = sequence_context(sides, "club_id", ["kickoff", "match_id"], tails=["points"], n=5)
    tail = F.col("tail_points")
    form = sides.select("match_id", "is_home", F.when(F.size(tail) > 0, F.aggregate(
        tail, F.lit(0.0), lambda a, x: a + x) / F.size(tail)).alias("form"))
    ad = adstock_features(spark, data_dir).select("match_id", "club_id", (F.col("adstock") - F.col("xg")).alias("carry"))
    hf = form.where("is_home").select("match_id", F.col("form").alias("hf"))
    af = form.where(~F.col("is_home")).select("match_id", F.col("form").alias("af"))
    hc = ad.select("match_id", F.col("club_id").alias("home_club_id"), F.col("carry").alias("hc"))
    ac = ad.select("match_id", F.col("club_id").alias("away_club_id"), F.col("carry").alias("ac"))
    j = (ctx.join(hf, "match_id", "left").join(af, "match_id", "left").join(hc, ["match_id", "home_club_id"], "left")
         .join(ac, ["match_id", "away_club_id"], "left"))
    out = j.select("match_id", (F.col("home_goals") - F.col("away_goals")).cast("double").alias("y"),
                   (F.col("home_rest") - F.col("away_rest")).cast("double").alias("rest_diff"),
                   (F.col("travel_km") / 100).alias("travel_100km"), "rain_mm", "temperature_c", "wind_kmh",
                   (F.col("hf") - F.col("af")).alias("form_diff"), (F.col("hc") - F.col("ac")).alias("carry_diff"))
    return out.dropna()


class MixModel:
    def __init__(self, names, mean, cov, sigma2, n):
        self.names, self.mean, self.cov, self.sigma2, self.n = names, mean, cov, sigma2, n

    def x(self, name: str) -> F.Column:
        return F.lit(1.0) if name == "intercept" else F.col(name)

    def predict(self) -> F.Column:
        return sum(F.lit(float(b)) * self.x(n) for b, n in zip(self.mean, self.names))

    def predictive_var(self) -> F.Column:
        """sigma^2 + x' S x as a Column (S the posterior covariance)."""
        terms = [F.lit(float(self.cov[i, j])) * self.x(a) * self.x(b)
                 for i, a in enumerate(self.names) for j, b in enumerate(self.names)]
        return F.lit(self.sigma2) + sum(terms)


def fit_mix(rows: DataFrame, prior_sd: float = PRIOR_SD) -> MixModel:
    names = ["intercept", *FACTORS]
    p = len(names)
    xs = [F.lit(1.0) if n == "intercept" else F.col(n) for n in names]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("y") * F.col("y")).alias("yy")]
    aggs += [F.sum(x * F.col("y")).alias(f"xy{i}") for i, x in enumerate(xs)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"xx{i}_{j}") for i in range(p) for j in range(i, p)]
    r = rows.agg(*aggs).collect()[0]
    n = int(r["n"])
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = r[f"xx{i}_{j}"] or 0.0
    xty = np.array([r[f"xy{i}"] or 0.0 for i in range(p)])
    ols = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    sse = (r["yy"] or 0.0) - 2 * ols @ xty + ols @ xtx @ ols
    sigma2 = max(sse / max(n - p, 1), 1e-9)
    prec = xtx / sigma2 + np.eye(p) / prior_sd ** 2
    cov = np.linalg.inv(prec)
    mean = cov @ (xty / sigma2)
    return MixModel(names, mean, cov, float(sigma2), n)


def _model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, MixModel]:
    work_dir(spark)
    rows = mix_rows(spark, data_dir).checkpoint()
    return rows, fit_mix(rows)


def home_advantage_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior mean, sd and 95% interval of each coefficient of the home goal-difference model."""
    _, m = _model(spark, data_dir)
    sd = np.sqrt(np.diag(m.cov))
    rows = [(n, float(b), float(s), float(b - Z * s), float(b + Z * s), m.n, m.sigma2)
            for n, b, s in zip(m.names, m.mean, sd)]
    return spark.createDataFrame(rows, "term string, mean double, sd double, lower double, upper double, "
                                       "matches long, noise_var double")


def mix_predictive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior predictive 95% interval per match, whether it covers the result, and the coverage."""
    rows, m = _model(spark, data_dir)
    mean, sd = m.predict(), F.sqrt(m.predictive_var())
    p = rows.select("match_id", "y", mean.alias("predicted"), (mean - Z * sd).alias("lower"),
                    (mean + Z * sd).alias("upper"))
    p = p.withColumn("covered", (F.col("y") >= F.col("lower")) & (F.col("y") <= F.col("upper")))
    cov = p.agg(F.avg(F.col("covered").cast("double")).alias("coverage"))
    return p.crossJoin(cov)


def mix_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's predicted home goal difference split into a baseline and one term per factor."""
    rows, m = _model(spark, data_dir)
    parts = F.array(*[F.struct(F.lit("baseline" if n == "intercept" else n).alias("factor"),
                               (F.lit(float(b)) * m.x(n)).alias("contribution")) for b, n in zip(m.mean, m.names)])
    return rows.select("match_id", m.predict().alias("predicted"), F.inline(parts)).select(
        "match_id", "factor", "contribution", "predicted")
