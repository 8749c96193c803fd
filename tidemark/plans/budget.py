"""Squad budget jobs: saturating response curves of goal contribution on squad value per position
group, their marginal returns, the best split of a budget across groups, and how far clubs'
actual mixes are from the best one.

Curve fitting evaluates a fixed parameter grid in two aggregates (least-squares scale, then the
squared error) over the rows crossed with the broadcast grid; allocation enumerates whole-million
splits, whose number depends only on the budget, not on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.common import club_rows, played_matches
from tidemark.sources.tables import load

# Parameter grid of the saturating curve beta * x^a / (k^a + x^a), x in millions.
SHAPES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0]
HALF_POINTS = [5.0, 10.0, 20.0, 40.0, 80.0, 160.0]
GROUPS = ["GK", "DEF", "MID", "FWD"]
BUDGETS = [50, 100, 200]
SPEND_STEP, SPEND_MAX = 5, 200
PLATEAU_SHARE = 0.01
TIE = 1e-12


def hill(x, a, k, beta=None) -> F.Column:
    h = F.pow(x, a) / (F.pow(k, a) + F.pow(x, a))
    return h if beta is None else beta * h


def fitted_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = load(spark, data_dir, "squad_values").where(F.col("squad_value").isNotNull()).select(
        "position_group", (F.col("squad_value").cast("double") / 1e6).alias("x"), F.col("goal_contribution").alias("y"))
    grid = spark.createDataFrame([(a, k) for a in SHAPES for k in HALF_POINTS], "a double, k double")
    rows = sv.crossJoin(F.broadcast(grid)).withColumn("h", hill(F.col("x"), F.col("a"), F.col("k")))
    beta = rows.groupBy("position_group", "a", "k").agg(
        (F.sum(F.col("h") * F.col("y")) / F.sum(F.col("h") * F.col("h"))).alias("beta"),
        F.count(F.lit(1)).alias("n"))
    sse = rows.join(beta, ["position_group", "a", "k"]).groupBy("position_group", "a", "k", "beta", "n").agg(
        F.sum((F.col("y") - F.col("beta") * F.col("h")) ** 2).alias("sse"))
    best = sse.groupBy("position_group").agg(
        F.min(F.struct("sse", "a", "k", "beta", "n")).alias("b"))
    return best.select("position_group", F.col("b.n").cast("bigint").alias("n"), F.col("b.a").alias("a"),
                       F.col("b.k").alias("k"), F.col("b.beta").alias("beta"), F.col("b.sse").alias("sse"),
                       F.sqrt(F.col("b.sse") / F.col("b.n")).alias("rmse"))


def fit_hill_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position group, the grid point of the saturating curve with the least squared error."""
    return fitted_curves(spark, data_dir)


def response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response, marginal return and plateau point of each group's curve over spends 0..200 million."""
    c = fitted_curves(spark, data_dir)
    xs = spark.createDataFrame([(float(x),) for x in range(0, SPEND_MAX + 1, SPEND_STEP)], "spend double")
    g = c.crossJoin(F.broadcast(xs))
    x, a, k, b = F.col("spend"), F.col("a"), F.col("k"), F.col("beta")
    marginal = F.when(x > 0, b * a * F.pow(k, a) * F.pow(x, a - 1) / F.pow(F.pow(k, a) + F.pow(x, a), 2)).otherwise(
        F.when(a > 1, F.lit(0.0)).when(a == 1, b / k))
    g = g.withColumn("response", hill(x, a, k, b)).withColumn("marginal", marginal)
    w = Window.partitionBy("position_group")
    peak = F.max(F.struct(F.col("marginal"), (-F.col("spend")).alias("ns"))).over(w)
    g = g.withColumn("_peak_x", -peak["ns"]).withColumn("_top", F.max("marginal").over(w))
    plateau = F.min(F.when((F.col("spend") > F.col("_peak_x")) & (F.col("marginal") < PLATEAU_SHARE * F.col("_top")),
                           F.col("spend"))).over(w)
    return g.withColumn("plateau", plateau).select("position_group", "spend", "response", "marginal", "plateau")


def _allocations(spark: SparkSession, budget: int) -> DataFrame:
    """Every split of ``budget`` whole millions over the four groups (GK, DEF, MID, FWD)."""
    b = F.lit(budget)
    base = spark.range(1).select(F.explode(F.sequence(F.lit(0), b)).alias("GK"))
    base = base.select("GK", F.explode(F.sequence(F.lit(0), b - F.col("GK"))).alias("DEF"))
    base = base.select("GK", "DEF", F.explode(F.sequence(F.lit(0), b - F.col("GK") - F.col("DEF"))).alias("MID"))
    return base.withColumn("FWD", b - F.col("GK") - F.col("DEF") - F.col("MID")).withColumn("budget", b)


def allocate_budget(spark: SparkSession, data_dir: str, budgets=tuple(BUDGETS)) -> DataFrame:
    """Best whole-million split of each budget over position groups under the fitted curves.

    Among totals within 1e-12 of the best, more spend on GK, then DEF, then MID, then FWD wins.
    """
    curves = {r.position_group: r for r in fitted_curves(spark, data_dir).collect()}
    allocs = None
    for bgt in budgets:
        part = _allocations(spark, bgt)
        allocs = part if allocs is None else allocs.unionByName(part)
    total = F.lit(0.0)
    for g in GROUPS:
        c = curves.get(g)
        if c is not None:
            total = total + hill(F.col(g).cast("double"), F.lit(c.a), F.lit(c.k), F.lit(c.beta))
    allocs = allocs.withColumn("total", total)
    best = allocs.groupBy("budget").agg(F.max("total").alias("_best"))
    near = allocs.join(best, "budget").where(F.col("total") >= F.col("_best") - TIE)
    pick = near.groupBy("budget").agg(F.max(F.struct(*GROUPS, "total")).alias("p"))
    rows = []
    for g in GROUPS:
        c = curves.get(g)
        resp = hill(F.col(f"p.{g}").cast("double"), F.lit(c.a), F.lit(c.k), F.lit(c.beta)) if c else F.lit(None)
        rows.append(F.struct(F.lit(g).alias("position_group"), F.col(f"p.{g}").cast("double").alias("spend"),
                             resp.cast("double").alias("response")))
    out = pick.select("budget", F.col("p.total").alias("total"), F.inline(F.array(*rows)))
    present = spark.createDataFrame([(g,) for g in GROUPS if g in curves], "position_group string")
    out = out.join(F.broadcast(present), "position_group")
    return out.select(F.col("budget").cast("double"), "position_group", "spend", "response",
                      (F.col("spend") / F.col("budget")).alias("share"), "total")


def allocation_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each club season's squad mix is from the best mix at its own budget, the response
    lost, and whether clubs closer to the best mix earned more points per match.

    The best response for every whole-million budget up to the largest club budget comes from a
    max-plus convolution over the groups (one join and aggregate per group over the budget grid,
    whose size depends on the budget range, not on the rows); each club season then looks up its
    own budget. distance = half the sum of absolute differences between actual and best shares.
    """
    curves = {r.position_group: r for r in fitted_curves(spark, data_dir).collect()}
    groups = [g for g in GROUPS if g in curves]
    sv = load(spark, data_dir, "squad_values").where(F.col("squad_value").isNotNull())
    actual = sv.groupBy("club_id", "competition", "season").agg(
        F.map_from_entries(F.collect_list(F.struct("position_group", (F.col("squad_value").cast("double") / 1e6)
                                                    .alias("v")))).alias("have"),
        (F.sum("squad_value").cast("double") / 1e6).alias("budget_m"))
    top = actual.agg(F.max("budget_m")).collect()[0][0]
    max_budget = int(round(top)) if top is not None else 0
    grid = spark.range(0, max_budget + 1).select(F.col("id").cast("int").alias("x"))
    best = None
    for g in groups:
        c = curves[g]
        f = grid.select("x", hill(F.col("x").cast("double"), F.lit(c.a), F.lit(c.k), F.lit(c.beta)).alias("r"))
        if best is None:
            best = f.select(F.col("x").alias("s"), F.col("r").alias("v"), F.array(F.col("x")).alias("mix"))
            continue
        j = best.join(F.broadcast(f), F.col("s") + F.col("x") <= max_budget).select(
            (F.col("s") + F.col("x")).alias("s"), (F.col("v") + F.col("r")).alias("v"),
            F.concat("mix", F.array(F.col("x"))).alias("mix"))
        best = j.groupBy("s").agg(F.max(F.struct("v", "mix")).alias("b")).select(
            "s", F.col("b.v").alias("v"), F.col("b.mix").alias("mix"))
    resp = F.lit(0.0)
    for g in groups:
        c = curves[g]
        resp = resp + F.coalesce(hill(F.col("have")[g], F.lit(c.a), F.lit(c.k), F.lit(c.beta)), F.lit(0.0))
    actual = actual.withColumn("actual_response", resp).withColumn("s", F.round("budget_m").cast("int"))
    j = actual.join(best, "s", "left") if best is not None else actual.withColumn("v", F.lit(None).cast("double"))
    dist = F.lit(0.0)
    for i, g in enumerate(groups):
        have = F.try_divide(F.coalesce(F.col("have")[g], F.lit(0.0)), F.col("budget_m"))
        opt = F.col("mix")[i].cast("double") / F.greatest(F.col("s"), F.lit(1))
        dist = dist + F.abs(have - opt)
    j = j.withColumn("distance", dist / 2).withColumn("response_lost", F.col("v") - F.col("actual_response"))
    ppg = club_rows(played_matches(spark, data_dir)).groupBy("club_id", "competition", "season").agg(
        F.avg("points").alias("ppg"))
    j = j.join(ppg, ["club_id", "competition", "season"], "left")
    corr = j.agg(F.corr("distance", "ppg").alias("distance_ppg_corr"))
    return j.crossJoin(corr).select("club_id", "competition", "season", "budget_m", "actual_response",
                                    F.col("v").alias("optimal_response"), "response_lost", "distance", "ppg",
                                    "distance_ppg_corr")


# ---------------------------------------------------------------- DuckDB statements of the results

_GRID_ROWS = ", ".join(f"({a}, {k})" for a in SHAPES for k in HALF_POINTS)
_FIT_SQL = f"""
g(a, k) AS (VALUES {_GRID_ROWS}),
r AS (SELECT position_group, squad_value::DOUBLE / 1e6 AS x, goal_contribution AS y FROM squad_values
      WHERE squad_value IS NOT NULL),
h AS (SELECT r.*, g.a, g.k, pow(x, a) / (pow(k, a) + pow(x, a)) AS h FROM r, g),
b AS (SELECT position_group, a, k, sum(h * y) / sum(h * h) AS beta, count(*) AS n FROM h GROUP BY 1, 2, 3),
e AS (SELECT h.position_group, h.a, h.k, b.beta, b.n, sum((y - b.beta * h) ^ 2) AS sse
      FROM h JOIN b USING (position_group, a, k) GROUP BY 1, 2, 3, 4, 5),
fit AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY position_group ORDER BY sse, a, k) AS rn
                                    FROM e) WHERE rn = 1)"""

FIT_HILL_CURVES_SQL = f"""
WITH {_FIT_SQL}
SELECT position_group, n::BIGINT AS n, a, k, beta, sse, sqrt(sse / n) AS rmse FROM fit"""

RESPONSE_CURVES_SQL = f"""
WITH {_FIT_SQL},
x AS (SELECT unnest(range(0, 201, 5))::DOUBLE AS spend),
c AS (SELECT f.position_group, x.spend, beta * pow(spend, a) / (pow(k, a) + pow(spend, a)) AS response,
             CASE WHEN spend > 0 THEN beta * a * pow(k, a) * pow(spend, a - 1) / pow(pow(k, a) + pow(spend, a), 2)
                  WHEN a > 1 THEN 0.0 WHEN a = 1 THEN beta / k END AS marginal
      FROM fit f, x),
p AS (SELECT position_group, arg_max(spend, (marginal, -spend)) AS peak_x, max(marginal) AS top FROM c
      WHERE marginal IS NOT NULL GROUP BY 1),
pl AS (SELECT c.position_group, min(spend) FILTER (WHERE spend > peak_x AND marginal < 0.01 * top) AS plateau
       FROM c JOIN p USING (position_group) GROUP BY 1)
SELECT position_group, spend, response, marginal, plateau FROM c JOIN pl USING (position_group)"""

ALLOCATE_BUDGET_SQL = f"""
WITH {_FIT_SQL},
bud AS (SELECT unnest([50, 100, 200]) AS budget),
al AS (SELECT budget, gk, def, mid, budget - gk - def - mid AS fwd FROM bud,
         LATERAL (SELECT unnest(range(0, budget + 1)) AS gk) t1,
         LATERAL (SELECT unnest(range(0, budget - gk + 1)) AS def) t2,
         LATERAL (SELECT unnest(range(0, budget - gk - def + 1)) AS mid) t3),
cv AS (SELECT max(a) FILTER (WHERE position_group = 'GK') AS a1, max(k) FILTER (WHERE position_group = 'GK') AS k1,
              max(beta) FILTER (WHERE position_group = 'GK') AS b1,
              max(a) FILTER (WHERE position_group = 'DEF') AS a2, max(k) FILTER (WHERE position_group = 'DEF') AS k2,
              max(beta) FILTER (WHERE position_group = 'DEF') AS b2,
              max(a) FILTER (WHERE position_group = 'MID') AS a3, max(k) FILTER (WHERE position_group = 'MID') AS k3,
              max(beta) FILTER (WHERE position_group = 'MID') AS b3,
              max(a) FILTER (WHERE position_group = 'FWD') AS a4, max(k) FILTER (WHERE position_group = 'FWD') AS k4,
              max(beta) FILTER (WHERE position_group = 'FWD') AS b4 FROM fit),
t AS (SELECT al.*, b1 * pow(gk, a1) / (pow(k1, a1) + pow(gk, a1)) AS r1, b2 * pow(def, a2) / (pow(k2, a2) + pow(def, a2)) AS r2,
             b3 * pow(mid, a3) / (pow(k3, a3) + pow(mid, a3)) AS r3, b4 * pow(fwd, a4) / (pow(k4, a4) + pow(fwd, a4)) AS r4
      FROM al, cv),
t2 AS (SELECT *, r1 + r2 + r3 + r4 AS total FROM t),
m AS (SELECT budget, max(total) AS best FROM t2 GROUP BY 1),
pick AS (SELECT * EXCLUDE (rn) FROM (
           SELECT t2.*, row_number() OVER (PARTITION BY t2.budget ORDER BY gk DESC, def DESC, mid DESC, fwd DESC) AS rn
           FROM t2 JOIN m USING (budget) WHERE total >= best - 1e-12) WHERE rn = 1)
SELECT budget::DOUBLE AS budget, 'GK' AS position_group, gk::DOUBLE AS spend, r1 AS response, gk / budget AS share, total FROM pick
UNION ALL SELECT budget, 'DEF', def, r2, def / budget, total FROM pick
UNION ALL SELECT budget, 'MID', mid, r3, mid / budget, total FROM pick
UNION ALL SELECT budget, 'FWD', fwd, r4, fwd / budget, total FROM pick"""
