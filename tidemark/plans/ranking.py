"""Learning to rank players per season against award relevance.

A pairwise model: for every season, each player with relevance >= 1 is paired with every player
of lower relevance in that season, and a logistic regression without intercept learns which of
the two ranks higher from the difference of their season-scaled features, weighted by the gain
difference 2^rel_i - 2^rel_j. Pairs need one side in the award set, so they grow with the award
set times the season's players, not with the square of the season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.pairwise import fit_pairwise
from tidemark.operators.ranking import global_row_number, ndcg_at
from tidemark.operators.scaling import standardize
from tidemark.plans.careers import relevance
from tidemark.plans.common import player_panel
from tidemark.session import work_dir

RANK_FEATURES = ["minutes", "usg_pct", "ts_pct", "ast_pct", "reb_pct", "win_shares"]
HOLDOUT_SEASONS = 2


def ranking_items(spark: SparkSession, data_dir: str) -> DataFrame:
    p = player_panel(spark, data_dir)
    f = p.groupBy("player_id", "season").agg(
        F.coalesce(F.sum("min"), F.lit(0.0)).alias("minutes"), F.avg("usg_pct").alias("usg_pct"),
        F.avg("ts_pct").alias("ts_pct"), F.avg("ast_pct").alias("ast_pct"), F.avg("reb_pct").alias("reb_pct"),
        F.coalesce(F.sum("win_shares"), F.lit(0.0)).alias("win_shares"))
    f = f.fillna(0.0, RANK_FEATURES)
    r = relevance(spark, data_dir).select("player_id", "season", "relevance")
    z = standardize(f.join(r, ["player_id", "season"]), RANK_FEATURES, by=["season"])
    work_dir(spark)
    return z.checkpoint()


def learn_to_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank players per season with the pairwise model; NDCG@10 of that ranking per season."""
    items = ranking_items(spark, data_dir)
    zf = [f"z_{c}" for c in RANK_FEATURES]
    seasons = sorted(r[0] for r in items.select("season").distinct().collect())
    train_s = seasons[:-HOLDOUT_SEASONS] if len(seasons) > HOLDOUT_SEASONS else seasons
    tr = items.where(F.col("season").isin(train_s))
    coef = fit_pairwise(tr, "season", "relevance", zf)
    score = sum(F.lit(float(b)) * F.col(c) for b, c in zip(coef, zf))
    s = items.withColumn("score", score)
    # rank within season from one global order minus the season's offset: no season in one task
    ranked = global_row_number(s.select("season", "player_id", "score", "relevance"),
                               [F.col("season"), F.col("score").desc(), F.col("player_id")], "_g")
    sizes = s.groupBy("season").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("season", F.coalesce(F.sum("_n").over(
        Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    ranked = ranked.join(F.broadcast(offsets), "season").withColumn("rank", (F.col("_g") - F.col("_off")).cast("int"))
    nd = ndcg_at(s, ["season"], "score", "relevance", "player_id", ks=(10,)).select("season", F.col("ndcg").alias("ndcg10"))
    return ranked.join(nd, "season", "left").select(
        "season", "player_id", "score", "rank", "relevance",
        F.col("season").isin(train_s).alias("training_season"), "ndcg10")
