import numpy as np
from pyspark.sql import functions as F

from tidemark.operators.tuning import forward_folds
from tidemark.plans import lifetime
from tidemark.plans.careers import ltv_training_set


def test_no_fold_validates_on_earlier_seasons(spark):
    df = spark.createDataFrame([(f"20{i:02d}-{i + 1:02d}",) for i in range(10, 19)], "season string")
    folds = [tuple([r.season for r in part.orderBy("season").collect()] for part in fold) for fold in forward_folds(df)]
    assert len(folds) == 3 and all(train[-1] < later[0] for train, later in folds)
    assert sum((later for _, later in folds), []) == [r.season for r in df.orderBy("season").collect()][2:]


def test_forecast_beats_the_mean_on_held_out_players(spark, data_root):
    path = f"{data_root}/sf0.1"
    rows = lifetime.signing_payback_forecast(spark, path).toPandas()
    assert rows.player_id.is_unique and rows.predicted_ltv.notna().all()
    assert (rows.held_out == (rows.cohort >= "2018-19")).all()
    known = ltv_training_set(spark, path).select("player_id", F.col("target").cast("double")).toPandas()
    both = rows.merge(known, on="player_id")
    late, early = both[both.held_out], both[~both.held_out]
    error = lambda forecast: np.sqrt(((late.target - forecast) ** 2).mean())
    assert len(late) >= 20 and error(late.predicted_ltv) <= 0.6 * error(early.target.mean())


def test_later_seasons_change_no_feature(spark, data_root, tmp_path):
    path = f"{data_root}/sf0.01"
    panel = spark.read.parquet(f"{path}/player_seasons.parquet")
    panel.filter("season < '2020-21'").write.parquet(f"{tmp_path}/player_seasons.parquet")
    shorter = {r.player_id: r for r in lifetime.early_careers(spark, str(tmp_path)).collect()}
    whole = {r.player_id: r for r in lifetime.early_careers(spark, path).collect()}
    assert shorter and all(whole[p] == r for p, r in shorter.items())
