"""Will a young player repay what they cost? Lifetime value forecast from the first three seasons."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import season_index
from tidemark.operators.tuning import grid_search
from tidemark.plans.careers import VALUE_PER_WIN, acquisition, ltv_training_set, season_sums, with_age
from tidemark.session import run_dir, work_dir

HELD_OUT_FROM = "2018-19"
AGES = (1, 2, 3)
FEATURES = [f"{name}_a{age}" for age in AGES for name in ("min", "ws")] + ["active", "last_rate"]
PENALTIES = {"regParam": [0.0, 0.1, 1.0], "elasticNetParam": [0.0, 0.5]}


def early_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every player whose third season lies within the panel; later seasons change none of them."""
    seasons = with_age(season_sums(spark, data_dir))
    last = seasons.agg(F.max("season").alias("last"))

    def at(age: int, column: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("age") == age, F.col(column))), F.lit(0)).cast("double")

    early = seasons.groupBy("player_id", "cohort").agg(
        *[at(age, column).alias(f"{column}_a{age}") for age in AGES for column in ("min", "ws")],
        F.count_if(F.col("age") <= max(AGES)).cast("double").alias("active"))
    rate = F.when(F.col("min_a3") > 0, F.col("ws_a3") / F.col("min_a3") * 1000).otherwise(0.0)
    return (early.withColumn("last_rate", rate).crossJoin(F.broadcast(last))
            .filter(season_index(F.col("cohort")) + max(AGES) - 1 <= season_index(F.col("last"))).drop("last"))


def signing_payback_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: predicted career value, whether the cohort was held out of training, cost and their ratio.

    The model learns from complete careers of earlier cohorts; its penalty is chosen on cohorts that
    come later than those it was fitted on. The fitted model is saved below the work folder.
    """
    work_dir(spark)
    players = early_careers(spark, data_dir).checkpoint()
    complete = ltv_training_set(spark, data_dir).select("player_id", F.col("target").cast("double").alias("target")).dropna()
    train = players.join(complete, "player_id").filter(F.col("cohort") < HELD_OUT_FROM).checkpoint()
    if train.isEmpty():
        predicted = players.withColumn("predicted_ltv", F.lit(None).cast("double"))
    else:
        regression = LinearRegression(labelCol="target", predictionCol="predicted_ltv")
        pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression])
        error = RegressionEvaluator(labelCol="target", predictionCol="predicted_ltv", metricName="rmse")
        model, _ = grid_search(pipeline, regression, PENALTIES, train, error, folds=2, season="cohort")
        model.save(os.path.join(run_dir(spark, "signing-payback"), "model"))
        predicted = model.transform(players)
    cost = acquisition(spark, data_dir).select("player_id", "cac")
    value = F.col("predicted_ltv") * VALUE_PER_WIN
    return (predicted.join(cost, "player_id", "left")
            .select("player_id", "cohort", (F.col("cohort") >= HELD_OUT_FROM).alias("held_out"), "predicted_ltv", "cac",
                    F.when(F.col("cac") != 0, value / F.col("cac").cast("double")).alias("ratio")))
