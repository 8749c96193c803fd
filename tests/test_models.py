import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tidemark.operators.explain import shapley_contributions
from tidemark.plans import models


def test_shapley_contributions_are_additive(spark):
    rows = [(i, float(i % 7), float((i * 3) % 5), float(i % 2), float(i % 7) * 2 + (i % 2) * 3) for i in range(80)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, y double")
    asm = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features")
    model = GBTRegressor(labelCol="y", maxIter=10, maxDepth=3, seed=1).fit(asm.transform(df))
    base = {"a": 3.0, "b": 2.0, "c": 0.5}
    contrib = shapley_contributions(model, df.select("id", "a", "b", "c"), "id", ["a", "b", "c"], base,
                                    F.col("prediction"), asm.transform)
    total = {r.id: r.s for r in contrib.groupBy("id").agg(F.sum("contribution").alias("s")).collect()}
    pred = {r.id: r.prediction for r in model.transform(asm.transform(df)).collect()}
    f_base = model.transform(asm.transform(spark.createDataFrame([(3.0, 2.0, 0.5)], "a double, b double, c double")))
    fb = f_base.collect()[0].prediction
    for i in pred:
        assert total[i] == pytest.approx(pred[i] - fb, abs=1e-9)


def test_churn_scores_are_probabilities(spark, sf001):
    rows = models.churn_risk_scoring(spark, sf001).collect()
    assert all(0 <= r.churn_probability <= 1 for r in rows)
    assert all(r.reasons is None or len(r.reasons) <= 3 for r in rows)


def test_saved_model_scores_like_fitted(spark, sf001):
    saved = {r.player_id: r.churn_probability for r in models.score_saved_model(spark, sf001).collect()}
    fresh = {r.player_id: r.churn_probability for r in models.churn_risk_scoring(spark, sf001).collect()}
    assert set(saved) == set(fresh)
    for k in saved:
        assert saved[k] == pytest.approx(fresh[k])


def test_adjusted_effects_shape(spark, sf001):
    rows = models.activation_adjusted_effects(spark, sf001).collect()
    assert [r.term for r in rows] in ([], ["intercept", "first_min", "first_usg", "first_age"])
