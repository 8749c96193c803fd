import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tidemark.functions.columns import per_exposure
from tidemark.operators.tuning import grid_search
from tidemark.sources.tables import stack_periods


def test_grid_search_uses_season_folds(spark):
    rows = [(f"{2014 + i % 6}-{(15 + i % 6) % 100:02d}", float(i % 10), int(i % 10 > 4)) for i in range(120)]
    df = spark.createDataFrame(rows, "season string, x double, y int").withColumn("y", F.col("y").cast("double"))
    lr = LogisticRegression(labelCol="y", featuresCol="f")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["x"], outputCol="f"), lr])
    model, scores = grid_search(pipe, lr, {"regParam": [0.0, 10.0]}, df,
                                BinaryClassificationEvaluator(labelCol="y"), folds=3)
    assert len(scores) == 2 and all(0 <= s <= 1 for _, s in scores)
    assert model.transform(df).count() == 120


def test_stack_periods_and_rates(spark):
    a = spark.createDataFrame([(1, 10.0)], "id int, goals double")
    b = spark.createDataFrame([(2, 5.0, 180.0)], "id int, goals double, minutes double")
    s = stack_periods({"2019-20": a, "2020-21": b})
    got = {r.id: r for r in s.withColumn("per90", per_exposure("goals", "minutes")).collect()}
    assert got[1].season == "2019-20" and got[1].minutes is None and got[1].per90 is None
    assert got[2].per90 == pytest.approx(2.5)


def test_sequence_context_across_partitions(spark):
    from tidemark.operators.sequences import sequence_context
    import random
    rnd = random.Random(4)
    # one hot key with most rows, a few small keys; some values missing
    rows = [(1 if i < 300 else 2 + i % 5, i, None if rnd.random() < 0.3 else float(i)) for i in range(340)]
    df = spark.createDataFrame(rows, "k int, t int, v double")
    got = {r.t: r for r in sequence_context(df, "k", ["t"], lags=["t"], tails=["v"], n=3, partitions=9).collect()}
    by_key = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        prev = by_key.setdefault(k, [])
        earlier = [x for _, x in prev if x is not None]
        assert got[t].prev_t == (prev[-1][0] if prev else None)
        assert list(got[t].tail_v) == earlier[-3:]
        prev.append((t, v))


def test_global_ranks_and_running_sums(spark):
    from tidemark.operators.ranking import average_rank, global_row_number, global_running_sum
    vals = [(i, float(i % 13)) for i in range(200)]
    df = spark.createDataFrame(vals, "id int, x double").repartition(7)
    got = {r.id: r.rank for r in global_row_number(df, [F.col("x").desc(), F.col("id")]).collect()}
    order = sorted(vals, key=lambda v: (-v[1], v[0]))
    assert got == {v[0]: i + 1 for i, v in enumerate(order)}
    mid = {r.id: r.r for r in average_rank(df, [], "x", "r").collect()}
    xs = sorted(v[1] for v in vals)
    for i, x in vals:
        less, eq = sum(1 for y in xs if y < x), sum(1 for y in xs if y == x)
        assert mid[i] == pytest.approx(less + (eq + 1) / 2)
    cum = {r.id: r.cum_x for r in global_running_sum(df, [F.col("id")], ["x"]).collect()}
    run = 0.0
    for i, x in sorted(vals):
        run += x
        assert cum[i] == pytest.approx(run)
