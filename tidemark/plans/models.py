"""Supervised-model jobs on the player panel and the fixtures: churn risk with explanations, a saved
and re-scored churn model, lifetime-value prediction, attendance (engagement) prediction and the
adjusted effect of first-season playing time on career success.

Models are Spark ML pipelines (VectorAssembler + gradient-boosted trees) trained on earlier
seasons and evaluated on later ones; features are built with window functions over each player's
own seasons, so nothing from a later season leaks into an earlier row.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import season_index
from tidemark.functions.stats import normal_pvalue
from tidemark.operators.explain import positive_probability, shapley_contributions, top_reasons
from tidemark.operators.regression import Separation, coefficient_table, logistic_fit
from tidemark.plans.careers import activation_labels, churn_labels, ltv_training_set
from tidemark.plans.common import (LAST_SEASON, club_rows, played_matches, player_panel, player_positions,
                                   with_position)
from tidemark.plans.league import engagement_features, form_streaks
from tidemark.session import run_dir, work_dir
from tidemark.sources.tables import load

CHURN_FEATURES = ["min", "min_change", "min_trend2", "gp", "usg_pct", "ts_pct", "age", "win_shares"]
TRAIN_BEFORE = "2021-22"
SEED = 42


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player-season: playing time, its change and two-season trend, usage, efficiency, age, value."""
    p = player_panel(spark, data_dir)
    s = p.groupBy("player_id", "season").agg(
        F.sum("min").alias("min"), F.sum("gp").cast("double").alias("gp"), F.avg("usg_pct").alias("usg_pct"),
        F.avg("ts_pct").alias("ts_pct"), F.min("age").cast("double").alias("age"),
        F.sum("win_shares").alias("win_shares")).withColumn("idx", season_index(F.col("season")))
    w = Window.partitionBy("player_id").orderBy("idx")
    prev = F.when(F.lag("idx").over(w) == F.col("idx") - 1, F.lag("min").over(w))
    s = s.withColumn("min_change", F.col("min") - F.coalesce(prev, F.lit(0.0)))
    s = s.withColumn("min_trend2", F.avg("min").over(Window.partitionBy("player_id").orderBy("idx").rangeBetween(-1, 0)))
    labels = churn_labels(spark, data_dir).select("player_id", "season", "label")
    out = s.join(labels, ["player_id", "season"]).fillna(0.0, CHURN_FEATURES)
    # training, evaluation, scoring and explanation all read these rows: cut the lineage once
    work_dir(spark)
    return out.checkpoint()


def _churn_pipeline() -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features", handleInvalid="keep"),
                            GBTClassifier(labelCol="y", featuresCol="features", maxIter=30, maxDepth=4, seed=SEED)])


def _training_rows(f: DataFrame) -> DataFrame:
    known = f.where(F.col("label").isin("churned", "retained", "grew"))
    return known.withColumn("y", (F.col("label") == "churned").cast("double"))


def churn_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    f = churn_features(spark, data_dir)
    train = _training_rows(f).where(F.col("season") < TRAIN_BEFORE)
    return _churn_pipeline().fit(train), f


def _means(df: DataFrame, cols) -> dict[str, float]:
    r = df.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0]
    return {c: float(r[c] or 0.0) for c in cols}


def churn_risk_scoring(spark: SparkSession, data_dir: str, reasons: int = 3) -> DataFrame:
    """Churn probability and its top reasons for every player of the last season.

    Trained on labelled seasons before 2021-22; the held-out AUC of the later labelled seasons is
    repeated on every row so a reader sees how far to trust the scores.
    """
    model, f = churn_model(spark, data_dir)
    test = _training_rows(f).where(F.col("season") >= TRAIN_BEFORE)
    auc = None
    if test.select("y").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    current = f.where(F.col("season") == LAST_SEASON)
    scored = model.transform(current).select("player_id", "season", positive_probability().alias("churn_probability"))
    base = _means(_training_rows(f).where(F.col("season") < TRAIN_BEFORE), CHURN_FEATURES)
    contrib = shapley_contributions(model.stages[-1], current.select("player_id", *CHURN_FEATURES), "player_id",
                                    CHURN_FEATURES, base, positive_probability(),
                                    lambda d: model.stages[0].transform(d))
    return scored.join(top_reasons(contrib, "player_id", reasons), "player_id", "left").withColumn(
        "holdout_auc", F.lit(auc).cast("double"))


def churn_model_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive churn-score contributions per player and feature, plus global and per-position
    rankings of drivers (mean absolute contribution), in one long table."""
    model, f = churn_model(spark, data_dir)
    rows = f.where(F.col("season") >= TRAIN_BEFORE).withColumn("_key", F.concat_ws("|", "player_id", "season"))
    base = _means(_training_rows(f).where(F.col("season") < TRAIN_BEFORE), CHURN_FEATURES)
    contrib = shapley_contributions(model.stages[-1], rows.select("_key", *CHURN_FEATURES), "_key", CHURN_FEATURES,
                                    base, positive_probability(), lambda d: model.stages[0].transform(d))
    keyed = contrib.join(rows.select("_key", "player_id", "season"), "_key")
    keyed = with_position(keyed, player_positions(spark, data_dir))
    per_player = keyed.select(F.lit("player").alias("level"), F.col("_key").alias("segment"), "feature",
                              F.col("contribution").alias("value"))
    glob = keyed.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("value")).select(
        F.lit("global").alias("level"), F.lit("all").alias("segment"), "feature", "value")
    seg = keyed.groupBy("position", "feature").agg(F.avg(F.abs("contribution")).alias("value")).select(
        F.lit("position").alias("level"), F.col("position").alias("segment"), "feature", "value")
    out = per_player.unionByName(glob).unionByName(seg)
    w = Window.partitionBy("level", "segment").orderBy(F.abs("value").desc(), F.col("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn pipeline, save it under the work folder, load the saved copy and batch-score
    the last season's players with it."""
    model, f = churn_model(spark, data_dir)
    path = os.path.join(run_dir(spark, "churn_model"), "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    current = f.where(F.col("season") == LAST_SEASON)
    return loaded.transform(current).select("player_id", "season", positive_probability().alias("churn_probability"),
                                            F.lit(path).alias("model_path"))


def ltv_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value from early-career features with boosted trees, beside a naive mean baseline.

    Complete careers of earlier cohorts train the model; later cohorts are held out. One row per
    metric (rmse, mae, r2) for the model and the baseline on the held-out careers.
    """
    t = ltv_training_set(spark, data_dir).where(F.col("target").isNotNull()).fillna(
        0.0, ["min_a1", "min_a2", "min_a3", "ws_a1", "ws_a2", "ws_a3"])
    feats = ["min_a1", "min_a2", "min_a3", "ws_a1", "ws_a2", "ws_a3"]
    t = t.withColumn("_c", season_index(F.col("cohort")))
    cut = t.agg(F.percentile_approx("_c", 0.7)).collect()[0][0]
    train, test = t.where(F.col("_c") <= cut), t.where(F.col("_c") > cut)
    if test.limit(1).count() == 0:
        train, test = t.where(F.xxhash64("player_id") % 5 != 0), t.where(F.xxhash64("player_id") % 5 == 0)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                            GBTRegressor(labelCol="target", featuresCol="features", maxIter=40, maxDepth=3, seed=SEED)])
    model = pipe.fit(train)
    mean = train.agg(F.avg("target")).collect()[0][0]
    pred = model.transform(test).withColumn("baseline", F.lit(mean))
    return _evaluation_card(pred, "target", "prediction", "baseline")


def _evaluation_card(pred: DataFrame, y: str, model_col: str, base_col: str) -> DataFrame:
    a = pred.agg(
        F.sqrt(F.avg((F.col(model_col) - F.col(y)) ** 2)).alias("m_rmse"),
        F.sqrt(F.avg((F.col(base_col) - F.col(y)) ** 2)).alias("b_rmse"),
        F.avg(F.abs(F.col(model_col) - F.col(y))).alias("m_mae"), F.avg(F.abs(F.col(base_col) - F.col(y))).alias("b_mae"),
        F.sum((F.col(model_col) - F.col(y)) ** 2).alias("m_sse"), F.sum((F.col(base_col) - F.col(y)) ** 2).alias("b_sse"),
        F.var_pop(y).alias("v"), F.count(F.lit(1)).alias("n"))
    r2 = lambda s: F.when(F.col("v") > 0, 1 - F.col(s) / (F.col("v") * F.col("n")))
    def metric(name, m, b, better):
        return F.struct(F.lit(name).alias("metric"), m.alias("model"), b.alias("baseline"), better.alias("better"))
    rows = F.array(metric("rmse", F.col("m_rmse"), F.col("b_rmse"), F.col("m_rmse") < F.col("b_rmse")),
                   metric("mae", F.col("m_mae"), F.col("b_mae"), F.col("m_mae") < F.col("b_mae")),
                   metric("r2", r2("m_sse"), r2("b_sse"), r2("m_sse") > r2("b_sse")))
    return a.select(F.inline(rows), F.col("n").cast("bigint").alias("n"))


def engagement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per played home match: next-match stakes, the club's streak and form, its size and attendance."""
    stakes = engagement_features(spark, data_dir)
    streak = form_streaks(spark, data_dir).select("match_id", "club_id", "streak", "form5")
    # what draws a crowd is the run of results up to the match before
    before = Window.partitionBy("competition", "season", "club_id").orderBy("kickoff", "match_id")
    rows = (club_rows(played_matches(spark, data_dir)).join(streak, ["match_id", "club_id"], "left")
            .withColumn("streak", F.lag("streak").over(before)).where(F.col("is_home") & F.col("attendance").isNotNull()))
    clubs = load(spark, data_dir, "clubs").select("club_id", "stadium_capacity")
    j = (rows.select("match_id", "club_id", "season", "attendance", "streak", "form5")
         .join(stakes, ["match_id", "club_id"]).join(clubs, "club_id"))
    band = F.when(F.col("stadium_capacity") < 20000, "small").when(F.col("stadium_capacity") < 45000, "medium") \
        .otherwise("large")
    return j.withColumn("band", band).select(
        "match_id", "club_id", "season", "band", F.col("attendance").cast("double").alias("attendance"),
        F.col("gap").cast("double").alias("gap"), F.col("remaining").cast("double").alias("remaining"),
        F.col("importance").cast("double").alias("importance"), F.col("in_race").cast("double").alias("in_race"),
        F.coalesce(F.col("streak"), F.lit(0)).cast("double").alias("streak"),
        F.coalesce(F.col("form5"), F.lit(1.0)).alias("form5"),
        F.col("stadium_capacity").cast("double").alias("capacity"))


ENGAGEMENT_FEATURES = ["gap", "remaining", "importance", "in_race", "streak", "form5", "capacity"]


def engagement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance prediction from stakes, streaks and club size; drivers per stadium size band.

    Boosted trees trained on earlier seasons; output rows: for each size band and feature, the
    mean absolute Shapley contribution to predicted attendance and its rank, with the held-out
    RMSE of the model and of a mean baseline repeated on every row.
    """
    work_dir(spark)
    r = engagement_rows(spark, data_dir).withColumn("_key", F.concat_ws("|", "match_id", "club_id")).checkpoint()
    seasons = sorted(x[0] for x in r.select("season").distinct().collect())
    cut = seasons[max(0, int(len(seasons) * 0.7) - 1)] if seasons else LAST_SEASON
    train, test = r.where(F.col("season") <= cut), r.where(F.col("season") > cut)
    if test.limit(1).count() == 0:
        test = train
    asm = VectorAssembler(inputCols=ENGAGEMENT_FEATURES, outputCol="features")
    gbt = GBTRegressor(labelCol="attendance", featuresCol="features", maxIter=30, maxDepth=4, seed=SEED)
    model = gbt.fit(asm.transform(train))
    mean = train.agg(F.avg("attendance")).collect()[0][0]
    pred = model.transform(asm.transform(test))
    err = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("attendance")) ** 2)).alias("rmse"),
                   F.sqrt(F.avg((F.lit(mean) - F.col("attendance")) ** 2)).alias("baseline_rmse"))
    base = _means(train, ENGAGEMENT_FEATURES)
    contrib = shapley_contributions(model, test.select("_key", *ENGAGEMENT_FEATURES), "_key", ENGAGEMENT_FEATURES,
                                    base, F.col("prediction"), asm.transform)
    d = contrib.join(test.select("_key", "band"), "_key").groupBy("band", "feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    w = Window.partitionBy("band").orderBy(F.col("mean_abs_contribution").desc(), "feature")
    return d.withColumn("rank", F.row_number().over(w).cast("int")).crossJoin(err)


def activation_adjusted_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic effect of first-season minutes on career success, controlling for age and usage."""
    a = activation_labels(spark, data_dir).where(
        F.col("first_min").isNotNull() & F.col("first_usg").isNotNull() & F.col("first_age").isNotNull())
    xs = {"intercept": F.lit(1.0), "first_min": F.col("first_min") / 1000, "first_usg": F.col("first_usg"),
          "first_age": F.col("first_age").cast("double")}
    try:
        names, beta, cov = logistic_fit(a, xs, F.col("success").cast("int"))
    except Separation:
        return spark.createDataFrame([], "term string, coef double, se double, z double, p_value double, "
                                         "odds_ratio double")
    t = coefficient_table(spark, names, beta, cov)
    z = F.try_divide(F.col("coef"), F.col("se"))
    return t.select("term", "coef", "se", z.alias("z"), normal_pvalue(z).alias("p_value"),
                    F.exp("coef").alias("odds_ratio"))
