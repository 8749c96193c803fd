"""The running season: how full stadiums will be, how matches will end and what the table will look like.

Models learn from the completed seasons in ``matches``. What a forecast knows of a fixture is its
odds, the stadium, and what both clubs did in matches that kicked off earlier, those of the running season included.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sequences import sequence_context
from tidemark.plans.common import club_rows, current_matches
from tidemark.session import feed_table_dir, work_dir
from tidemark.sources.current import latest_per_key
from tidemark.sources.tables import load

LAST = 10               # matches that a club is known by
USUAL = {"form": 1.35, "fill": 0.5}     # stands in where a club has no earlier match
SIZE_BANDS = [(20_000, "small"), (45_000, "medium")]
OUTCOMES = ["home", "draw", "away"]
CROWD_FEATURES = ["usual_fill", "last_fill", "home_form", "away_form", "size"]
RESULT_FEATURES = ["home_form", "away_form"]


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current matches and the running season's current fixtures in one table; ``fixture_id`` is null for matches."""
    fixtures = latest_per_key(load(spark, data_dir, "season_fixtures"), ["fixture_id"], "updated_at")
    past = current_matches(spark, data_dir).withColumn("fixture_id", F.lit(None).cast("long"))
    return past.unionByName(fixtures.withColumn("match_id", -1 - F.col("fixture_id")), allowMissingColumns=True)


def with_history(all_games: DataFrame, clubs: DataFrame) -> DataFrame:
    """Adds what was known before each kickoff: form of both sides (mean points), how full the home
    stadium usually and last was, and its size."""
    capacity = clubs.select(F.col("club_id").alias("home_club_id"), F.col("stadium_capacity").cast("double").alias("capacity"))
    played = F.col("status") == "played"
    all_games = all_games.join(capacity, "home_club_id", "left").withColumn(
        "fill", F.when(played & (F.col("attendance") >= 0), F.try_divide("attendance", "capacity")))
    sides = club_rows(all_games).join(all_games.select("match_id", "fill"), "match_id")
    # matches that start together don't know of each other
    some = lambda value: F.when(F.size(value) > 0, value)
    stops = sides.groupBy("club_id", "kickoff").agg(
        some(F.sort_array(F.collect_list(F.when(played, F.col("points").cast("double"))))).alias("form"),
        some(F.sort_array(F.collect_list(F.when(F.col("is_home"), F.col("fill"))))).alias("fill"))
    known = sequence_context(stops, "club_id", ["kickoff"], tails=["form", "fill"], n=LAST)
    mean = lambda values: F.try_divide(F.aggregate(values, F.lit(0.0), lambda a, x: a + x), F.size(values))
    form, fill = F.flatten("tail_form"), F.flatten("tail_fill")
    known = known.select("club_id", "kickoff", F.coalesce(mean(form), F.lit(USUAL["form"])).alias("form"), mean(fill).alias("usual_fill"),
                         F.try_element_at(fill, F.lit(-1)).alias("last_fill"))
    home = known.select(F.col("club_id").alias("home_club_id"), "kickoff", F.col("form").alias("home_form"), "usual_fill", "last_fill")
    away = known.select(F.col("club_id").alias("away_club_id"), "kickoff", F.col("form").alias("away_form"))
    return (all_games.join(home, ["home_club_id", "kickoff"]).join(away, ["away_club_id", "kickoff"])
            .withColumn("size", F.log10(F.greatest("capacity", F.lit(1.0)))))


def _fit(rows: DataFrame, features: list[str], estimator) -> PipelineModel | None:
    ready = rows.dropna(subset=[*features, estimator.getLabelCol()])
    return None if ready.isEmpty() else Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), estimator]).fit(ready)


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected attendance of every match of the running season, between an empty and a full stadium.

    Also writes what drives attendance per stadium size: the change in fill, in percentage points of
    capacity, that goes with a typical difference in each feature.
    """
    work_dir(spark)
    rows = with_history(games(spark, data_dir), load(spark, data_dir, "clubs"))
    # a club without an attendance so far is expected to fill its stadium as clubs usually did in completed seasons
    past_fill = rows.filter("fixture_id is null").agg(F.coalesce(F.avg("fill"), F.lit(USUAL["fill"]))).first()[0]
    rows = rows.na.fill(past_fill, ["usual_fill", "last_fill"]).checkpoint()
    past, fixtures = rows.filter("fixture_id is null and fill is not null"), rows.filter("fixture_id is not null")
    model = _fit(past, CROWD_FEATURES, LinearRegression(labelCol="fill", predictionCol="predicted_fill", regParam=1e-4))
    forecast = model.transform(fixtures.na.fill(0.0, ["size"])) if model else fixtures.withColumn("predicted_fill", F.col("usual_fill"))
    crowd_drivers(past).write.mode("overwrite").parquet(feed_table_dir(spark, "attendance_drivers", data_dir))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("predicted_fill")))
    actual = F.when(F.col("status") == "played", F.col("attendance"))
    return forecast.select("fixture_id", "home_club_id", "kickoff", "status", (share * F.col("capacity")).alias("predicted"), actual.alias("actual"))


def crowd_drivers(past: DataFrame) -> DataFrame:
    """Per stadium size band and feature: slope of fill on the feature times the feature's standard deviation."""
    band = F.lit("large")
    for most, name in reversed(SIZE_BANDS):
        band = F.when(F.col("capacity") < most, name).otherwise(band)
    each = past.select(band.alias("band"), "fill", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CROWD_FEATURES])))
    return each.groupBy("band", "feature").agg(F.count("*").alias("matches"), (100 * F.regr_slope("fill", "value") * F.stddev_pop("value")).alias("effect_points"))


def implied_chances() -> list[Column]:
    """Chances of each outcome by the bookmaker's odds without the margin; null without complete odds."""
    inverse = [F.when(F.col(f"odds_{o}") > 0, 1 / F.col(f"odds_{o}")) for o in OUTCOMES]
    return [i / (inverse[0] + inverse[1] + inverse[2]) for i in inverse]


def fixture_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of a home win, draw and away win for every match of the running season, and expected points.

    Fixtures with odds take the chances that these imply, others those of past matches between clubs of such form.
    Also writes the projected final table of each competition.
    """
    work_dir(spark)
    rows = with_history(games(spark, data_dir), load(spark, data_dir, "clubs")).checkpoint()
    scored = (F.col("status") == "played") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    outcome = F.when(scored, F.when(F.col("home_goals") > F.col("away_goals"), 0.0).when(F.col("home_goals") == F.col("away_goals"), 1.0).otherwise(2.0))
    past, fixtures = rows.filter("fixture_id is null").withColumn("outcome", outcome), rows.filter("fixture_id is not null")
    # an outcome that never happened has no chance to learn from
    complete = past.select("outcome").dropna().distinct().count() == len(OUTCOMES)
    model = _fit(past, RESULT_FEATURES, LogisticRegression(labelCol="outcome", family="multinomial", regParam=1e-3)) if complete else None
    learned = vector_to_array("probability") if model else F.array(*[F.lit(1 / 3)] * 3)
    forecast = (model.transform(fixtures) if model else fixtures).select(
        "*", *[F.coalesce(odds, learned[i]).alias(f"p_{OUTCOMES[i]}") for i, odds in enumerate(implied_chances())])
    forecast = forecast.withColumns({"home_points": 3 * F.col("p_home") + F.col("p_draw"), "away_points": 3 * F.col("p_away") + F.col("p_draw")}).checkpoint()
    projected_table(forecast, scored).write.mode("overwrite").parquet(feed_table_dir(spark, "projected_table", data_dir))
    return forecast.select("fixture_id", "competition", "matchday", "home_club_id", "away_club_id", "status", *[f"p_{o}" for o in OUTCOMES],
                           "home_points", "away_points")


def projected_table(forecast: DataFrame, scored: Column) -> DataFrame:
    """Per competition and club: points won, points expected from matches yet to be played, and their sum."""
    won = lambda mine, other: F.when(F.col(mine) > F.col(other), 3).when(F.col(mine) == F.col(other), 1).otherwise(0)
    sides = F.array(*[F.struct(F.col(f"{a}_club_id").alias("club_id"), F.when(scored, won(f"{a}_goals", f"{b}_goals")).otherwise(0).alias("won"),
                               F.when(scored, 0.0).otherwise(F.col(f"{a}_points")).alias("expected")) for a, b in (("home", "away"), ("away", "home"))])
    return (forecast.select("competition", F.inline(sides)).groupBy("competition", "club_id")
            .agg(F.sum("won").alias("won"), F.sum("expected").alias("expected"), (F.sum("won") + F.sum("expected")).alias("projected")))
