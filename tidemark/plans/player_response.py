"""Which players respond to a new coach? Each is compared with a closely matched player whose club kept its coach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import season_index
from tidemark.operators.matching import nearest_within
from tidemark.plans.common import PLAYER_PANEL_SQL, player_panel, player_positions, with_position
from tidemark.session import feed_table_dir, work_dir
from tidemark.sources.tables import load

MIN_MINUTES = 500
MEASURES = ["age", "usg_pct", "ts_pct", "value"]
CALIPER = 1.0


def main_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season with enough minutes: the club they played most for, and their value per 90 minutes there."""
    panel = player_panel(spark, data_dir).filter(F.col("min") >= MIN_MINUTES)
    row = F.struct("min", (-F.col("club_id")).alias("club"), "age", "usg_pct", "ts_pct", "win_shares")
    most = panel.groupBy("player_id", "season").agg(F.max(row).alias("m"))
    return most.select("player_id", "season", season_index(F.col("season")).alias("idx"), (-F.col("m.club")).alias("club_id"), F.col("m.min").alias("min"),
                       F.col("m.age").cast("double").alias("age"), "m.usg_pct", "m.ts_pct", (F.col("m.win_shares") * 90 / F.col("m.min")).alias("value"))


def response_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with a season before, in and after each season: change in value, whether their club changed its
    coach, and the measures of the season before as z-scores (z_age, ...) over all candidates of the season."""
    seasons = main_seasons(spark, data_dir)
    before = seasons.select("player_id", (F.col("idx") + 1).alias("idx"), *MEASURES)
    after = seasons.select("player_id", (F.col("idx") - 1).alias("idx"), F.col("value").alias("value_after"))
    changed = load(spark, data_dir, "coach_changes").select("club_id", "season").distinct().withColumn("treated", F.lit(True))
    rows = (seasons.select("player_id", "season", "idx", "club_id").join(before, ["player_id", "idx"]).join(after, ["player_id", "idx"])
            .dropna(subset=[*MEASURES, "value_after"]).join(changed, ["club_id", "season"], "left"))
    # seasons are few and large, so their means come from one aggregate instead of a window
    stats = rows.groupBy("season").agg(*[f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    z = [F.coalesce(F.try_divide(F.col(m) - F.col(f"mean_{m}"), F.col(f"sd_{m}")), F.lit(0.0)).alias(f"z_{m}") for m in MEASURES]
    return with_position(rows.join(stats, "season"), player_positions(spark, data_dir)).select(
        "player_id", "season", "position", F.coalesce("treated", F.lit(False)).alias("treated"), (F.col("value_after") - F.col("value")).alias("change"), *z)


def coached_player_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player whose club changed its coach: the matched control, their distance, and the effect on value.

    Also writes the mean effect per position and how alike both groups are on each measure once matched.
    """
    work_dir(spark)
    rows = response_candidates(spark, data_dir).checkpoint()
    treated, controls = rows.filter("treated"), rows.filter("not treated")
    near = nearest_within(treated, controls, ["season", "position"], [f"z_{m}" for m in MEASURES], "player_id", CALIPER)
    of_control = controls.select(F.col("player_id").alias("control"), "season", F.col("change").alias("control_change"),
                                 *[F.col(f"z_{m}").alias(f"control_{m}") for m in MEASURES])
    matched = (treated.join(near, ["player_id", "season", "position"], "left").join(of_control, ["control", "season"], "left")
               .withColumn("effect", F.col("change") - F.col("control_change")).checkpoint())
    report = matched.filter("effect is not null")
    by_position = report.groupBy("position").agg(F.count("*").alias("players"), F.avg("effect").alias("mean_effect"))
    balance = report.select(F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"z_{m}").alias("treated"), F.col(f"control_{m}").alias("control"))
                                               for m in MEASURES]))).groupBy("measure").agg(F.avg("treated").alias("treated"), F.avg("control").alias("control"))
    for name, table in (("effects", by_position), ("balance", balance)):
        table.coalesce(1).write.mode("overwrite").parquet(feed_table_dir(spark, f"player_response_{name}", data_dir))
    return matched.select("player_id", "season", "position", F.col("control").alias("control_id"), "distance", "change", "effect")


def peak_age_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """How value changes from one age to the next for players followed over both, added up per position.

    Following the same players keeps those who leave early from distorting the curve.
    """
    seasons = main_seasons(spark, data_dir).filter("value is not null")
    following = seasons.select("player_id", (F.col("idx") - 1).alias("idx"), F.col("value").alias("next_value"), F.col("min").alias("next_min"))
    pairs = with_position(seasons.filter("age is not null").join(following, ["player_id", "idx"]), player_positions(spark, data_dir))
    weight = 2 * F.col("min") * F.col("next_min") / (F.col("min") + F.col("next_min"))
    steps = pairs.groupBy("position", (F.col("age") + 1).cast("int").alias("age")).agg(
        F.count("*").alias("pairs"), (F.sum(weight * (F.col("next_value") - F.col("value"))) / F.sum(weight)).alias("step"))
    # one row per position and year of age
    position = Window.partitionBy("position")
    curve = steps.withColumn("curve", F.sum("step").over(position.orderBy("age")))
    best = F.row_number().over(position.orderBy(F.desc("curve"), "age")) == 1
    return curve.select("position", "age", "pairs", "step", "curve", (best & (F.col("curve") > 0)).alias("peak"))


_MAIN_SEASONS_SQL = f"""
{PLAYER_PANEL_SQL},
main AS (SELECT player_id, season, left(season, 4)::INT AS idx, club_id, min, age, usg_pct, ts_pct, win_shares * 90 / min AS value
         FROM panel WHERE min >= 500 QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY min DESC, club_id) = 1)"""

COACHED_PLAYER_RESPONSE_SQL = f"""
WITH {_MAIN_SEASONS_SQL},
cand AS (SELECT s.player_id, s.season, coalesce(p.position, 'Unknown') AS position, b.age, b.usg_pct, b.ts_pct, b.value, a.value - b.value AS change,
                EXISTS (SELECT 1 FROM coach_changes c WHERE c.club_id = s.club_id AND c.season = s.season) AS treated
         FROM main s JOIN main b ON b.player_id = s.player_id AND b.idx = s.idx - 1 JOIN main a ON a.player_id = s.player_id AND a.idx = s.idx + 1
         LEFT JOIN positions p ON p.player_id = s.player_id
         WHERE b.age IS NOT NULL AND b.usg_pct IS NOT NULL AND b.ts_pct IS NOT NULL AND b.value IS NOT NULL AND a.value IS NOT NULL),
z AS (SELECT *, [(age - avg(age) OVER s) / nullif(stddev_pop(age) OVER s, 0), (usg_pct - avg(usg_pct) OVER s) / nullif(stddev_pop(usg_pct) OVER s, 0),
                 (ts_pct - avg(ts_pct) OVER s) / nullif(stddev_pop(ts_pct) OVER s, 0), (value - avg(value) OVER s) / nullif(stddev_pop(value) OVER s, 0)] AS at
      FROM cand WINDOW s AS (PARTITION BY season)),
pairs AS (SELECT t.player_id, t.season, t.position, t.change, c.player_id AS control_id, c.change AS control_change,
                 sqrt(list_sum([(coalesce(x[1], 0) - coalesce(x[2], 0)) ^ 2 FOR x IN list_zip(t.at, c.at)])) AS distance
          FROM z t LEFT JOIN z c ON NOT c.treated AND c.season = t.season AND c.position = t.position WHERE t.treated
          QUALIFY row_number() OVER (PARTITION BY t.player_id, t.season ORDER BY distance, c.player_id) = 1)
SELECT player_id, season, position, CASE WHEN distance <= 1 THEN control_id END AS control_id, CASE WHEN distance <= 1 THEN distance END AS distance, change,
       CASE WHEN distance <= 1 THEN change - control_change END AS effect FROM pairs"""

PEAK_AGE_BY_POSITION_SQL = f"""
WITH {_MAIN_SEASONS_SQL},
pairs AS (SELECT coalesce(p.position, 'Unknown') AS position, (a.age + 1)::INT AS age, b.value - a.value AS change, 2 * a.min * b.min / (a.min + b.min) AS w
          FROM main a JOIN main b ON b.player_id = a.player_id AND b.idx = a.idx + 1 LEFT JOIN positions p ON p.player_id = a.player_id
          WHERE a.age IS NOT NULL AND a.value IS NOT NULL AND b.value IS NOT NULL),
steps AS (SELECT position, age, count(*) AS pairs, sum(w * change) / sum(w) AS step FROM pairs GROUP BY 1, 2),
curve AS (SELECT *, sum(step) OVER (PARTITION BY position ORDER BY age) AS curve FROM steps)
SELECT *, row_number() OVER (PARTITION BY position ORDER BY curve DESC, age) = 1 AND curve > 0 AS peak FROM curve"""
