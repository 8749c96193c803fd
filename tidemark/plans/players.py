"""Player-panel jobs: ingestion, qualifying seasons, eras, scaling, lookups and position profiles.

Every job starts from the cleaned panel (NaN as NULL, names trimmed, exact repeats once). Per-key
reductions are partial aggregates of ``max(struct(...))`` rather than windows, so a player with
many rows never sorts in one task, and per-group statistics are joined back on the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import round_half_even
from tidemark.functions.stats import f_pvalue
from tidemark.operators.scaling import impute_median, minmax_scale, standardize
from tidemark.plans.common import (CORE_RATES, ERAS, PLAYER_PANEL_SQL, era_of, player_panel,
                                   player_positions, with_position)
from tidemark.session import feed_table_dir
from tidemark.sources.tables import SCHEMAS

MIN_MINUTES = 500
ERA_MIN_MINUTES = 750
# Search terms of the default player lookup: case-insensitive regular expressions.
DEFAULT_TERMS = ["^dor ", "zel", "rak$", "^ka an", "fendriema", "no such player"]

# Features of the dominant-trait labelling, in tie-break order, and the label each one gives.
TRAIT_LABELS = [("usg_pct", "Scorer"), ("ast_pct", "Playmaker"), ("dreb_pct", "Rebounder"),
                ("oreb_pct", "Crasher"), ("ts_pct", "Finisher")]


# ---------------------------------------------------------------- panel and qualifying seasons

def ingest_player_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the panel (NaN as NULL, trimmed names, repeats once) and write it partitioned by season."""
    cols = SCHEMAS["player_seasons"].fieldNames()
    out = feed_table_dir(spark, "player_panel", data_dir)
    player_panel(spark, data_dir).write.mode("overwrite").partitionBy("season").parquet(out)
    return spark.read.parquet(out).select(*cols)


def latest_qualifying(panel: DataFrame, minimum: float = MIN_MINUTES,
                      features: Sequence[str] = CORE_RATES) -> DataFrame:
    """Per player the latest season with ``min >= minimum`` (largest min, then lowest club);
    the player is dropped when that row misses any feature, even if an older one is complete."""
    rest = [c for c in panel.columns if c not in ("player_id", "season", "min", "club_id")]
    best = F.max(F.struct(F.col("season"), F.col("min"), (-F.col("club_id")).alias("neg_club"),
                          F.col("club_id"), *[F.col(c) for c in rest])).alias("b")
    latest = (panel.where(F.col("min") >= minimum).groupBy("player_id").agg(best)
              .select("player_id", *[F.col(f"b.{c}").alias(c) for c in ["season", "club_id", "min", *rest]]))
    return latest.dropna(subset=list(features))


def latest_qualifying_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, the latest season with at least 500 minutes, kept only with all core rates."""
    return latest_qualifying(player_panel(spark, data_dir)).select(
        "player_id", "player_name", "season", "club_id", "min", *CORE_RATES)


def era_pooled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per era and player: unweighted mean rates and summed minutes; at least 750 minutes."""
    p = player_panel(spark, data_dir).withColumn("era", era_of(F.col("season"))).where(F.col("era").isNotNull())
    pooled = p.groupBy("era", "player_id").agg(
        F.countDistinct("season").alias("seasons"), F.sum("min").alias("total_min"),
        *[F.avg(c).alias(c) for c in CORE_RATES])
    return (pooled.where(F.col("total_min") >= ERA_MIN_MINUTES).dropna(subset=CORE_RATES)
            .select("era", "player_id", "seasons", "total_min", *CORE_RATES))


def qualifying_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_panel(spark, data_dir).where(F.col("min") >= MIN_MINUTES).dropna(subset=CORE_RATES)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the core rates within each season (population sd; 0 when the sd is 0)."""
    rows = qualifying_rows(spark, data_dir).select("player_id", "season", "club_id", *CORE_RATES)
    return standardize(rows, CORE_RATES, by=["season"]).select(
        "player_id", "season", "club_id", *[f"z_{c}" for c in CORE_RATES])


def impute_median_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing core rates filled with the season median; ``imputed`` counts the fills per row."""
    rows = player_panel(spark, data_dir).select("player_id", "season", "club_id", *CORE_RATES)
    return impute_median(rows, CORE_RATES, by=["season"]).select(
        "player_id", "season", "club_id", *CORE_RATES, "imputed")


def lookup_entities(rows: DataFrame, terms: Sequence[str], name: str, order: Sequence) -> DataFrame:
    """First row per search term whose ``name`` contains a case-insensitive match of the term.

    The terms are a caller's list, so the pattern join broadcasts them; each term keeps one row
    through a partial ``max`` of a struct led by the ``order`` columns.
    """
    spark = rows.sparkSession
    t = spark.createDataFrame([(x,) for x in terms], "term string")
    matched = rows.join(F.broadcast(t), F.expr(f"regexp_like({name}, concat('(?i)', term))"))
    cols = [c for c in rows.columns]
    best = F.max(F.struct(*order, *[F.col(c).alias(f"_c_{c}") for c in cols])).alias("b")
    return matched.groupBy("term").agg(best).select("term", *[F.col(f"b._c_{c}").alias(c) for c in cols])


def player_lookup(spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Per search term, the matching player row with the latest season, then lowest ids."""
    rows = player_panel(spark, data_dir).select("player_id", "player_name", "season", "club_id").distinct()
    order = [F.col("season"), (-F.col("player_id")).alias("np"), (-F.col("club_id")).alias("nc")]
    return lookup_entities(rows, terms, "player_name", order).select(
        "term", "player_id", "player_name", "season", "club_id")


# ---------------------------------------------------------------- position profiles

def latest_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_position(latest_qualifying(player_panel(spark, data_dir)), player_positions(spark, data_dir))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = latest_with_position(spark, data_dir)
    return p.groupBy("position").agg(F.count(F.lit(1)).alias("players"),
                                      *[round_half_even(F.avg(c), 3).alias(c) for c in CORE_RATES])


def position_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed position: players and mean core rates (3 places, half to even)."""
    return profiles(spark, data_dir).select("position", "players", *CORE_RATES)


def with_suffixes(df: DataFrame, label: str, order: str) -> DataFrame:
    """Make repeated labels unique in ``order``: X, X 2, X 3."""
    n = F.row_number().over(Window.partitionBy(label).orderBy(order))
    return df.withColumn(label, F.when(n == 1, F.col(label)).otherwise(F.concat_ws(" ", F.col(label), n.cast("string"))))


def position_dominant_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position groups named after their largest min-max scaled trait among five rates."""
    feats = [f for f, _ in TRAIT_LABELS]
    s = minmax_scale(profiles(spark, data_dir), feats)
    cand = [F.struct(F.col(f"s_{f}").alias("v"), F.lit(-i).alias("o"), F.lit(f).alias("f"), F.lit(lab).alias("l"))
            for i, (f, lab) in enumerate(TRAIT_LABELS)]
    s = s.withColumn("_d", F.greatest(*cand))
    out = s.select("position", F.col("_d.f").alias("dominant"), F.col("_d.v").alias("scaled_value"),
                   F.col("_d.l").alias("label"))
    return with_suffixes(out, "label", "position")


def archetype_rule(sc, raw) -> F.Column:
    """First matching archetype of a profile given scaled (``sc``) and raw (``raw``) rates."""
    big = (sc("dreb_pct") > 0.60) | (raw("dreb_pct") > 0.16)
    play = (sc("ast_pct") > 0.60) | (raw("ast_pct") > 0.18)
    scorer = (sc("usg_pct") > 0.60) | (raw("usg_pct") > 0.23)
    label = (F.when(big & scorer & ~play, "Scoring Big").when(big & play, "Point Big")
             .when(big & (sc("oreb_pct") > 0.55), "Glass Cleaner").when(big, "Rim Protector")
             .when(play & scorer, "Lead Guard").when(play, "Floor General")
             .when(scorer & (sc("ts_pct") > 0.55), "Efficient Scorer").when(scorer, "Volume Scorer")
             .otherwise("Role Player"))
    return big, play, scorer, label


def position_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position groups labelled by the first matching archetype rule."""
    s = minmax_scale(profiles(spark, data_dir), CORE_RATES)
    big, play, scorer, label = archetype_rule(lambda c: F.coalesce(F.col(f"s_{c}"), F.lit(0.0)),
                                              lambda c: F.coalesce(F.col(c), F.lit(0.0)))
    out = s.select("position", big.alias("big"), play.alias("playmaker"), scorer.alias("scorer"),
                   label.alias("label"))
    return with_suffixes(out, "label", "position")


def position_centroid_distance(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Distance of each player to the centroid of their position; the three nearest per position.

    ``row_number() <= 3`` lets Spark insert a per-partition group limit before the shuffle, so only
    three rows per position and map task cross it.
    """
    p = standardize(latest_with_position(spark, data_dir), CORE_RATES)
    z = [f"z_{c}" for c in CORE_RATES]
    cent = p.groupBy("position").agg(*[F.avg(c).alias(f"c_{c}") for c in z])
    d = p.join(cent, "position").select(
        "position", "player_id",
        F.sqrt(sum((F.col(c) - F.col(f"c_{c}")) ** 2 for c in z)).alias("distance"))
    # distances equal up to floating-point noise count as ties, broken by player_id
    w = Window.partitionBy("position").orderBy(F.round("distance", 12), "player_id")
    return (d.withColumn("typical_rank", F.row_number().over(w)).where(F.col("typical_rank") <= top_n)
            .select("position", F.col("typical_rank").cast("int"), "player_id", "distance"))


def position_season_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosstab of positions against eras (row shares, zero cells kept) and entropy per position."""
    pairs = player_panel(spark, data_dir).select("player_id", "season").distinct()
    pairs = with_position(pairs, player_positions(spark, data_dir)).withColumn("era", era_of(F.col("season")))
    counts = pairs.where(F.col("era").isNotNull()).groupBy("position", "era").agg(F.count(F.lit(1)).alias("count"))
    eras = pairs.sparkSession.createDataFrame([(e,) for e, _, _ in ERAS], "era string")
    grid = counts.select("position").distinct().crossJoin(F.broadcast(eras))
    cells = grid.join(counts, ["position", "era"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("position")
    cells = cells.withColumn("share", F.col("count") / F.sum("count").over(w))
    q = round_half_even(F.col("share"), 3) + F.lit(1e-9)
    cells = cells.withColumn("_q", q).withColumn("_p", F.col("_q") / F.sum("_q").over(w))
    return cells.withColumn("entropy", -F.sum(F.col("_p") * F.log(F.col("_p"))).over(w)).select(
        "position", "era", "count", "share", "entropy")


def anova_oneway(df: DataFrame, by: Sequence[str], group: str, value: str) -> DataFrame:
    """One-way ANOVA per ``by``: F with k - 1 and n - k degrees of freedom and its p-value.

    Group sums come from one partial aggregate; the second aggregate combines them with the
    two-pass form sum n_g (mean_g - mean)^2, which keeps precision on large counts.
    """
    by = list(by)
    g = df.where(F.col(value).isNotNull()).groupBy(*by, group).agg(
        F.count(F.lit(1)).alias("ng"), F.avg(value).alias("mg"), F.var_pop(value).alias("vg"))
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    g = g.withColumn("_grand", F.sum(F.col("ng") * F.col("mg")).over(w) / F.sum("ng").over(w))
    a = g.groupBy(*by).agg(F.sum("ng").alias("n"), F.count(F.lit(1)).alias("groups"),
                           F.sum(F.col("ng") * (F.col("mg") - F.col("_grand")) ** 2).alias("ssb"),
                           F.sum(F.col("ng") * F.col("vg")).alias("ssw"))
    k, n = F.col("groups"), F.col("n")
    ok = (k >= 2) & (n - k >= 1) & (F.col("ssw") > 0)
    fstat = F.when(ok, (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    return a.select(*by, n.cast("bigint").alias("n"), k.cast("bigint").alias("groups"), fstat.alias("f_stat"),
                    (k - 1).cast("bigint").alias("df_between"), (n - k).cast("bigint").alias("df_within")) \
        .withColumn("p_value", f_pvalue(F.col("f_stat"), F.col("df_between"), F.col("df_within")))


def position_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: does usage rate differ between listed positions? One-way ANOVA."""
    rows = player_panel(spark, data_dir).where((F.col("min") >= MIN_MINUTES) & F.col("usg_pct").isNotNull())
    rows = with_position(rows, player_positions(spark, data_dir))
    return anova_oneway(rows, ["season"], "position", "usg_pct").select(
        "season", "n", "groups", "f_stat", "df_between", "df_within", "p_value")


# ---------------------------------------------------------------- DuckDB statements of the results

_CORE = ", ".join(CORE_RATES)
_LATEST_SQL = f"""
{PLAYER_PANEL_SQL},
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season DESC, min DESC, club_id) AS rn
    FROM panel WHERE min >= 500)
  WHERE rn = 1 AND {' AND '.join(f'{c} IS NOT NULL' for c in CORE_RATES)}),
latest_pos AS (SELECT l.*, coalesce(p.position, 'Unknown') AS position
               FROM latest l LEFT JOIN positions p USING (player_id)),
profiles AS (SELECT position, count(*) AS players, {', '.join(f'round_even(avg({c}), 3) AS {c}' for c in CORE_RATES)}
             FROM latest_pos GROUP BY 1)"""

_ERA_CASE = ("CASE WHEN season BETWEEN '2014-15' AND '2016-17' THEN 'early' "
             "WHEN season BETWEEN '2017-18' AND '2019-20' THEN 'middle' "
             "WHEN season BETWEEN '2020-21' AND '2023-24' THEN 'modern' END")

INGEST_PLAYER_PANEL_SQL = f"WITH {PLAYER_PANEL_SQL} SELECT * FROM panel"

LATEST_QUALIFYING_SEASON_SQL = f"""
WITH {_LATEST_SQL}
SELECT player_id, player_name, season, club_id, min, {_CORE} FROM latest"""

ERA_POOLED_PANEL_SQL = f"""
WITH {PLAYER_PANEL_SQL},
e AS (SELECT *, {_ERA_CASE} AS era FROM panel),
p AS (SELECT era, player_id, count(DISTINCT season) AS seasons, sum(min) AS total_min,
             {', '.join(f'avg({c}) AS {c}' for c in CORE_RATES)}
      FROM e WHERE era IS NOT NULL GROUP BY 1, 2)
SELECT * FROM p WHERE total_min >= 750 AND {' AND '.join(f'{c} IS NOT NULL' for c in CORE_RATES)}"""

STANDARDIZED_FEATURES_SQL = f"""
WITH {PLAYER_PANEL_SQL},
q AS (SELECT * FROM panel WHERE min >= 500 AND {' AND '.join(f'{c} IS NOT NULL' for c in CORE_RATES)}),
s AS (SELECT season, {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in CORE_RATES)}
      FROM q GROUP BY 1)
SELECT player_id, season, club_id,
  {', '.join(f'CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}' for c in CORE_RATES)}
FROM q JOIN s USING (season)"""

IMPUTE_MEDIAN_FEATURES_SQL = f"""
WITH {PLAYER_PANEL_SQL},
m AS (SELECT season, {', '.join(f'median({c}) AS md_{c}' for c in CORE_RATES)} FROM panel GROUP BY 1)
SELECT player_id, season, club_id, {', '.join(f'coalesce({c}, md_{c}) AS {c}' for c in CORE_RATES)},
  ({' + '.join(f'CASE WHEN {c} IS NULL AND md_{c} IS NOT NULL THEN 1 ELSE 0 END' for c in CORE_RATES)})::INT AS imputed
FROM panel JOIN m USING (season)"""

PLAYER_LOOKUP_SQL = f"""
WITH {PLAYER_PANEL_SQL},
terms AS (SELECT unnest([{', '.join("'" + t + "'" for t in DEFAULT_TERMS)}]) AS term),
r AS (SELECT DISTINCT player_id, player_name, season, club_id FROM panel),
m AS (SELECT t.term, r.*, row_number() OVER (PARTITION BY t.term ORDER BY season DESC, player_id, club_id) AS rn
      FROM terms t JOIN r ON regexp_matches(r.player_name, t.term, 'i'))
SELECT term, player_id, player_name, season, club_id FROM m WHERE rn = 1"""

POSITION_PROFILES_SQL = f"WITH {_LATEST_SQL} SELECT position, players, {_CORE} FROM profiles"

_SCALED_SQL = f"""
{_LATEST_SQL},
sc AS (SELECT *, {', '.join(f'({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER () + 1e-9) AS s_{c}' for c in CORE_RATES)}
       FROM profiles)"""

POSITION_DOMINANT_TRAIT_SQL = f"""
WITH {_SCALED_SQL},
cand AS (
  SELECT position, f, v, l, row_number() OVER (PARTITION BY position ORDER BY v DESC, o) AS rn FROM (
    {' UNION ALL '.join(f"SELECT position, '{f}' AS f, s_{f} AS v, {i} AS o, '{lab}' AS l FROM sc" for i, (f, lab) in enumerate(TRAIT_LABELS))})),
d AS (SELECT position, f AS dominant, v AS scaled_value, l FROM cand WHERE rn = 1)
SELECT position, dominant, scaled_value,
       CASE WHEN row_number() OVER (PARTITION BY l ORDER BY position) = 1 THEN l
            ELSE l || ' ' || row_number() OVER (PARTITION BY l ORDER BY position) END AS label
FROM d"""

POSITION_RULE_LABELS_SQL = f"""
WITH {_SCALED_SQL},
f AS (SELECT position, s_dreb_pct > 0.60 OR dreb_pct > 0.16 AS big, s_ast_pct > 0.60 OR ast_pct > 0.18 AS playmaker,
             s_usg_pct > 0.60 OR usg_pct > 0.23 AS scorer, s_oreb_pct, s_ts_pct FROM sc),
l AS (SELECT position, big, playmaker, scorer,
             CASE WHEN big AND scorer AND NOT playmaker THEN 'Scoring Big' WHEN big AND playmaker THEN 'Point Big'
                  WHEN big AND s_oreb_pct > 0.55 THEN 'Glass Cleaner' WHEN big THEN 'Rim Protector'
                  WHEN playmaker AND scorer THEN 'Lead Guard' WHEN playmaker THEN 'Floor General'
                  WHEN scorer AND s_ts_pct > 0.55 THEN 'Efficient Scorer' WHEN scorer THEN 'Volume Scorer'
                  ELSE 'Role Player' END AS lab FROM f)
SELECT position, big, playmaker, scorer,
       CASE WHEN row_number() OVER (PARTITION BY lab ORDER BY position) = 1 THEN lab
            ELSE lab || ' ' || row_number() OVER (PARTITION BY lab ORDER BY position) END AS label
FROM l"""

POSITION_CENTROID_DISTANCE_SQL = f"""
WITH {_LATEST_SQL},
st AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in CORE_RATES)} FROM latest_pos),
z AS (SELECT position, player_id,
        {', '.join(f'CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS z_{c}' for c in CORE_RATES)}
      FROM latest_pos, st),
c AS (SELECT position, {', '.join(f'avg(z_{c}) AS c_{c}' for c in CORE_RATES)} FROM z GROUP BY 1),
d AS (SELECT position, player_id, sqrt({' + '.join(f'(z_{c} - c_{c}) ^ 2' for c in CORE_RATES)}) AS distance
      FROM z JOIN c USING (position)),
r AS (SELECT *, row_number() OVER (PARTITION BY position ORDER BY round(distance, 12), player_id) AS typical_rank FROM d)
SELECT position, typical_rank::INT AS typical_rank, player_id, distance FROM r WHERE typical_rank <= 3"""

POSITION_SEASON_ENTROPY_SQL = f"""
WITH {PLAYER_PANEL_SQL},
pairs AS (SELECT DISTINCT player_id, season FROM panel),
pp AS (SELECT coalesce(p.position, 'Unknown') AS position, {_ERA_CASE} AS era
       FROM pairs LEFT JOIN positions p USING (player_id)),
cnt AS (SELECT position, era, count(*) AS n FROM pp WHERE era IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT DISTINCT position, e.era FROM cnt, (SELECT unnest(['early', 'middle', 'modern']) AS era) e),
cells AS (SELECT g.position, g.era, coalesce(c.n, 0)::BIGINT AS count FROM grid g LEFT JOIN cnt c USING (position, era)),
sh AS (SELECT *, count / sum(count) OVER (PARTITION BY position) AS share FROM cells),
q AS (SELECT *, round_even(share, 3) + 1e-9 AS qq FROM sh),
p AS (SELECT *, qq / sum(qq) OVER (PARTITION BY position) AS pr FROM q)
SELECT position, era, count, share, -sum(pr * ln(pr)) OVER (PARTITION BY position) AS entropy FROM p"""

POSITION_ANOVA_SQL = f"""
WITH {PLAYER_PANEL_SQL},
r AS (SELECT season, coalesce(p.position, 'Unknown') AS position, usg_pct
      FROM panel LEFT JOIN positions p USING (player_id) WHERE min >= 500 AND usg_pct IS NOT NULL),
g AS (SELECT season, position, count(*) AS ng, avg(usg_pct) AS mg, var_pop(usg_pct) AS vg FROM r GROUP BY 1, 2),
gm AS (SELECT *, sum(ng * mg) OVER (PARTITION BY season) / sum(ng) OVER (PARTITION BY season) AS grand FROM g),
a AS (SELECT season, sum(ng) AS n, count(*) AS k, sum(ng * (mg - grand) ^ 2) AS ssb, sum(ng * vg) AS ssw
      FROM gm GROUP BY 1)
SELECT season, n::BIGINT AS n, k::BIGINT AS groups,
       CASE WHEN k >= 2 AND n - k >= 1 AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f_stat,
       (k - 1)::BIGINT AS df_between, (n - k)::BIGINT AS df_within, NULL::DOUBLE AS p_value
FROM a"""
