"""Match-event jobs: validated ingestion, possession funnels and paths, goal attribution and
passing networks.

Events are reduced to one current row per event_id by a partial aggregate. Everything after that
is keyed by match (and possession or team): a match is a bounded unit however large the stream,
so per-possession and per-graph work never meets a hot key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import attribution, graphs
from tidemark.operators.funnel import funnel_stages
from tidemark.operators.ranking import global_row_number
from tidemark.plans.common import CURRENT_MATCHES_SQL, current_events, current_matches
from tidemark.session import feed_table_dir, work_dir
from tidemark.sources.current import latest_per_key
from tidemark.sources.tables import SCHEMAS, load

# Known event types in their canonical spelling; a landed type is matched after trimming, ignoring case.
EVENT_TYPES = ["Pass", "Carry", "Pressure", "Ball Recovery", "Duel", "Clearance", "Dribble", "Interception",
               "Shot", "Foul Committed", "Foul Won", "Block", "Goal Keeper", "Miscontrol", "Dispossessed",
               "Substitution"]
PITCH_X, PITCH_Y = 120.0, 80.0
FINAL_THIRD_X = 80.0
LOOKBACK = 10


# ---------------------------------------------------------------- ingestion

def validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current arrival per event_id with the canonical type and a quarantine reason (NULL when good)."""
    ev = latest_per_key(load(spark, data_dir, "match_events"), ["event_id"], "ingested_at")
    canon = F.create_map(*[x for t in EVENT_TYPES for x in (F.lit(t.lower()), F.lit(t))])
    known = canon[F.lower(F.trim(F.col("event_type")))]
    reason = (F.when((F.col("x") < 0) | (F.col("x") > PITCH_X), "x off pitch")
              .when((F.col("y") < 0) | (F.col("y") > PITCH_Y), "y off pitch")
              .when(known.isNull(), "unknown event type"))
    return ev.withColumn("_canon", known).withColumn("reason", reason)


def ingest_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one current, valid row per event; bad rows go to a quarantine table with a reason.

    The current table is written partitioned by match date (the event's calendar day).
    """
    cols = SCHEMAS["match_events"].fieldNames()
    v = validated_events(spark, data_dir)
    base = feed_table_dir(spark, "match_events", data_dir)
    bad = v.where(F.col("reason").isNotNull()).select(*cols, "reason")
    bad.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    good = (v.where(F.col("reason").isNull()).withColumn("event_type", F.col("_canon"))
            .withColumn("match_date", F.to_date("event_ts")).select(*cols, "match_date"))
    # range partitioning on (date, event_id) packs small days into one file and splits large ones
    (good.repartitionByRange("match_date", "event_id").write.mode("overwrite").partitionBy("match_date")
     .parquet(os.path.join(base, "current")))
    return spark.read.parquet(os.path.join(base, "current")).select(*cols)


# ---------------------------------------------------------------- possessions

def possession_units(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = current_events(spark, data_dir, ["match_id", "possession", "team_id", "event_type", "outcome", "x"])
    shot = F.col("etype") == "shot"
    units = ev.groupBy("match_id", "possession", "team_id").agg(
        F.bool_or(F.col("x") >= FINAL_THIRD_X).alias("final_third"), F.bool_or(shot).alias("shot"),
        F.bool_or(shot & F.col("outcome").isin("Goal", "Saved")).alias("on_target"),
        F.bool_or(shot & (F.col("outcome") == "Goal")).alias("goal"))
    comp = current_matches(spark, data_dir).select("match_id", "competition")
    return units.join(comp, "match_id")


def possession_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possessions reaching the final third, shooting, hitting the target and scoring, per competition."""
    units = possession_units(spark, data_dir)
    stages = [("possession", F.lit(True)), ("final_third", F.col("final_third")), ("shot", F.col("shot")),
              ("on_target", F.col("on_target")), ("goal", F.col("goal"))]
    f = funnel_stages(units, ["competition"], stages)
    return f.select("competition", F.col("stage_no").cast("int"), "stage", F.col("units").cast("bigint"),
                    "step_rate", "biggest_drop")


def paths(spark: SparkSession, data_dir: str, lookback: int = LOOKBACK) -> DataFrame:
    """One row per possession path with its ordered touches, cut after the first goal."""
    ev = current_events(spark, data_dir, ["match_id", "possession", "team_id", "seq", "player_id", "event_type",
                                          "outcome"])
    goal = (F.col("etype") == "shot") & (F.col("outcome") == "Goal")
    key = ["match_id", "possession", "team_id"]
    first_goal = ev.where(goal).groupBy(*key).agg(F.min(F.struct("seq", "event_id")).alias("_g"))
    t = ev.where(F.col("player_id").isNotNull()).join(first_goal, key, "left")
    keep = F.col("_g").isNull() | (F.struct("seq", "event_id") <= F.col("_g"))
    agg = t.where(keep).groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("seq", "event_id", "player_id"))).alias("_t"),
        F.max(F.col("_g").isNotNull()).alias("converted"))
    n = F.size("_t")
    start = F.greatest(n - lookback + 1, F.lit(1))
    touches = F.transform(F.slice("_t", start, lookback), lambda s: s["player_id"])
    return agg.select(*key, "converted", touches.alias("touches_list"), n.cast("int").alias("n_touches")).withColumn(
        "actors", F.size(F.array_distinct("touches_list")).cast("int"))


def possession_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each possession as an ordered path of players (last ten touches), flagged when it scores."""
    return paths(spark, data_dir).select("match_id", "possession", "team_id", "converted", "touches_list",
                                         "n_touches", "actors")


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every goal credited to the last player touching the ball in its path."""
    return attribution.last_touch(paths(spark, data_dir), ["team_id"]).select("team_id", "player_id", "credit")


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals shared equally per touch and per player of the path."""
    return attribution.linear(paths(spark, data_dir), ["team_id"]).select("team_id", "player_id", "by_touch",
                                                                          "by_player")


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapley credit for goals over player sets, with non-scoring paths in the value function."""
    return attribution.shapley(paths(spark, data_dir), ["team_id"]).select("team_id", "player_id", "credit")


def attribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit per player under last-touch, linear and Shapley attribution; who last touch undervalues."""
    # one row per possession, read by all three models: cut the event lineage once
    work_dir(spark)
    p = paths(spark, data_dir).checkpoint()
    lt = attribution.last_touch(p, ["team_id"]).withColumnRenamed("credit", "last_touch")
    li = attribution.linear(p, ["team_id"]).select("team_id", "player_id", F.col("by_touch").alias("linear"))
    sh = attribution.shapley(p, ["team_id"]).withColumnRenamed("credit", "shapley")
    j = (li.join(lt, ["team_id", "player_id"], "full").join(sh, ["team_id", "player_id"], "full")
         .fillna(0.0, ["last_touch", "linear", "shapley"]))
    j = j.withColumn("gap", F.col("shapley") - F.col("last_touch"))
    ranked = global_row_number(j, [F.col("gap").desc(), F.col("team_id"), F.col("player_id")], "undervalued_rank")
    return ranked.select("team_id", "player_id", "last_touch", "linear", "shapley", "gap", "undervalued_rank")


# ---------------------------------------------------------------- passing networks

def stint_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """(match, club, stint, player, minutes): one row per distinct player of each lineup spell."""
    s = load(spark, data_dir, "lineup_stints")
    return s.select("match_id", "club_id", "stint_id", (F.col("end_minute") - F.col("start_minute")).alias("minutes"),
                    F.explode(F.array_distinct("lineup")).alias("player_id"))


def passing_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = current_events(spark, data_dir, ["match_id", "team_id", "player_id", "recipient_id", "event_type", "outcome"])
    done = ((F.col("etype") == "pass") & F.col("outcome").isNull() & F.col("player_id").isNotNull()
            & F.col("recipient_id").isNotNull() & (F.col("player_id") != F.col("recipient_id")))
    return ev.where(done).groupBy("match_id", "team_id", F.col("player_id").alias("src"),
                                  F.col("recipient_id").alias("dst")).agg(F.count(F.lit(1)).alias("passes"))


def passing_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed passes between players per match and club, per 90 minutes on the field together."""
    e = passing_edges(spark, data_dir)
    m = stint_members(spark, data_dir)
    a = m.select("match_id", F.col("club_id").alias("team_id"), "stint_id", "minutes", F.col("player_id").alias("src"))
    b = m.select("match_id", F.col("club_id").alias("team_id"), "stint_id", F.col("player_id").alias("dst"))
    both = a.join(b, ["match_id", "team_id", "stint_id"])
    tog = e.select("match_id", "team_id", "src", "dst").join(both, ["match_id", "team_id", "src", "dst"]).groupBy(
        "match_id", "team_id", "src", "dst").agg(F.sum("minutes").alias("together"))
    out = e.join(tog, ["match_id", "team_id", "src", "dst"], "left").withColumn(
        "together", F.coalesce(F.col("together"), F.lit(0)).cast("int"))
    return out.select("match_id", "team_id", "src", "dst", F.col("passes").cast("bigint"), "together",
                      F.when(F.col("together") != 0, F.col("passes") / F.col("together") * 90).alias("per90"))


GRAPH = ["match_id", "team_id"]


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct passing partners per player and match graph, and each graph's density."""
    d = graphs.degree_centrality(passing_edges(spark, data_dir), GRAPH)
    return d.select(*GRAPH, F.col("node").alias("player_id"), "in_degree", "out_degree", "degree", "density")


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of players in each match passing graph, with their position in it."""
    r = graphs.pagerank(passing_edges(spark, data_dir), GRAPH, "passes")
    w = Window.partitionBy(*GRAPH).orderBy(F.col("rank_value").desc(), F.col("node"))
    return r.select(*GRAPH, F.col("node").alias("player_id"), "rank_value",
                    F.row_number().over(w).cast("int").alias("position"))


def betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shortest passing paths through each player, per match graph."""
    b = graphs.betweenness(passing_edges(spark, data_dir), GRAPH)
    return b.select(*GRAPH, F.col("node").alias("player_id"), "betweenness")


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly each player's passing partners connect with each other, per match graph."""
    c = graphs.clustering_coefficient(passing_edges(spark, data_dir), GRAPH)
    return c.select(*GRAPH, F.col("node").alias("player_id"), "neighbours", "triangles", "coefficient")


# ---------------------------------------------------------------- DuckDB statements of the results

_EVENTS_SQL = """
ev AS (SELECT * EXCLUDE (rn), lower(trim(event_type)) AS etype FROM (
         SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, match_id DESC, possession DESC,
           seq DESC, period DESC, minute DESC, second DESC, event_ts DESC, team_id DESC, player_id DESC NULLS LAST,
           event_type DESC, outcome DESC NULLS LAST, recipient_id DESC NULLS LAST, x DESC, y DESC,
           end_x DESC NULLS LAST, end_y DESC NULLS LAST, xg DESC NULLS LAST) AS rn
         FROM match_events) WHERE rn = 1)"""

_TYPES = ", ".join(f"'{t}'" for t in EVENT_TYPES)

INGEST_MATCH_EVENTS_SQL = f"""
WITH {_EVENTS_SQL},
types AS (SELECT unnest([{_TYPES}]) AS canon)
SELECT event_id, match_id, possession, seq, period, minute, second, event_ts, team_id, player_id, t.canon AS event_type,
       outcome, recipient_id, x, y, end_x, end_y, xg, ingested_at
FROM ev JOIN types t ON lower(t.canon) = ev.etype
WHERE x BETWEEN 0 AND 120 AND y BETWEEN 0 AND 80"""

POSSESSION_FUNNEL_SQL = f"""
WITH {CURRENT_MATCHES_SQL}, {_EVENTS_SQL},
u AS (SELECT match_id, possession, team_id, bool_or(x >= 80) AS f3, bool_or(etype = 'shot') AS sh,
             bool_or(etype = 'shot' AND outcome IN ('Goal', 'Saved')) AS ot, bool_or(etype = 'shot' AND outcome = 'Goal') AS g
      FROM ev GROUP BY 1, 2, 3),
c AS (SELECT m.competition, count(*) AS s1, count(*) FILTER (WHERE f3) AS s2, count(*) FILTER (WHERE f3 AND sh) AS s3,
             count(*) FILTER (WHERE f3 AND sh AND ot) AS s4, count(*) FILTER (WHERE f3 AND sh AND ot AND g) AS s5
      FROM u JOIN current_matches m USING (match_id) GROUP BY 1),
l AS (SELECT competition, 1 AS stage_no, 'possession' AS stage, s1 AS units FROM c UNION ALL
      SELECT competition, 2, 'final_third', s2 FROM c UNION ALL SELECT competition, 3, 'shot', s3 FROM c UNION ALL
      SELECT competition, 4, 'on_target', s4 FROM c UNION ALL SELECT competition, 5, 'goal', s5 FROM c),
r AS (SELECT *, CASE WHEN stage_no > 1 AND lag(units) OVER (PARTITION BY competition ORDER BY stage_no) <> 0
                     THEN units / lag(units) OVER (PARTITION BY competition ORDER BY stage_no) END AS step_rate FROM l),
w AS (SELECT competition, arg_min(stage_no, (step_rate, stage_no)) AS worst FROM r WHERE step_rate IS NOT NULL GROUP BY 1)
SELECT r.competition, stage_no::INT AS stage_no, stage, units::BIGINT AS units, step_rate,
       coalesce(stage_no = w.worst, false) AS biggest_drop
FROM r LEFT JOIN w USING (competition)"""

_PATHS_SQL = f"""
{_EVENTS_SQL},
fg AS (SELECT match_id, possession, team_id, min((seq, event_id)) AS g FROM ev
       WHERE etype = 'shot' AND outcome = 'Goal' GROUP BY 1, 2, 3),
tch AS (SELECT ev.match_id, ev.possession, ev.team_id, ev.seq, ev.event_id, ev.player_id, fg.g IS NOT NULL AS conv
      FROM ev LEFT JOIN fg USING (match_id, possession, team_id)
      WHERE ev.player_id IS NOT NULL AND (fg.g IS NULL OR (ev.seq, ev.event_id) <= fg.g)),
o AS (SELECT *, row_number() OVER (PARTITION BY match_id, possession, team_id ORDER BY seq DESC, event_id DESC) AS back,
             count(*) OVER (PARTITION BY match_id, possession, team_id) AS n FROM tch),
paths AS (SELECT match_id, possession, team_id, bool_or(conv) AS converted,
                 list(player_id ORDER BY seq, event_id) FILTER (WHERE back <= 10) AS touches_list,
                 any_value(n)::INT AS n_touches FROM o GROUP BY 1, 2, 3)"""

POSSESSION_PATHS_SQL = f"""
WITH {_PATHS_SQL}
SELECT match_id, possession, team_id, converted, touches_list, n_touches,
       length(list_distinct(touches_list))::INT AS actors FROM paths"""

LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH {_PATHS_SQL}
SELECT team_id, touches_list[-1] AS player_id, count(*)::DOUBLE AS credit FROM paths WHERE converted GROUP BY 1, 2"""

LINEAR_ATTRIBUTION_SQL = f"""
WITH {_PATHS_SQL},
t AS (SELECT team_id, unnest(touches_list) AS player_id, length(touches_list) AS len,
             length(list_distinct(touches_list)) AS k, touches_list AS a FROM paths WHERE converted)
SELECT team_id, player_id, sum(1.0 / len) AS by_touch,
       sum(1.0 / (k * length(list_filter(a, lambda x: x = player_id)))) AS by_player
FROM t GROUP BY 1, 2"""

_EDGES_SQL = f"""
{_EVENTS_SQL},
edges AS (SELECT match_id, team_id, player_id AS src, recipient_id AS dst, count(*) AS passes FROM ev
          WHERE etype = 'pass' AND outcome IS NULL AND player_id IS NOT NULL AND recipient_id IS NOT NULL
            AND player_id <> recipient_id GROUP BY 1, 2, 3, 4)"""

PASSING_NETWORK_SQL = f"""
WITH {_EDGES_SQL},
mem AS (SELECT DISTINCT match_id, club_id AS team_id, stint_id, end_minute - start_minute AS minutes,
               unnest(lineup) AS player_id FROM lineup_stints),
tog AS (SELECT e.match_id, e.team_id, e.src, e.dst, sum(a.minutes) AS together FROM edges e
        JOIN mem a ON a.match_id = e.match_id AND a.team_id = e.team_id AND a.player_id = e.src
        JOIN mem b ON b.match_id = e.match_id AND b.team_id = e.team_id AND b.stint_id = a.stint_id AND b.player_id = e.dst
        GROUP BY 1, 2, 3, 4)
SELECT e.match_id, e.team_id, e.src, e.dst, e.passes::BIGINT AS passes, coalesce(t.together, 0)::INT AS together,
       CASE WHEN coalesce(t.together, 0) <> 0 THEN e.passes / t.together * 90 END AS per90
FROM edges e LEFT JOIN tog t USING (match_id, team_id, src, dst)"""

DEGREE_CENTRALITY_SQL = f"""
WITH {_EDGES_SQL},
both_dir AS (SELECT DISTINCT match_id, team_id, src AS node, dst AS nb FROM edges UNION
             SELECT DISTINCT match_id, team_id, dst, src FROM edges),
deg AS (SELECT match_id, team_id, node, count(*) AS degree FROM both_dir GROUP BY 1, 2, 3),
outd AS (SELECT match_id, team_id, src AS node, count(*) AS o FROM edges GROUP BY 1, 2, 3),
ind AS (SELECT match_id, team_id, dst AS node, count(*) AS i FROM edges GROUP BY 1, 2, 3),
g AS (SELECT match_id, team_id, count(*) AS n FROM deg GROUP BY 1, 2),
m AS (SELECT match_id, team_id, count(*) AS e FROM edges GROUP BY 1, 2)
SELECT d.match_id, d.team_id, d.node AS player_id, coalesce(i, 0)::INT AS in_degree, coalesce(o, 0)::INT AS out_degree,
       degree::INT AS degree, CASE WHEN n >= 2 THEN e / (n * (n - 1)) END AS density
FROM deg d LEFT JOIN ind USING (match_id, team_id, node) LEFT JOIN outd USING (match_id, team_id, node)
JOIN g USING (match_id, team_id) JOIN m USING (match_id, team_id)"""

CLUSTERING_COEFFICIENT_SQL = f"""
WITH {_EDGES_SQL},
u AS (SELECT DISTINCT match_id, team_id, least(src, dst) AS a, greatest(src, dst) AS b FROM edges),
nb AS (SELECT match_id, team_id, a AS node, b AS other FROM u UNION ALL SELECT match_id, team_id, b, a FROM u),
k AS (SELECT match_id, team_id, node, count(*) AS k FROM nb GROUP BY 1, 2, 3),
tri AS (SELECT x.match_id, x.team_id, x.node, count(*) AS t FROM nb x
        JOIN nb y ON x.match_id = y.match_id AND x.team_id = y.team_id AND x.node = y.node AND x.other < y.other
        JOIN u ON u.match_id = x.match_id AND u.team_id = x.team_id AND u.a = x.other AND u.b = y.other
        GROUP BY 1, 2, 3)
SELECT k.match_id, k.team_id, k.node AS player_id, k.k::INT AS neighbours, coalesce(t, 0)::BIGINT AS triangles,
       CASE WHEN k >= 2 THEN coalesce(t, 0) / (k * (k - 1) / 2) ELSE 0 END AS coefficient
FROM k LEFT JOIN tri USING (match_id, team_id, node)"""
