"""Search how fast form fades and when extra rest stops paying, for the match mix model.

Every setting's regressors are sums of the same few columns: rest saturated at each half-value, and
the points of each of the last matches. One pass over the matches adds up the products of those
columns; the normal equations of all settings then come from that small matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.regression import product_sums
from tidemark.operators.sequences import sequence_context
from tidemark.plans.common import CURRENT_MATCHES_SQL, club_rows, current_matches

DECAYS = range(0, 100, 10)      # per cent of its weight that a result keeps from one match to the next
HALF_RESTS = range(1, 15)       # days of rest that give half of the full effect
MATCHES = 5                     # results that make up a club's form
COLLINEAR = 1e-9


def club_histories(matches: DataFrame) -> DataFrame:
    """Per club and kickoff with an earlier match: rest in whole days and past, the points of its last
    results, newest first. ``matches`` are current ones, played or not."""
    sides = club_rows(matches)
    result = F.when((F.col("status") == "played") & F.col("points").isNotNull(), F.struct("match_id", "points"))
    # matches that start together don't count for each other
    stops = sides.groupBy("club_id", "kickoff").agg(F.array_sort(F.collect_list(result)).alias("results"))
    stops = stops.withColumn("results", F.when(F.size("results") > 0, F.col("results.points")))
    known = sequence_context(stops, "club_id", ["kickoff"], lags=["kickoff"], tails=["results"], n=MATCHES)
    seconds = lambda c: F.col(c).cast("timestamp").cast("long")
    return (known.filter("prev_kickoff is not null")
            .select("club_id", "kickoff", F.floor((seconds("kickoff") - seconds("prev_kickoff")) / 86400).alias("rest"),
                    F.slice(F.reverse(F.flatten("tail_results")), 1, MATCHES).alias("past")))


def mix_search_rows(matches: DataFrame) -> DataFrame:
    """Scored matches of two clubs with a history: goal difference, and rest and past of both sides."""
    known = club_histories(matches)
    home, away = (known.select(F.col("club_id").alias(f"{side}_club_id"), "kickoff", F.struct("rest", "past").alias(side)) for side in ("home", "away"))
    scored = matches.filter("status = 'played' and home_goals is not null and away_goals is not null")
    return (scored.join(home, ["home_club_id", "kickoff"]).join(away, ["away_club_id", "kickoff"])
            .select((F.col("home_goals") - F.col("away_goals")).alias("difference"), "home", "away"))


def search_transforms(rows: DataFrame, decays: Sequence[int] = DECAYS, half_rests: Sequence[int] = HALF_RESTS) -> list[tuple]:
    """Least squares per setting: (decay_pct, half_rest, n, rest_effect, form_effect, r2, best)."""
    def gap(value) -> F.Column:
        return (value(F.col("home")) - value(F.col("away"))).cast("double")

    rested = [gap(lambda side, h=h: side["rest"] / (side["rest"] + h)) for h in half_rests]
    points = [gap(lambda side, j=j: F.coalesce(F.get(side["past"], F.lit(j)), F.lit(0))) for j in range(MATCHES)]
    columns = [F.lit(1.0), F.col("difference").cast("double"), *rested, *points]
    sums = product_sums(rows.select(*(c.alias(f"c{i}") for i, c in enumerate(columns))))
    n, found = int(round(sums[0, 0])), []
    for decay in decays:
        for k, half_rest in enumerate(half_rests):
            pick = np.zeros((3, len(sums)))             # difference, rested, form
            pick[0, 1] = pick[1, 2 + k] = 1
            pick[2, 2 + len(rested):] = (decay / 100) ** np.arange(MATCHES)
            means = pick @ sums[0] / max(n, 1)
            (yy, *xy), *xx = pick @ sums @ pick.T - n * np.outer(means, means)
            xx = np.array(xx)[:, 1:]
            scale = xx[0, 0] * xx[1, 1]
            fit = (None, None, None)
            if n >= 4 and min(xx[0, 0], xx[1, 1]) > COLLINEAR * n and np.linalg.det(xx) > COLLINEAR * scale:
                effects = np.linalg.solve(xx, xy)
                fit = (*map(float, effects), float(effects @ xy / yy) if yy > COLLINEAR * n else None)
            found.append((decay, half_rest, n, *fit))
    best = min((r for r in found if r[5] is not None), key=lambda r: (-r[5], r[0], r[1]), default=None)
    return [(*r, r is best) for r in found]


def mix_transform_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit of the goal difference on rest and form for every carry-over and saturation, the best marked."""
    return spark.createDataFrame(search_transforms(mix_search_rows(current_matches(spark, data_dir))),
                                 "decay_pct int, half_rest int, n long, rest_effect double, form_effect double, r2 double, best boolean")


MIX_TRANSFORM_SEARCH_SQL = f"""
WITH {CURRENT_MATCHES_SQL},
sides AS (SELECT match_id, kickoff, home_club_id AS club_id, status = 'played' AND home_goals IS NOT NULL AND away_goals IS NOT NULL AS ok,
                 CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END AS pts FROM current_matches
          UNION ALL
          SELECT match_id, kickoff, away_club_id, status = 'played' AND home_goals IS NOT NULL AND away_goals IS NOT NULL,
                 CASE WHEN home_goals < away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END FROM current_matches),
known AS (SELECT match_id, club_id, floor(epoch(kickoff - max(kickoff) OVER earlier) / 86400) AS rest,
                 list_reverse(coalesce(list(pts) FILTER (ok) OVER earlier, [])) AS past
          FROM sides WINDOW earlier AS (PARTITION BY club_id ORDER BY kickoff RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)),
grid AS (SELECT (d * 10)::INT AS decay_pct, h::INT AS half_rest FROM range(10) a(d), range(1, 15) b(h)),
form AS (SELECT match_id, club_id, decay_pct, half_rest, rest / (rest + half_rest) AS rested,
                coalesce(past[1], 0) + (decay_pct / 100) * coalesce(past[2], 0) + (decay_pct / 100) ^ 2 * coalesce(past[3], 0)
                + (decay_pct / 100) ^ 3 * coalesce(past[4], 0) + (decay_pct / 100) ^ 4 * coalesce(past[5], 0) AS form
         FROM known, grid WHERE rest IS NOT NULL),
x AS (SELECT decay_pct, half_rest, home_goals - away_goals AS y, h.rested - a.rested AS r, h.form - a.form AS f
      FROM played p JOIN form h ON h.match_id = p.match_id AND h.club_id = p.home_club_id
      JOIN form a USING (decay_pct, half_rest) WHERE a.match_id = p.match_id AND a.club_id = p.away_club_id),
s AS (SELECT decay_pct, half_rest, count(*) AS n, var_pop(r) AS rr, var_pop(f) AS ff, var_pop(y) AS yy, covar_pop(r, f) AS rf,
             covar_pop(y, r) AS yr, covar_pop(y, f) AS yf FROM x GROUP BY 1, 2),
e AS (SELECT *, (yr * ff - yf * rf) / (rr * ff - rf * rf) AS rest_effect, (yf * rr - yr * rf) / (rr * ff - rf * rf) AS form_effect FROM s),
q AS (SELECT *, (rest_effect * yr + form_effect * yf) / yy AS r2 FROM e)
SELECT decay_pct, half_rest, n, rest_effect, form_effect, r2,
       row_number() OVER (ORDER BY r2 DESC, decay_pct, half_rest) = 1 AS best FROM q"""
