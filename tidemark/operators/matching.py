"""Match each treated row to its nearest control by a score, within a caliper.

Rows are sorted by score and dealt into ranges, so one large group spans many tasks. The nearest
control below a treated row is the last control before it in order, the nearest above the last one
before it in reverse order; what a range needs from its neighbours is one row each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sequences import sequence_context
from tidemark.session import work_dir


def nearest_match(rows: DataFrame, group: str, id_cols: Sequence[str], score: str, treated: Column, caliper: Column | float,
                  partitions: int | None = None) -> DataFrame:
    """The treated rows with ``control``, the nearest control of their ``group`` as a struct of its
    columns, or null if none lies within ``caliper`` of the score.

    ``id_cols`` identify a row. Controls may serve several rows. Of two equally near controls the one
    with the lower score is taken, of equal scores the one last in order of ``id_cols``. Rows without a score take no part.
    """
    columns = [F.col(c) for c in rows.columns]
    ready = rows.filter(F.col(score).isNotNull()).select(F.struct(*columns).alias("row"), F.col(group).alias("group"), F.col(score).alias("up"), (-F.col(score)).alias("down"),
                                                         treated.cast("int").alias("treated"), *[F.col(c).alias(f"id{i}") for i, c in enumerate(id_cols)])
    ready = ready.withColumn("control", F.when(F.col("treated") == 0, F.col("row")))
    ids = [f"id{i}" for i in range(len(id_cols))]

    def before(order: str) -> DataFrame:
        # controls come before treated rows of the same score, so either direction finds them
        known = sequence_context(ready, "group", [order, "treated", *ids], tails=["control"], n=1, partitions=partitions)
        return known.filter("treated = 1").select("group", *ids, "row", "up", F.try_element_at("tail_control", F.lit(1)).alias(order + "_control"))

    both = before("up").join(before("down").drop("row", "up"), ["group", *ids])
    gaps = [F.abs(F.col(f"{side}_control")[score] - F.col("up")) for side in ("up", "down")]
    nearest = F.when(gaps[1].isNull() | (gaps[0] <= gaps[1]), F.col("up_control")).otherwise(F.col("down_control"))
    return both.select("row.*", F.when(F.least(*gaps) <= caliper, nearest).alias("control"))


def nearest_within(treated: DataFrame, controls: DataFrame, group: Sequence[str], measures: Sequence[str], id_col: str,
                   caliper: float = 1.0, finest: float = 1 / 16) -> DataFrame:
    """Per row of ``treated`` with a control of its group within ``caliper``: ``id_col``, ``group``, ``control`` (its id) and ``distance``.

    Distances are Euclidean over ``measures``; ties go to the smaller id. Space is cut into cells, so a
    row meets only controls near it. Cells start small and double for rows that found nothing within
    one cell's width; what is found within it is sure to be the nearest.
    """
    work_dir(treated.sparkSession)
    keys, plane = [*group, id_col], measures[:2]
    pack = F.array(*[F.col(m).cast("double") for m in measures])
    left = treated.select(*keys, pack.alias("at")).checkpoint()
    there = controls.select(*group, F.col(id_col).alias("control"), pack.alias("to"))
    width, found = min(finest, caliper), []
    while True:
        cells = [F.floor(F.col(c)[i] / width).alias(f"cell{i}") for c in ("at", "to") for i in range(len(plane))]
        around = left.select(*keys, "at", *cells[:len(plane)])
        for i in range(len(plane)):
            around = around.withColumn(f"cell{i}", F.explode(F.sequence(F.col(f"cell{i}") - 1, F.col(f"cell{i}") + 1)))
        gaps = F.zip_with("at", "to", lambda a, b: (a - b) * (a - b))
        distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap))
        near = (around.join(there.select("*", *cells[len(plane):]), [*group, *[f"cell{i}" for i in range(len(plane))]])
                .withColumn("distance", distance).filter(F.col("distance") <= width)
                .groupBy(*keys).agg(F.min(F.struct("distance", "control")).alias("nearest")).checkpoint())
        found.append(near)
        if width >= caliper:
            break
        left = left.join(near, keys, "left_anti").checkpoint()
        width = min(2 * width, caliper)
    return reduce(DataFrame.unionByName, found).select(*keys, "nearest.control", "nearest.distance")
