"""Additive per-row explanations of a fitted Spark ML model: interventional Shapley values.

For p features and one background point b (e.g. the training means), the value of a coalition S
for row x is the model's score on the point that takes x's features in S and b's elsewhere. Each
row is expanded to its 2^p coalitions (p is small and fixed), scored in one ``transform``, and the
exact Shapley weights combine the scores; the contributions of a row sum to f(x) - f(b). The work
is linear in rows, so it runs on every scored row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import col_


def _bit(mask: Column, j: int) -> Column:
    return (F.floor(mask / F.lit(2 ** j)) % 2) == 1


def shapley_contributions(model, df: DataFrame, key: str, features: Sequence[str], baseline: dict[str, float],
                          score: str | Column, assemble) -> DataFrame:
    """Per (key, feature): the Shapley contribution to ``score`` of the model's output.

    ``assemble`` turns a DataFrame with the feature columns into the model's input (for example a
    ``VectorAssembler``), ``score`` picks the explained number from the model's output.
    """
    p = len(features)
    masks = df.select(key, *features).withColumn("_mask", F.explode(F.sequence(F.lit(0), F.lit(2 ** p - 1))))
    mixed = masks.select(key, "_mask", *[F.when(_bit(F.col("_mask"), j), F.col(f)).otherwise(F.lit(baseline[f]))
                                         .alias(f) for j, f in enumerate(features)])
    scored = model.transform(assemble(mixed)).select(key, "_mask", col_(score).alias("_v"))
    # a coalition with the feature counts for it, one without counts against it, so every
    # contribution is a fixed weighted sum of the row's scores
    size = sum(F.when(_bit(F.col("_mask"), j), 1).otherwise(0) for j in range(p))

    def weight(others: Column) -> Column:
        return F.factorial(others) * F.factorial(F.lit(p - 1) - others) / F.lit(math.factorial(p))

    signed = [F.when(_bit(F.col("_mask"), j), weight(F.greatest(size - 1, F.lit(0)))).otherwise(-weight(F.least(size, F.lit(p - 1))))
              for j in range(p)]
    sums = scored.groupBy(key).agg(*[F.sum(w * F.col("_v")).alias(f"_c{j}") for j, w in enumerate(signed)])
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_c{j}").alias("contribution")) for j, f in enumerate(features)])
    return sums.select(key, F.inline(pairs))


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def top_reasons(contrib: DataFrame, key: str, n: int = 3) -> DataFrame:
    """The n features with the largest absolute contribution per key, as an ordered array."""
    w = Window.partitionBy(key).orderBy(F.abs("contribution").desc(), F.col("feature"))
    top = contrib.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return top.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_r", "feature", "contribution"))).alias("_t")) \
        .select(key, F.transform("_t", lambda s: F.struct(s["feature"].alias("feature"),
                                                          s["contribution"].alias("contribution"))).alias("reasons"))
