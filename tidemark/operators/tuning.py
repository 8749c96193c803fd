"""Hyper-parameter search with folds that go forward in time: a model is judged only on seasons that
come after all those it was trained on. Each fit is a distributed Spark ML fit."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forward_folds(df: DataFrame, season: str = "season", folds: int = 3) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Pairs of training rows and the rows of the next block of seasons; fewer with few seasons."""
    seasons = [r[0] for r in df.select(season).distinct().orderBy(season).collect()]
    starts = sorted({len(seasons) * k // (folds + 1) for k in range(1, folds + 1)} - {0})
    for start, end in zip(starts, [*starts[1:], len(seasons)]):
        yield df.filter(F.col(season) < seasons[start]), df.filter(F.col(season).between(seasons[start], seasons[end - 1]))


def grid_search(pipeline: Pipeline, estimator, grid: dict, df: DataFrame, evaluator: Evaluator, folds: int = 3, season: str = "season"):
    """Best pipeline over the parameter ``grid`` ({param: [values]}) by forward folds.

    Returns the best candidate refitted on all rows and a list of (params, mean metric) for every
    candidate. With a single season nothing can be compared: the first candidate is taken, its metric is None.
    """
    candidates = [dict(zip(grid, values)) for values in product(*grid.values())]
    maps = [{getattr(estimator, name): value for name, value in c.items()} for c in candidates]
    metrics: list[list[float]] = [[] for _ in candidates]
    for train, later in forward_folds(df, season, folds):
        train, later = train.cache(), later.cache()
        for found, params in zip(metrics, maps):
            found.append(evaluator.evaluate(pipeline.fit(train, params).transform(later)))
        train.unpersist()
        later.unpersist()
    scores = [(c, sum(m) / len(m) if m else None) for c, m in zip(candidates, metrics)]
    best = 0
    if metrics[0]:
        best = (max if evaluator.isLargerBetter() else min)(range(len(maps)), key=lambda i: scores[i][1])
    return pipeline.fit(df, maps[best]), scores
