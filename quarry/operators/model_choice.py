"""Choosing the measures of a least-squares regression by cross-validation, from one scan of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.models import non_null_rows


@dataclass
class Moments:
    """Row count, column means and summed products of the deviations from them."""

    n: int
    mean: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        gap = other.mean - self.mean
        return Moments(n, self.mean + gap * (other.n / n), self.products + other.products + np.outer(gap, gap) * (self.n * other.n / n))

    def fit(self, columns: list[int]) -> tuple[np.ndarray, float]:
        """Weights of ``columns`` and intercept for the first column; the least weights if several fit equally."""
        scale = np.sqrt(np.diag(self.products)[columns])
        scale[scale == 0] = 1.0
        square = self.products[np.ix_(columns, columns)] / np.outer(scale, scale)
        weights = np.linalg.lstsq(square, self.products[columns, 0] / scale, rcond=1e-12)[0] / scale
        return weights, float(self.mean[0] - weights @ self.mean[columns])

    def squared_error(self, columns: list[int], weights: np.ndarray, intercept: float) -> float:
        """Summed squared error of these weights over the rows."""
        line = np.zeros(len(self.mean))
        line[0], line[columns] = 1.0, -weights
        return float(line @ self.products @ line + self.n * (line @ self.mean - intercept) ** 2)


def fold_moments(rows: DataFrame, fold: Column, columns: Sequence[str]) -> dict[int, Moments]:
    """The moments of ``columns`` in every fold: one pass, and one row per fold and task shuffled."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    found = rows.groupBy(fold.alias("fold")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in columns]).alias("mean"),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).alias("covariance"))
    folds = {}
    for row in found.collect():
        products = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, row["covariance"]):
            products[i, j] = products[j, i] = value * row["n"]
        folds[row["fold"]] = Moments(row["n"], np.array(row["mean"]), products)
    return folds


@dataclass
class MeasureChoice:
    errors: DataFrame             # measures, rmse: one row per combination
    best: list[str]               # the combination with the lowest rmse
    coefficients: DataFrame       # term, coefficient of its fit over all rows


def choose_measures(df: DataFrame, label: str, measures: Sequence[str], fold: Column) -> MeasureChoice:
    """Cross-validated error of a regression of ``label`` on every combination of ``measures``.

    Rows need the label and every measure. Each fold's rows are predicted by a fit over all others.
    Fits and errors both follow from the moments of the folds, so the rows are read once however
    many combinations there are. With equal errors the shorter, earlier combination is best.
    """
    folds = fold_moments(non_null_rows(df, [label, *measures]), fold, [label, *measures])
    if len(folds) < 2:
        raise ValueError("cross-validation needs complete rows in two folds at least")
    rest = {held: sum((m for f, m in sorted(folds.items()) if f != held), Moments(0, np.zeros(len(measures) + 1), 0.0)) for held in folds}
    total = sum(m.n for m in folds.values())
    errors = []
    for size in range(1, len(measures) + 1):
        for columns in combinations(range(1, len(measures) + 1), size):
            squares = sum(folds[f].squared_error(list(columns), *rest[f].fit(list(columns))) for f in sorted(folds))
            errors.append((columns, float(np.sqrt(max(squares, 0.0) / total))))
    name = lambda columns: [measures[c - 1] for c in columns]
    best = min(errors, key=lambda e: e[1])[0]
    held = min(folds)
    weights, intercept = (rest[held] + folds[held]).fit(list(best))
    spark = df.sparkSession
    return MeasureChoice(
        spark.createDataFrame([(", ".join(name(c)), e) for c, e in errors], "measures string, rmse double"), name(best),
        spark.createDataFrame([*zip(name(best), weights.tolist()), ("intercept", intercept)], "term string, coefficient double"))
