"""Boosted-tree regression per target: seeded grid search on an 80/20 split, then scoring.

Trees are grown on the columns that go most closely with the target. The full vectors have thousands of hashed
text positions, most of them empty for nearly everybody: they cost time in every tree and fit noise.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TARGETS = ["sys_bp", "dia_bp", "triglyceride", "hdl", "ldl"]
ITERATIONS = [5, 10, 15]
DEPTHS = [5, 7, 9]
TRAIN_SHARE = 0.8
SEED = 42
COLUMNS = 30  # columns that trees may split by
LEAST_SHARE = 0.02  # of persons that a column must tell something about
LEAST_PERSONS = 20  # on each side of a split
STEP = 0.1
ROWS_A_PARTITION = 20_000


@dataclass(frozen=True)
class Tuned:
    target: str
    best_iter: int
    best_depth: int
    rmse: float | None
    mean_rmse: float | None
    columns: list[int]


def closest_columns(train: DataFrame, label: str, most: int = COLUMNS, least_share: float = LEAST_SHARE) -> list[int]:
    """Positions of ``features`` with the strongest linear correlation to ``label``.

    Columns that are constant, or zero for all but ``least_share`` of the rows, are left out. Summaries of
    the vectors are all that is needed: their mean weighted by the label holds the covariance.
    """
    low, high, n = train.agg(F.min(label), F.max(label), F.count("*")).first()
    if not n or low == high:
        return []
    vectors = F.col("features")
    plain = Summarizer.metrics("mean", "std", "numNonZeros").summary(vectors)
    weighted = Summarizer.metrics("mean").summary(vectors, F.col(label) - F.lit(low))
    row = train.select(plain.alias("p"), weighted.alias("w")).first()
    mean, spread, filled = (row.p[name].toArray() for name in ("mean", "std", "numNonZeros"))
    usable = np.flatnonzero((spread > 0) & (filled >= max(2, least_share * n)))
    # All columns share the label's own mean and spread, so these drop out of the order.
    strength = np.abs(row.w["mean"].toArray()[usable] - mean[usable]) / spread[usable]
    return sorted(usable[np.lexsort((usable, -strength))][:most].tolist())


def _gathered(rows: DataFrame) -> DataFrame:
    """Rows in as few partitions as they need: each level of each tree is a job over all of them."""
    return rows.coalesce(max(1, rows.count() // ROWS_A_PARTITION))


def _sliced(rows: DataFrame, columns: list[int], *keep: str) -> DataFrame:
    return VectorSlicer(inputCol="features", outputCol="few", indices=columns).transform(rows).select("few", *keep)


def _boosted(label: str, iterations: int, depth: int, seed: int) -> GBTRegressor:
    """Deterministic boosting: all rows and all columns in every tree."""
    return GBTRegressor(featuresCol="few", labelCol=label, seed=seed, maxIter=iterations, maxDepth=depth, stepSize=STEP,
                        minInstancesPerNode=LEAST_PERSONS, subsamplingRate=1.0, featureSubsetStrategy="all")


def in_train_share(seed: int, share: float) -> Column:
    """A seeded share of persons by a hash of ``vid``, however the rows are partitioned."""
    return F.pmod(F.xxhash64("vid", F.lit(seed)), F.lit(10_000)) < round(share * 10_000)


def tune_gbt(data: DataFrame, label: str, iterations=ITERATIONS, depths=DEPTHS, seed: int = SEED,
             train_share: float = TRAIN_SHARE) -> Tuned:
    """Pick the boosted-tree settings with the least validation RMSE.

    ``data`` has ``vid``, ``features`` and ``label``; rows with a null label are left out. Columns are chosen
    from the training share alone.

    The first k trees of a model grown to the largest iteration count are exactly the k-iteration model. One
    fit per depth therefore scores every iteration count, through ``evaluateEachIteration``. Without rows on
    either side, or without a column to split by, there is nothing to tune: the errors are those of the mean.
    """
    rows = data.where(F.col(label).isNotNull())
    trains = in_train_share(seed, train_share)
    mean = rows.where(trains).agg(F.avg(label)).first()[0]
    error = rows.where(~trains).agg(F.sqrt(F.avg(F.pow(F.col(label) - F.lit(mean), 2)))).first()[0]
    columns = closest_columns(rows.where(trains), label)
    if error is None or not columns:
        return Tuned(label, min(iterations), min(depths), error, error, columns)
    train, valid = (_gathered(_sliced(rows.where(side), columns, label)).cache() for side in (trains, ~trains))
    try:
        def fit(depth: int) -> list[tuple[float, int, int]]:
            errors = _boosted(label, max(iterations), depth, seed).fit(train).evaluateEachIteration(valid, "squared")
            return [(math.sqrt(errors[k - 1]), k, depth) for k in iterations]

        with ThreadPoolExecutor(len(depths)) as pool:
            best, best_iter, best_depth = min(score for scores in pool.map(fit, depths) for score in scores)
        return Tuned(label, best_iter, best_depth, best, error, columns)
    finally:
        train.unpersist()
        valid.unpersist()


def tune_all(data: DataFrame, targets=TARGETS, iterations=ITERATIONS, depths=DEPTHS, seed: int = SEED) -> list[Tuned]:
    """Tune every target, all at once: a tree's levels are many short jobs, which leave a cluster idle one by one."""
    with ThreadPoolExecutor(len(targets)) as pool:
        return list(pool.map(lambda t: tune_gbt(data, t, iterations, depths, seed), targets))


def tuning_table(spark: SparkSession, results: list[Tuned]) -> DataFrame:
    """The tuning results as a DataFrame (one row per target)."""
    rows = [(r.target, r.best_iter, r.best_depth, r.rmse, r.mean_rmse) for r in results]
    return spark.createDataFrame(rows, "target string, best_iter int, best_depth int, rmse double, mean_rmse double")


def fit_and_predict(train: DataFrame, score: DataFrame, tuned: Tuned, seed: int = SEED) -> DataFrame:
    """Refit the chosen settings on all labelled training rows and predict ``score`` rows.

    Without a column to split by, everybody is given the mean.
    """
    label = tuned.target
    rows = train.where(F.col(label).isNotNull())
    if not tuned.columns:
        return score.select("vid", F.lit(rows.agg(F.avg(label)).first()[0]).cast("double").alias(label))
    model = _boosted(label, tuned.best_iter, tuned.best_depth, seed).fit(_gathered(_sliced(rows, tuned.columns, label)))
    return model.transform(_sliced(score, tuned.columns, "vid")).select("vid", F.col("prediction").alias(label))


def scoring_stages(train: DataFrame, tuned: Tuned, seed: int = SEED) -> list:
    """Fitted pipeline stages that add a column named like the target with its prediction from ``features``.

    Without a column to split by, everybody is given the mean, or null if nobody has the target.
    """
    label = tuned.target
    rows = train.where(F.col(label).isNotNull())
    if not tuned.columns:
        mean = rows.agg(F.avg(label)).first()[0]
        return [SQLTransformer(statement=f"SELECT *, CAST({'NULL' if mean is None else repr(mean)} AS DOUBLE) AS {label} FROM __THIS__")]
    model = _boosted(label, tuned.best_iter, tuned.best_depth, seed).fit(_gathered(_sliced(rows, tuned.columns, label)))
    few = f"few_{label}"
    return [VectorSlicer(inputCol="features", outputCol=few, indices=tuned.columns), model.setFeaturesCol(few).setPredictionCol(label)]


def predict_all(train: DataFrame, score: DataFrame, tuned: list[Tuned], seed: int = SEED) -> DataFrame:
    """One row per person of ``score`` with a prediction of every tuned target."""
    with ThreadPoolExecutor(len(tuned)) as pool:
        predictions = list(pool.map(lambda t: fit_and_predict(train, score, t, seed), tuned))
    return reduce(lambda a, b: a.join(b, "vid"), predictions)
