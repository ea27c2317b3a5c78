"""Column choice, tuning and prediction on made-up persons whose target follows one column."""

import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from shopsense.operators import models


def made_persons(spark):
    """Column 2 drives ``a``; 0 is constant, 1 is filled for one person; ``b`` is always 7, ``c`` mostly unknown."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        x = rng.random()
        vector = [5.0, float(i == 9), x, *(rng.random() for _ in range(40))]
        rows.append((f"p{i}", Vectors.dense(vector), None if i % 50 == 0 else 10 * x + rng.random(), 7.0, 1.0 if i == 3 else None))
    return spark.createDataFrame(rows, ["vid", "features", "a", "b", "c"]).cache()


@pytest.fixture(scope="module")
def persons(spark):
    return made_persons(spark)


def test_columns_that_go_with_the_target(persons):
    known = persons.where("a is not null")
    assert models.closest_columns(known, "a", most=1) == [2]
    assert not {0, 1} & set(models.closest_columns(known, "a", most=99))
    assert models.closest_columns(persons, "b") == []


def test_tuned_model_beats_the_mean_and_repeats(persons):
    first, again = (models.tune_gbt(persons, "a", [2, 5], [2, 3]) for _ in range(2))
    assert first == again and first.rmse < 0.5 * first.mean_rmse
    assert first.best_iter in (2, 5) and first.best_depth in (2, 3)


def test_targets_without_anything_to_learn_get_the_mean(persons):
    tuned = models.tune_all(persons, ["b", "c"], [2], [2])
    assert [(t.rmse, t.columns) for t in tuned] == [(0.0, []), (None, [])]
    found = models.predict_all(persons, persons.limit(20), tuned)
    assert {tuple(r)[1:] for r in found.collect()} == {(7.0, 1.0)}


def test_predictions_of_persons_not_trained_on(persons):
    out = models.in_train_share(8, 0.8)
    train, rest = persons.where(out), persons.where(~out & F.col("a").isNotNull())
    tuned = models.tune_all(train, ["a"], [5], [3])
    found = models.predict_all(train, rest, tuned).withColumnRenamed("a", "guess").join(rest, "vid")
    ratio = found.select(F.sqrt(F.avg((F.col("guess") - F.col("a")) ** 2)) / F.stddev("a")).first()[0]
    assert found.count() == rest.count() and ratio < 0.5
