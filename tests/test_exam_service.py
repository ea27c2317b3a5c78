"""Stored examination models: values taken from record lists, and scores that depend on one person alone."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shopsense.operators import models
from shopsense.operators.exams import nested_records
from shopsense.plans.exam_service import score_arrivals, train_models, values_of_lists
from shopsense.plans.exams import Exams
from tests.test_models import made_persons


def test_lists_hold_the_values_of_the_wide_table(spark, data_root):
    ex = Exams(spark, os.path.join(data_root, "odd"))
    found = values_of_lists(nested_records(ex.records), [*ex.items, "unknown"])
    assert found.where("unknown is not null").count() == 0
    found = found.drop("unknown")
    assert found.exceptAll(ex.wide).count() == 0 and found.count() == ex.wide.count() > 0


def test_stored_stages_predict_like_the_batch_job(spark, tmp_path):
    persons = made_persons(spark)
    tuned = models.tune_all(persons, ["a", "b"], [2], [3])
    stages = [stage for t in tuned for stage in models.scoring_stages(persons, t)]
    PipelineModel(stages).write().save(str(tmp_path / "models"))
    new = persons.select("vid", "features")
    found = PipelineModel.load(str(tmp_path / "models")).transform(new).select("vid", "a", "b")
    assert found.exceptAll(models.predict_all(persons, new, tuned)).count() == 0


def test_scores_of_a_person_ignore_others(spark, data_root, tmp_path):
    folder, store = os.path.join(data_root, "sf0.001"), str(tmp_path / "store")
    train_models(spark, folder, store)
    arrivals = nested_records(Exams(spark, folder).records).limit(20).cache()
    together = {r.vid: r for r in score_arrivals(arrivals, store).collect()}
    one = arrivals.orderBy("vid").limit(1)
    assert len(together) == arrivals.count()
    assert all(together[r.vid] == r for r in score_arrivals(one, store).collect())
    odd = one.select(F.lit("new").alias("vid"), F.expr("array(named_struct('table_id', 'never seen', 'field_results', 'x'))").alias("records"))
    empty = odd.select(F.lit("none").alias("vid"), F.slice("records", 1, 0).alias("records"))
    unreadable = one.select(F.lit("text").alias("vid"), F.transform("records", lambda r: r.withField("field_results", F.lit("NaN"))).alias("records"))
    assert {r.vid for r in score_arrivals(odd.union(empty).union(unreadable), store).collect()} == {"new", "none", "text"}
