"""Regression models that are trained once, stored, and then score persons as their examination records arrive."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsense.functions.cleaning import clean_cell, is_decimal
from shopsense.operators import features, models
from shopsense.plans.exams import Exams, _materialise, _role_lists

ROLES = ("numerical", "enum", "nlp")


def train_models(spark: SparkSession, folder: str, store: str, held_out: DataFrame | None = None) -> None:
    """Store under ``store`` all that scoring needs: the items with their roles, and one fitted pipeline.

    Only persons with measured targets count, for the choice of items and their roles too. ``held_out(vid)``
    are left out like persons without targets, so that their predictions can be held against what was measured.
    """
    everybody = Exams(spark, folder)
    persons = everybody.train_ids if held_out is None else everybody.train_ids.join(held_out, "vid", "left_anti")
    ex = Exams(spark, folder)
    ex.records = everybody.records.join(persons, "vid", "left_semi")
    items = dict(zip(ROLES, _role_lists(ex), strict=True))
    rows = [(item, role) for role in ROLES for item in items[role]]
    if not rows:
        raise ValueError("no person with targets has items to learn from")
    spark.createDataFrame(rows, "table_id string, role string").coalesce(1).write.parquet(f"{store}/items")
    inputs = features.model_input(ex.wide, *items.values())
    prepared = features.feature_pipeline(*items.values()).fit(inputs)
    unnamed = F.col("features").alias("features", metadata={"ml_attr": {}})
    labelled = _materialise(spark, prepared.transform(inputs).select("vid", unnamed).join(ex.clean_targets, "vid"), "exam-labelled")
    stages = [stage for tuned in models.tune_all(labelled) for stage in models.scoring_stages(labelled, tuned)]
    PipelineModel([*prepared.stages, *stages]).write().save(f"{store}/models")


def values_of_lists(arrivals: DataFrame, items: list[str]) -> DataFrame:
    """One column per item from each person's ``records`` list: its smallest value, cleaned; null if missing or empty."""
    ordered = F.sort_array(F.filter("records", lambda r: r["table_id"].isNotNull()))
    new = lambda r, i: (i == 0) | (F.get("records", i - 1)["table_id"] != r["table_id"])
    entry = lambda r: F.struct(r["table_id"], F.nullif(clean_cell(r["field_results"]), F.lit("")))
    known = arrivals.select("vid", ordered.alias("records")).select(
        "vid", F.map_from_entries(F.transform(F.filter("records", new), entry)).alias("known"))
    return known.select("vid", *[F.try_element_at("known", F.lit(i)).alias(i) for i in items])


def score_arrivals(arrivals: DataFrame, store: str) -> DataFrame:
    """Predict the five targets for ``arrivals(vid, records)``, a table or a stream with one row per person.

    Nothing is trained, and every row is scored by itself. Items that the stored models don't know are ignored,
    and text in an item that held only numbers in training, 'NaN' included, counts as missing.
    """
    spark = arrivals.sparkSession
    items = {role: [] for role in ROLES}
    for item, role in spark.read.parquet(f"{store}/items").orderBy("table_id").collect():  # metadata: one row an item
        items[role].append(item)
    wide = values_of_lists(arrivals, [i for role in ROLES for i in items[role]])
    numbers = {i: F.when(is_decimal(F.col(f"`{i}`")), F.col(f"`{i}`")) for i in items["numerical"]}
    wide = wide.withColumns(numbers) if numbers else wide
    scored = PipelineModel.load(f"{store}/models").transform(features.model_input(wide, *items.values()))
    return scored.select("vid", *models.TARGETS)
