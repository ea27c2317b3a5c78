"""Health-check jobs over a folder of tables (``exam_records``, ``exam_targets``).

The flow of the full job: clean and pivot the long records, profile items
(null shares, constant items, cardinality), give each remaining item a role
(numerical, enum or free text), build features fitted on training persons,
tune one boosted-tree model per target and predict every test person.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsense.functions.cleaning import clean_target
from shopsense.operators import exams, features, models, ranks
from shopsense.operators.joins import broadcast_if_small
from shopsense.session import checkpoint_root, use_utc, work_path
from shopsense.sinks.delimited import write_delimited
from shopsense.sinks.tables import write_table
from shopsense.sources.tables import read_table

ON_LIMIT = 1e-9  # a reading this near to a limit lies on it


@dataclass
class Exams:
    """Shared stages of the examination jobs, built lazily from one folder."""

    spark: SparkSession
    folder: str

    def __post_init__(self):
        use_utc(self.spark)

    @cached_property
    def records(self) -> DataFrame:
        return read_table(self.spark, self.folder, "exam_records")

    @cached_property
    def targets(self) -> DataFrame:
        return read_table(self.spark, self.folder, "exam_targets")

    @cached_property
    def items(self) -> list[str]:
        return exams.item_codes(self.records)

    @cached_property
    def wide(self) -> DataFrame:
        """One row per person, one column per item.

        Checkpointed: the stored text, profiling, roles and every feature fit read it, so the
        pivot runs once and later lineage starts from stored files.
        """
        checkpoint_root(self.spark)
        return exams.pivot_wide(self.records, self.items).checkpoint(eager=True)

    @cached_property
    def long_values(self) -> DataFrame:
        """persons x items, null where missing or cleaned to empty (the wide table, unpivoted)."""
        return exams.wide_to_long(self.wide, self.items)

    @cached_property
    def candidates(self) -> DataFrame:
        return exams.candidates(self.long_values, self.records)

    @cached_property
    def roles(self) -> DataFrame:
        return exams.roles_by_threshold(self.candidates)

    @cached_property
    def split(self) -> tuple[DataFrame, DataFrame]:
        return features.persons(self.records, self.targets)

    @property
    def train_ids(self) -> DataFrame:
        return self.split[0]

    def role_items(self, role: str) -> DataFrame:
        return features.items_with_role(self.roles, role)

    @cached_property
    def term_rows(self) -> DataFrame:
        return features.text_term_rows(self.long_values, self.role_items("nlp"))

    @cached_property
    def clean_targets(self) -> DataFrame:
        return self.targets.select("vid", *[clean_target(F.col(t)).alias(t) for t in models.TARGETS])


def _readings(ex: Exams) -> DataFrame:
    """``(vid, name, reading)`` of all items that are numbers throughout; missing values have no row."""
    numbers = ex.roles.where("kind = 'number'").select("table_id")
    rows = ex.long_values.join(numbers, "table_id", "left_semi").select("vid", F.col("table_id").alias("name"), F.col("value").try_cast("double").alias("reading"))
    return rows.where("reading IS NOT NULL")


def _measured(ex: Exams) -> DataFrame:
    """``(vid, name, reading)`` of the five targets."""
    return ex.clean_targets.unpivot("vid", models.TARGETS, "name", "reading").where("reading IS NOT NULL")


def exam_item_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank correlation of every numeric item with every target, over the persons who have both."""
    ex = Exams(spark, folder)
    x = _readings(ex).select("vid", F.col("name").alias("table_id"), F.col("reading").alias("x"))
    y = _measured(ex).select("vid", F.col("name").alias("target"), F.col("reading").alias("y"))
    found = ranks.rank_correlations(x.join(y, "vid"), ["table_id", "target"])
    every = ex.roles.where("kind = 'number'").select("table_id", F.explode(F.array(*map(F.lit, models.TARGETS))).alias("target"))
    return every.join(found, ["table_id", "target"], "left").select("table_id", "target", F.coalesce("n", F.lit(0)).alias("persons"), "correlation")


def exam_outliers(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Readings and targets further from the quartiles of their kind than ``factor`` times the quartiles' span."""
    ex = Exams(spark, folder)
    rows = _readings(ex).withColumn("source", F.lit("record")).unionByName(_measured(ex).withColumn("source", F.lit("target")))
    limits = broadcast_if_small(ranks.quartile_limits(rows, ["source", "name"], "reading", factor))
    outside = (F.col("reading") < F.col("low") - ON_LIMIT) | (F.col("reading") > F.col("high") + ON_LIMIT)
    return rows.join(limits, ["source", "name"]).where(outside).select("source", "name", "vid", "reading", "low", "high")


def exam_cell_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw value with its cleaned form."""
    return exams.cleaned_cells(Exams(spark, folder).records)


def exam_item_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct values per item, stored as comma-separated text with a header."""
    card = exams.item_cardinality(Exams(spark, folder).records)
    write_delimited(card, work_path(spark, "item-cardinality"))
    return card


def exam_item_value_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Items with few values: how many and which."""
    return exams.item_value_sets(Exams(spark, folder).records)


def exam_nested_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's records as one sorted list."""
    return exams.nested_records(Exams(spark, folder).records)


def exam_item_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The most common item's first value per person, from the nested lists."""
    ex = Exams(spark, folder)
    return exams.extract_item(exams.nested_records(ex.records), exams.most_common_item(ex.records))


def exam_pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table, stored as '$'-separated text, returned in long form."""
    ex = Exams(spark, folder)
    write_delimited(ex.wide, work_path(spark, "exam-wide"), sep="$")
    return ex.long_values


def exam_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share per item of the wide table; items above 90% are dropped."""
    return exams.null_profile(Exams(spark, folder).long_values)


def exam_constant_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with a single distinct value."""
    return exams.constant_items(Exams(spark, folder).records)


def exam_roles_by_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Roles by the rows-per-distinct-value ratio rule."""
    return exams.roles_by_ratio(Exams(spark, folder).candidates)


def exam_roles_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Roles by the distinct-count threshold rule with the free-text override."""
    return Exams(spark, folder).roles


def exam_target_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """The five measured targets as numbers."""
    return Exams(spark, folder).clean_targets


def exam_text_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of every free-text item per person."""
    return Exams(spark, folder).term_rows


def exam_hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts of each free-text item in 1,000 hashed buckets."""
    return features.hashed_term_counts(Exams(spark, folder).term_rows)


def exam_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights per person, item and term, fitted on training persons."""
    ex = Exams(spark, folder)
    return features.tf_idf(ex.term_rows, ex.train_ids)


def exam_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of each enum value by training frequency."""
    ex = Exams(spark, folder)
    return features.category_index(ex.long_values, ex.role_items("enum"), ex.train_ids)


def exam_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot size and position per person and enum item."""
    ex = Exams(spark, folder)
    return features.one_hot_positions(ex.long_values, ex.role_items("enum"), ex.train_ids)


def exam_min_max_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Numerical items scaled by training minimum and maximum."""
    ex = Exams(spark, folder)
    return features.min_max_scaled(ex.long_values, ex.role_items("numerical"), ex.train_ids)


def _role_lists(ex: Exams) -> tuple[list[str], list[str], list[str]]:
    """Item codes per role: metadata, a few hundred short strings at most."""
    rows = ex.roles.select("table_id", "role").collect()

    def pick(role: str) -> list[str]:
        return sorted(x.table_id for x in rows if x.role == role)

    return pick("numerical"), pick("enum"), pick("nlp")


def feature_table(ex: Exams, train_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(features of every person, labelled training rows): fitted on ``train_ids`` only, by default all training persons."""
    numeric, enums, texts = _role_lists(ex)
    inputs = features.model_input(ex.wide, numeric, enums, texts)
    trained = train_ids if train_ids is not None else ex.train_ids
    model = features.feature_pipeline(numeric, enums, texts).fit(inputs.join(trained, "vid", "left_semi"))
    # The names of thousands of vector positions would travel with every task of every fit.
    unnamed = F.col("features").alias("features", metadata={"ml_attr": {}})
    table = _materialise(ex.spark, model.transform(inputs).select("vid", unnamed), "exam-features")
    return table, table.join(trained, "vid", "left_semi").join(ex.clean_targets, "vid", "inner")


def _materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` in the checkpoint folder and read it back: later fits start from here."""
    path = work_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def exam_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """One assembled feature vector per person, stored as Parquet."""
    return feature_table(Exams(spark, folder))[0]


def exam_gbt_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Best boosted-tree settings per target, with validation RMSE and the mean predictor's RMSE."""
    _, labelled = feature_table(Exams(spark, folder))
    return models.tuning_table(spark, models.tune_all(_materialise(spark, labelled, "exam-labelled")))


def predict_targets(spark: SparkSession, ex: Exams, held_out: DataFrame | None = None) -> DataFrame:
    """Predictions of the five targets for the test persons.

    ``held_out(vid)`` are labelled persons to treat as test persons instead: no feature and no model learns
    from them, so that their predictions can be held against what was measured.
    """
    train_ids = ex.train_ids if held_out is None else ex.train_ids.join(held_out, "vid", "left_anti")
    table, labelled = feature_table(ex, train_ids)
    labelled = _materialise(spark, labelled, "exam-labelled")
    scored = table.join(ex.split[1] if held_out is None else held_out, "vid", "left_semi")
    return models.predict_all(labelled, scored, models.tune_all(labelled)).select("vid", *models.TARGETS)


def exam_predict_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job: predicted targets for every test person, stored as '$' text."""
    preds = _materialise(spark, predict_targets(spark, Exams(spark, folder)), "exam-predictions")
    write_delimited(preds, work_path(spark, "exam-predictions-text"), sep="$")
    return preds
