"""Examination profiles, roles and features on a few made-up records, worked out by hand."""

from math import log

import pytest
from pyspark.sql import functions as F

from shopsense.operators import exams, features

LONG = "vid string, table_id string, value string"


def values(df, *columns):
    """The rows as tuples, in a fixed order."""
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


@pytest.fixture(scope="module")
def records(spark):
    return spark.createDataFrame(
        [("p1", "02", "x"), ("p1", "01", "5"), ("p1", "01", None), ("p1", "01", "3"), ("p2", "01", "7"), ("p2", "02", None), ("p3", "03", "1")],
        "vid string, table_id string, field_results string")


@pytest.fixture(scope="module")
def categories(spark):
    """Persons 1 to 3 are for training; of the others one has a new value and one has none."""
    rows = [("p1", "c", "b"), ("p2", "c", "b"), ("p3", "c", "a"), ("p4", "c", "z"), ("p5", "c", None)]
    return spark.createDataFrame(rows, LONG), spark.createDataFrame([("c",)], "table_id string"), spark.createDataFrame([("p1",), ("p2",), ("p3",)], "vid string")


def test_value_sets_of_small_items(records):
    assert values(exams.item_value_sets(records, limit=2)) == [("02", 2, "|x"), ("03", 1, "1")]


def test_nested_records_are_sorted(records):
    nested = exams.nested_records(records)
    lists = {r.vid: [tuple(x) for x in r.records] for r in nested.collect()}
    assert lists["p1"] == [("01", None), ("01", "3"), ("01", "5"), ("02", "x")]
    assert sum(map(len, lists.values())) == records.count()


def test_common_item_is_taken_from_the_lists(records):
    """Items 01 and 02 are equally common; the smaller code is taken."""
    found = exams.extract_item(exams.nested_records(records), exams.most_common_item(records))
    assert values(found) == [("p1", None), ("p2", "7"), ("p3", None)]


def test_wide_table_and_back(records):
    """Of repeated results the smallest is kept, and a missing one is smallest."""
    items = exams.item_codes(records)
    wide = exams.pivot_wide(records, items)
    assert items == ["01", "02", "03"] and wide.columns == ["vid", *items]
    assert values(wide) == [("p1", None, "x", None), ("p2", "7", None, None), ("p3", None, None, "1")]
    assert values(exams.wide_to_long(wide, items).where("value is not null")) == [("p1", "02", "x"), ("p2", "01", "7"), ("p3", "03", "1")]


def test_items_are_dropped_above_nine_tenths(spark):
    rows = [(f"p{i}", t, "1" if t == "kept" and i == 0 else None) for i in range(10) for t in ("kept", "empty")]
    assert values(exams.null_profile(spark.createDataFrame(rows, LONG))) == [("empty", 10, 1.0, True), ("kept", 9, 0.9, False)]


def test_roles_at_their_limits(spark):
    kind = "table_id string, kind string, sum_num long, distinct_num long"
    ratio = [("a", "number", 12, 11), ("b", "number", 11, 11), ("c", "number", 10, 10), ("d", "text", 50, 11), ("e", "text", 50, 10)]
    assert values(exams.roles_by_ratio(spark.createDataFrame(ratio, kind)), "table_id", "role") == [
        ("a", "enum"), ("b", "enum"), ("c", "numerical"), ("d", "nlp"), ("e", "enum")]
    limits = [("a", "number", 21, 5), ("b", "number", 20, 5), ("c", "number", 21, 6), ("d", "text", 21, 6), ("e", "text", 21, 5),
              ("f", "text", 20, 6), ("g", "text", 20, 19)]
    assert values(exams.roles_by_threshold(spark.createDataFrame(limits, kind)), "table_id", "role") == [
        ("a", "enum"), ("b", "numerical"), ("c", "numerical"), ("d", "nlp"), ("e", "enum"), ("f", "enum"), ("g", "nlp")]


def test_term_weights_come_from_training_persons(spark):
    terms = spark.createDataFrame([("p1", "t", ["x", "x", "y"]), ("p2", "t", ["y"]), ("p3", "t", ["z"])], "vid string, table_id string, terms array<string>")
    weights = {r[:2]: r[2:] for r in values(features.tf_idf(terms, spark.createDataFrame([("p1",), ("p2",)], "vid string")), "vid", "term", "tf", "weight")}
    assert weights == {("p1", "x"): (2, pytest.approx(2 * log(1.5))), ("p1", "y"): (1, 0.0), ("p2", "y"): (1, 0.0), ("p3", "z"): (1, pytest.approx(log(3)))}
    counts = {r.vid: (r.n_terms, r.features.size, sum(r.features.values)) for r in features.hashed_term_counts(terms).collect()}
    assert counts == {"p1": (3, 1000, 3), "p2": (1, 1000, 1), "p3": (1, 1000, 1)}


def test_categories_by_training_frequency(categories):
    assert values(features.category_index(*categories)) == [("c", "a", 1), ("c", "b", 0), ("c", "z", 2), ("c", None, 2)]
    assert values(features.one_hot_positions(*categories), "vid", "size", "hot") == [
        ("p1", 2, 0), ("p2", 2, 0), ("p3", 2, 1), ("p4", 2, None), ("p5", 2, None)]


def test_scaling_by_training_range(spark):
    rows = [("p1", "n", "2"), ("p2", "n", "4"), ("p3", "n", "5"), ("p1", "m", "7"), ("p2", "m", "7"), ("p3", "m", None)]
    items, train = spark.createDataFrame([("n",), ("m",)], "table_id string"), spark.createDataFrame([("p1",), ("p2",)], "vid string")
    assert values(features.min_max_scaled(spark.createDataFrame(rows, LONG), items, train)) == [
        ("p1", "m", 0.5), ("p1", "n", 0.0), ("p2", "m", 0.5), ("p2", "n", 1.0), ("p3", "m", 0.5), ("p3", "n", 1.5)]


def test_assembled_vector_agrees_with_its_blocks(spark, categories):
    """Number, one-hot category, scaled number. A value that training lacks has no hot position."""
    table, _, train = categories
    numbers = spark.createDataFrame([(f"p{i}", "n", str(i)) for i in range(1, 6)], LONG)
    wide = table.unionByName(numbers).groupBy("vid").pivot("table_id", ["n", "c"]).agg(F.first("value"))
    inputs = features.model_input(wide, ["n"], ["c"], [])
    model = features.feature_pipeline(["n"], ["c"], []).fit(inputs.join(train, "vid", "left_semi"))
    vectors = {r.vid: r.features.toArray().tolist() for r in model.transform(inputs).collect()}
    assert vectors == {"p1": [1, 1, 0, 0], "p2": [2, 1, 0, 0.5], "p3": [3, 0, 1, 1], "p4": [4, 0, 0, 1.5], "p5": [5, 0, 0, 2]}
