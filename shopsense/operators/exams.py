"""Health-check records: clean, profile, pivot and give items roles.

Records are long: one (vid, table_id, field_results) per examined item. The
wide table (one column per item) is kept in long form as long as possible:
profiling and cleaning run on (vid, item, value) rows, and only the final
feature assembly needs the item list, which is metadata (a few hundred
codes) and the only thing collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsense.functions.cleaning import clean_cell, is_decimal

NULL_SHARE_LIMIT = 0.9
VALUE_SET_LIMIT = 30

# Role rules. By ratio: a number is 'enum' when
# rows / distinct <= 1.1 and distinct > 10; text is 'nlp' when distinct > 10.
RATIO_LIMIT = 1.1
RATIO_MIN_DISTINCT = 10
# By threshold: a number is 'enum' when distinct <= 5 and rows > 20; text is
# 'nlp' when distinct > 5 and rows > 20.
MAX_DISTINCT = 5
MIN_ROWS = 20


def as_text(v: Column) -> Column:
    """Null read as ''."""
    return F.coalesce(v, F.lit(""))


def cleaned_cells(records: DataFrame) -> DataFrame:
    """Every record with its cleaned value (repeats kept)."""
    return records.select("vid", "table_id", "field_results", clean_cell(F.col("field_results")).alias("cleaned"))


def item_cardinality(records: DataFrame) -> DataFrame:
    """Per item: rows (repeats included) and distinct values (null counted as '')."""
    return records.groupBy("table_id").agg(
        F.count("*").alias("sum_num"), F.count_distinct(as_text(F.col("field_results"))).alias("distinct_num"))


def constant_items(records: DataFrame) -> DataFrame:
    """Items with exactly one distinct value, with their rows and that value ('' shown as null)."""
    card = records.groupBy("table_id").agg(
        F.count("*").alias("sum_num"),
        F.count_distinct(as_text(F.col("field_results"))).alias("distinct_num"),
        F.min(as_text(F.col("field_results"))).alias("value"))
    return card.where("distinct_num = 1").select(
        "table_id", "sum_num", F.when(F.col("value") != "", F.col("value")).alias("value"))


def item_value_sets(records: DataFrame, limit: int = VALUE_SET_LIMIT) -> DataFrame:
    """For items with at most ``limit`` distinct values: their count and sorted '|'-joined list.

    Distinct (item, value) pairs are found first, so no item's values are
    gathered unless the item is known to have few of them.
    """
    pairs = records.select("table_id", as_text(F.col("field_results")).alias("v")).distinct()
    small = pairs.groupBy("table_id").agg(F.count("*").alias("n")).where(F.col("n") <= limit)
    chosen = pairs.join(small, "table_id", "left_semi")
    return chosen.groupBy("table_id").agg(
        F.count("*").alias("n_values"),
        F.array_join(F.sort_array(F.collect_list("v")), "|").alias("value_list"))


RECORD_ITEM = "struct<table_id:string,field_results:string>"


def nested_records(records: DataFrame) -> DataFrame:
    """Each person's records as one list sorted by item then value, nulls first."""
    rec = F.struct("table_id", "field_results")
    return records.groupBy("vid").agg(F.sort_array(F.collect_list(rec)).alias("records"))


def most_common_item(records: DataFrame) -> Column:
    """The item present for the most persons (ties: smaller code), as a scalar subquery."""
    per = records.groupBy("table_id").agg(F.count_distinct("vid").alias("persons"))
    best = F.min_by("table_id", F.struct(-F.col("persons"), F.col("table_id")))
    return per.select(best).scalar()


def extract_item(nested: DataFrame, item: Column) -> DataFrame:
    """Per person, the first value of ``item`` in the sorted list, or null."""
    first = F.get(F.filter("records", lambda r: r["table_id"] == F.col("_item")), 0)
    return nested.withColumn("_item", item).select("vid", first["field_results"].alias("value"))


def chosen_values(records: DataFrame) -> DataFrame:
    """Per person and item present: the smallest value (code-point order, null as ''), cleaned.

    An empty cleaned value is null.
    """
    smallest = records.groupBy("vid", "table_id").agg(F.min(as_text(F.col("field_results"))).alias("raw"))
    cleaned = clean_cell(F.col("raw"))
    return smallest.select("vid", "table_id", F.when(cleaned != "", cleaned).alias("value"))


def item_codes(records: DataFrame) -> list[str]:
    """All item codes, sorted. Metadata: one short string per item."""
    return [r[0] for r in records.select("table_id").distinct().orderBy("table_id").collect()]


def pivot_wide(records: DataFrame, items: list[str]) -> DataFrame:
    """One row per person, one column per item (sorted after ``vid``); missing items null."""
    vals = chosen_values(records)
    wide = vals.groupBy("vid").pivot("table_id", items).agg(F.first("value"))
    return wide.select("vid", *[F.col(f"`{i}`") for i in items])


def wide_to_long(wide: DataFrame, items: list[str]) -> DataFrame:
    """The wide table as (vid, table_id, value) rows, nulls kept: persons x items."""
    return wide.unpivot("vid", [f"`{i}`" for i in items], "table_id", "value")


def null_profile(long_values: DataFrame, limit: float = NULL_SHARE_LIMIT) -> DataFrame:
    """Per item of the dense long table: nulls, share of persons, and whether it is dropped."""
    prof = long_values.groupBy("table_id").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"), F.count("*").alias("persons"))
    share = F.col("nulls") / F.col("persons")
    return prof.select("table_id", "nulls", share.alias("share"), (share > limit).alias("dropped"))


def item_kinds(long_values: DataFrame) -> DataFrame:
    """Per item: 'number' when every non-null value is decimal text, else 'text'."""
    non_num = F.count_if(F.col("value").isNotNull() & ~is_decimal(F.col("value")))
    return long_values.groupBy("table_id").agg(
        F.when(non_num == 0, "number").otherwise("text").alias("kind"))


def candidates(long_values: DataFrame, records: DataFrame) -> DataFrame:
    """Items that are neither too sparse nor constant, with kind, rows and distinct values."""
    kept = null_profile(long_values).where(~F.col("dropped")).select("table_id")
    const = constant_items(records).select("table_id")
    card = item_cardinality(records)
    return (kept.join(const, "table_id", "left_anti")
            .join(item_kinds(long_values), "table_id")
            .join(card, "table_id"))


def roles_by_ratio(cands: DataFrame) -> DataFrame:
    n, d = F.col("sum_num"), F.col("distinct_num")
    number = F.when((n / d <= RATIO_LIMIT) & (d > RATIO_MIN_DISTINCT), "enum").otherwise("numerical")
    text = F.when(d > RATIO_MIN_DISTINCT, "nlp").otherwise("enum")
    return cands.select("table_id", "kind", F.when(F.col("kind") == "number", number).otherwise(text).alias("role"))


def roles_by_threshold(cands: DataFrame, max_distinct: int = MAX_DISTINCT, min_rows: int = MIN_ROWS) -> DataFrame:
    """Threshold rule; the text item with the most distinct values is always 'nlp'."""
    n, d = F.col("sum_num"), F.col("distinct_num")
    number = F.when((d <= max_distinct) & (n > min_rows), "enum").otherwise("numerical")
    text = F.when((d > max_distinct) & (n > min_rows), "nlp").otherwise("enum")
    richest = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("distinct_num"), F.asc("table_id")))
    ranked = cands.withColumn("_r", richest)
    forced = (F.col("kind") == "text") & (F.col("_r") == 1)
    role = F.when(forced, "nlp").when(F.col("kind") == "number", number).otherwise(text)
    return ranked.select("table_id", "kind", role.alias("role"))
