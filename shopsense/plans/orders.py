"""Order-sequence and member jobs over a folder of tables.

Tables: ``order_log``, ``user_actions``, ``member_profiles``,
``sku_catalog`` and ``order_comments``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsense.operators import buyers, profiling, sequences, suggestions
from shopsense.operators.joins import broadcast_if_small
from shopsense.session import use_utc, work_path
from shopsense.sinks.delimited import write_delimited
from shopsense.sinks.tables import read_back, write_table
from shopsense.sources.delimited import read_delimited, read_delimited_raw
from shopsense.sources.tables import read_table

FREQUENT_SUPPORT = 0.01
FREQUENT_COLUMNS = ["sku_id", "user_id", "o_area"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def _intervals(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.repurchase_intervals(_table(spark, folder, "order_log"))


def repurchase_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct order with the previous order time of the same user and product."""
    return _intervals(spark, folder).select(*sequences.INTERVAL_COLUMNS)


def repurchase_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each user and product's orders as one time-ordered list."""
    return sequences.repurchase_lists(_intervals(spark, folder))


def order_action_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Each action credited to the order it preceded; orders without actions kept. Stored."""
    out = sequences.attribute_actions(_intervals(spark, folder), _table(spark, folder, "user_actions"))
    path = work_path(spark, "order-actions")
    write_table(out, path)
    return read_back(spark, path, sequences.ATTRIBUTION_COLUMNS)


def order_action_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each user and product's order list, left-joined to its action list."""
    orders = sequences.repurchase_lists(_intervals(spark, folder))
    acts = sequences.action_lists(_table(spark, folder, "user_actions"))
    return orders.join(acts, ["user_id", "sku_id"], "left")


def order_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Orders (repeats kept) with member and product attributes; unmatched orders drop out."""
    orders = _table(spark, folder, "order_log")
    members = broadcast_if_small(_table(spark, folder, "member_profiles").select("user_id", "age", "sex", "user_lv_cd"))
    products = broadcast_if_small(_table(spark, folder, "sku_catalog").select("sku_id", "price", "cate"))
    return (orders.join(members, "user_id").join(products, "sku_id")
            .select("o_id", "user_id", "sku_id", "o_date", "o_sku_num", "age", "sex", "user_lv_cd", "price", "cate"))


def review_score_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per review score, null its own group."""
    return profiling.value_counts(_table(spark, folder, "order_comments"), "score_level", "comments")


def order_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, non-null, distinct, min and max of every order_log column."""
    return profiling.table_summary(_table(spark, folder, "order_log"))


def comment_epoch_nanos(spark: SparkSession, folder: str) -> DataFrame:
    """Comment times as epoch nanoseconds at millisecond precision."""
    c = _table(spark, folder, "order_comments")
    return c.select("user_id", "o_id", (F.unix_millis("comment_create_tm") * 1_000_000).alias("epoch_ns"))


def order_day_index(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted, duplicate-free order days numbered from 0.

    The distinct days form a calendar-sized set (one row per day), so the
    numbering window over it is small whatever the order volume.
    """
    days = _table(spark, folder, "order_log").select(F.to_date("o_date").alias("day")).distinct()
    return days.withColumn("idx", (F.row_number().over(Window.orderBy("day")) - 1).cast("int"))


def frequent_order_values(spark: SparkSession, folder: str) -> DataFrame:
    """Product, user and area values found in at least 1% of order rows (exact)."""
    return profiling.frequent_values(_table(spark, folder, "order_log"), FREQUENT_COLUMNS, FREQUENT_SUPPORT)


def repurchase_cycle_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: orders, buyers, repeat buyers and mean repurchase interval."""
    return sequences.repurchase_cycle_by_sku(_intervals(spark, folder))


def member_null_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls filled by column type: '' in text columns, 0 in numeric ones; others untouched."""
    return _table(spark, folder, "member_profiles").na.fill("").na.fill(0)


def member_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Member profiles with no null column."""
    return _table(spark, folder, "member_profiles").na.drop(how="any")


def _na_text_as_null(df: DataFrame) -> DataFrame:
    """The text 'NA' stands for null in delimited files."""
    return df.select(*[F.when(F.col(f.name) != "NA", F.col(f.name)).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields])


def delimited_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and members as ',' text and examinations as '$' text, read back.

    Orders and members come back with their schemas; examination records
    come back with every column as text so dirty values survive.
    """
    base = work_path(spark, "delimited")
    for name, sep in (("order_log", ","), ("member_profiles", ","), ("exam_records", "$")):
        write_delimited(_table(spark, folder, name), f"{base}/{name}", sep)
    orders = _table(spark, folder, "order_log")
    members = _table(spark, folder, "member_profiles")
    back_orders = read_delimited(spark, f"{base}/order_log", orders.schema)
    back_members = read_delimited(spark, f"{base}/member_profiles", members.schema)
    for src, back in ((orders, back_orders), (members, back_members)):
        src = _na_text_as_null(src)
        if src.exceptAll(back).limit(1).count() or back.exceptAll(src).limit(1).count():
            raise AssertionError("delimited round trip changed rows")
    return read_delimited_raw(spark, f"{base}/exam_records", ["vid", "table_id", "field_results"], "$")


def next_month_buyers(spark: SparkSession, folder: str, cutoff: date = date(2026, 3, 1), months: int = 4) -> DataFrame:
    """How likely each customer is to order in the month from ``cutoff`` on, learnt from the months before."""
    use_utc(spark)
    tables = (read_table(spark, folder, t) for t in ("order_log", "user_actions", "member_profiles"))
    return buyers.score_buyers(*tables, cutoff, months)


def next_month_products(spark: SparkSession, folder: str, cutoff: date = date(2026, 3, 1), months: int = 4) -> DataFrame:
    """The ten products that each customer is likeliest to order in the month from ``cutoff`` on."""
    use_utc(spark)
    tables = (read_table(spark, folder, t) for t in ("order_log", "user_actions", "sku_catalog"))
    return suggestions.suggest_products(*tables, cutoff, months)
