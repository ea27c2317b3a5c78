"""Products that each customer is likeliest to order in the coming month, learnt from earlier months."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsense.operators.buyers import ROWS_A_PARTITION, SCORE_DIGITS, before_each, month_starts
from shopsense.operators.joins import broadcast_if_small
from shopsense.session import work_path
from shopsense.sinks.tables import write_table

SPANS = (7, 30, 90)  # days before a month's start in which orders and actions are counted
KEY = ["user_id", "sku_id", "start"]


def _counts(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """How many rows each key has in each span before the month's start, and in all."""
    return rows.groupBy(*keys).agg(*[F.count_if(F.col("ago") <= days).alias(f"{name}_{days}") for days in SPANS], F.count("*").alias(name))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = work_path(rows.sparkSession, name)
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def considered(orders: DataFrame, actions: DataFrame, products: DataFrame, starts: list[date], n: int) -> DataFrame:
    """Products that each customer may want at each month start, with what was known by then.

    Those are the products that the customer ordered or looked at, and the ``n`` with most buyers. Products
    that nobody had ordered by then, and customers without an order by then, are left out.
    """
    ordered = _stored(_counts(before_each(orders, "o_date", starts), KEY, "orders"), "ordered-products")
    buyers = ordered.groupBy("sku_id", "start").agg(F.count("*").alias("buyers"), F.count_if(F.col("orders_30") > 0).alias("buyers_30"))
    place = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("buyers"), "sku_id"))
    leading = buyers.withColumn("place", place).where(F.col("place") <= n).groupBy("start").agg(F.collect_list("sku_id").alias("leading"))
    users = ordered.select("user_id", "start").distinct()
    offered = users.join(F.broadcast(leading), "start").select("user_id", F.explode("leading").alias("sku_id"), "start")  # one row a month
    looked = _counts(before_each(actions, "a_date", starts), KEY, "actions").join(users, ["user_id", "start"], "left_semi")
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [ordered, looked, offered])
    known = [c for c in parts.columns if c not in KEY]
    pairs = parts.groupBy(*KEY).agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in known])
    kinds = products.where("cate is not null").groupBy("sku_id").agg(F.min("cate").alias("cate"))
    pairs = pairs.join(broadcast_if_small(buyers), ["sku_id", "start"]).join(broadcast_if_small(kinds), "sku_id", "left")
    own = pairs.groupBy("user_id", "start", "cate").agg(F.sum("orders").alias("kind_orders"), F.sum("actions_30").alias("kind_actions"))
    same = ["user_id", "start", "cate"]
    return pairs.join(own.where("cate is not null"), same, "left").drop("cate").fillna(0)


def suggest_products(order_log: DataFrame, user_actions: DataFrame, products: DataFrame, cutoff: date, months: int, n: int = 10) -> DataFrame:
    """``(user_id, position, sku_id)``: the ``n`` likeliest products of everybody who ordered before ``cutoff``.

    Rows from ``cutoff`` on are left out first. The model learns from each of the ``months`` - 1 months before:
    what was known at its start, and which of the considered products were ordered in it. Without examples of
    both kinds, a customer's own orders and actions decide. Equal chances go to the product with more buyers,
    then to the smaller ``sku_id``. With fewer than ``n`` products ever ordered, everybody gets all of them.
    """
    earlier = F.lit(cutoff).cast("timestamp")
    orders = order_log.where(F.col("o_date") < earlier).distinct()
    rows = considered(orders, user_actions.where(F.col("a_date") < earlier), products, month_starts(cutoff, months), n)
    inputs = [c for c in rows.columns if c not in KEY]
    came = orders.select("user_id", "sku_id", F.trunc("o_date", "month").alias("start"), F.lit(1.0).alias("label")).distinct()
    table = _stored(rows.join(came, KEY, "left").fillna(0.0, ["label"]), "considered-products")
    past, now = table.where(F.col("start") < F.lit(cutoff)), table.where(F.col("start") == F.lit(cutoff))
    count, share = past.agg(F.count("*"), F.avg("label")).first()
    if count and share not in (0, 1):
        logs = lambda frame: frame.select(*KEY, "buyers", "label", *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in inputs])
        model = Pipeline(stages=[VectorAssembler(inputCols=[f"log_{c}" for c in inputs], outputCol="features"), LogisticRegression(regParam=0.0001)])
        fitted = model.fit(logs(past).orderBy(*KEY).coalesce(max(1, count // ROWS_A_PARTITION)))
        scored = fitted.transform(logs(now)).withColumn("score", F.round(vector_to_array("probability")[1], SCORE_DIGITS))
    else:
        scored = now.withColumn("score", F.col("orders") + F.col("actions"))
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), F.desc("buyers"), "sku_id"))
    return scored.select("user_id", position.alias("position"), "sku_id").where(F.col("position") <= n)
