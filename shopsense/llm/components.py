"""Connected components of links, and tables kept in the shared folder between steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsense.llm.blocks import with_total
from shopsense.session import work_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared work folder and read it back."""
    path = work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the least node that the links a-b reach."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        now = label.copy()
        np.minimum.at(now, a, least)
        np.minimum.at(now, b, least)
        np.minimum.at(now, label[a], least)
        np.minimum.at(now, label[b], least)
        now = now[now]
        if (now == label).all():
            return label
        label = now


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a long, b long)``, by its least reachable node.

    Links are turned into stars round after round: first each node hands its larger neighbours to its
    least one, then its smaller ones. The number of rows never grows, and rounds grow with the
    logarithm of the longest path. The links of one node stay dealt over many parts, however many it
    has. A null end links nothing.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = with_total(both, "a", "b", "m", F.min("b"), F.min).withColumn("m", F.least("m", "a"))
        large = least.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        small = with_total(large, "a", "b", "m", F.min("b"), F.min).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        now = stored(small, "links")
        state = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state(now) == state(links):
            break
        links = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
