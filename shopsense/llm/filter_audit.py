"""What each text filter removes, and what it would remove in any other order of the filters."""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_NEVER = 99


def text_failures(text: str, words: str) -> dict[str, Column]:
    """Which of four filters a text and its list of words fail: A too short, B repetitive, C capitals, D symbols."""
    n = F.size(words).cast("long")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": n < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * n,
        "C": 100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        "D": F.col(text).rlike("[#$%&*|]"),
    }


def removal_steps(fails: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each order removes each mask; ``_NEVER`` if none does.

    ``fails`` is masks x filters, ``orders`` is orders x filters. A min-plus product: over all filters, the
    least sum of the mask's entry (0 if it fails, else never) and the filter's position in the order.
    """
    cost = np.where(fails, 0, _NEVER)
    position = np.argsort(orders, axis=1)
    return np.minimum((cost[:, None, :] + position[None, :, :]).min(axis=2), _NEVER)


def audit_orders(masks: DataFrame, names: str) -> DataFrame:
    """Counts of each part, order of filters and step.

    ``masks(part string, mask int, n long, good long, toxic long)`` counts the rows of each part that fail the
    filters in ``mask`` (bit i stands for the i-th letter of ``names``), among them the good and the toxic ones.
    All orders are listed, so names should be few; the rows of a part are at most the masks.
    """
    orders = np.array(list(permutations(range(len(names)))))
    letters = ["".join(names[i] for i in order) for order in orders]
    steps = len(names)

    def audited(table: pa.Table) -> pa.Table:
        mask, n, good, toxic = (table[c].to_numpy() for c in ("mask", "n", "good", "toxic"))
        fails = (mask[:, None] >> np.arange(steps)) & 1 == 1
        at = removal_steps(fails, orders)
        row, order = np.nonzero(at < _NEVER)

        def scattered(weights: np.ndarray) -> np.ndarray:
            total = np.zeros((len(orders), steps), np.int64)
            np.add.at(total, (order, at[row, order]), weights[row])
            return total

        removed = scattered(n)
        failing = (n @ fails)[orders]
        alone = (n[fails.sum(axis=1) == 1] @ fails[fails.sum(axis=1) == 1])[orders]
        by_filter = np.zeros(steps, np.int64)
        np.add.at(by_filter, orders, removed)
        found = {"kept": n.sum() - removed.cumsum(axis=1), "removed": removed, "redundant": failing - removed, "unique_fails": alone,
                 "good_lost": scattered(good), "toxic_lost": scattered(toxic), "shapley": by_filter[orders]}
        return pa.table({
            "part": pa.array([table["part"][0].as_py()] * removed.size),
            "filter_order": pa.array(np.repeat(letters, steps)),
            "step": pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders))),
            **{c: pa.array(found[c].ravel()) for c in COUNTS},
        })

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return masks.groupBy("part").applyInArrow(audited, schema)


def audit_text_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How the filters A to D and E, an exact copy of an earlier text, interact in each language.

    One row per language, order of the five filters and step, with documents counted. ``shapley`` sums what the
    step's filter removes in all orders. ``labels(doc_id, quality, toxic)`` says which documents are good or toxic.

    A null text is empty and a null ``lang`` an empty string. Of equal texts the one with the smallest ``doc_id``
    passes E; null ids come last, and of rows repeated with one id one passes. Columns with other names are
    ignored. No documents give no rows.
    """
    failures = text_failures("text", "words")
    mask = reduce(Column.__add__, (failed.cast("int") * 2**i for i, failed in enumerate(failures.values())))
    told = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    rows = (documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
            .select("doc_id", "part", F.sha2("text", 256).alias("digest"), mask.alias("mask"))
            .join(told, "doc_id", "left").fillna(0, ["good", "toxic"]))
    kind = ["part", "mask", "good", "toxic"]
    by_text = rows.groupBy("digest", *kind).agg(F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("least"), F.count("*").alias("n"))
    first = F.row_number().over(Window.partitionBy("digest").orderBy("least", *kind)) == 1
    copied = F.col("n") - first.cast("long")
    counts = F.array(F.struct("mask", first.cast("long").alias("n")), F.struct((F.col("mask") + 2 ** len(failures)).alias("mask"), copied.alias("n")))
    masks = (by_text.select("part", "good", "toxic", counts.alias("counts")).select("part", "good", "toxic", F.inline("counts"))
             .groupBy("part", "mask").agg(F.sum("n").alias("n"), *(F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic"))))
    return audit_orders(masks, "".join(failures) + "E")
