"""Forgetting devices that haven't been heard for some time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsense.functions.probe import normalize_mac
from shopsense.operators.joins import broadcast_if_small

KEPT_DAYS = 30


def old_devices(reports: DataFrame, days: int = KEPT_DAYS) -> DataFrame:
    """``(mac)`` of devices last named by a report that arrived more than ``days`` days before the latest one."""
    latest = reports.select(F.max("ingest_ts")).scalar()
    named = reports.select("ingest_ts", F.explode("data").alias("el")).select("ingest_ts", normalize_mac(F.col("el.mac")).alias("mac"))
    heard = named.where("mac is not null").groupBy("mac").agg(F.max("ingest_ts").alias("last"))
    return heard.where(F.col("last") < latest - F.make_dt_interval(F.lit(days))).select("mac")


def purged_reports(reports: DataFrame, old: DataFrame) -> DataFrame:
    """The reports without the elements of old devices; the others keep their order and values.

    Only reports that name an old device are changed. Null data stays null, and elements without a valid address stay.
    ``ingest_seq`` is unique. Old addresses are kept as the report spells them, so that none has to be parsed again.
    """
    named = reports.select("ingest_seq", F.explode("data.mac").alias("spelled")).withColumn("mac", normalize_mac(F.col("spelled")))
    touched = named.join(broadcast_if_small(old), "mac", "left_semi").groupBy("ingest_seq").agg(F.collect_set("spelled").alias("_old"))
    stays = F.filter("data", lambda el: ~F.coalesce(F.array_contains("_old", el["mac"]), F.lit(False)))
    return (reports.join(touched, "ingest_seq", "left")
            .withColumn("data", F.when(F.col("_old").isNull(), F.col("data")).otherwise(stays)).select(*reports.columns))


def without_devices(table: DataFrame, old: DataFrame) -> DataFrame:
    """The table's rows of all other devices."""
    return table.join(broadcast_if_small(old), "mac", "left_anti").select(*table.columns)
