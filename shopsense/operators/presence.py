"""Who is in a shop: how many at once, which visitors shops share, and which devices belong to the shop itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A device heard on this share of a probe's days belongs to the shop, if the probe has enough days.
RESIDENT_PERCENT = 90
RESIDENT_MIN_DAYS = 10


def peak_occupancy(visits: DataFrame) -> DataFrame:
    """Per shop and UTC date with somebody inside, the most visitors at one instant and the first such instant.

    A visitor is inside from ``visit_start`` to ``visit_end``, both included. Comings and goings are added up by
    instant and counted on within each hour; an hour starts from what the hours before it leave.
    """
    day = F.timestamp_millis(F.unix_date("date") * F.lit(86_400_000).cast("long"))
    days = visits.select("shop_id", "visit_start", "visit_end", F.explode(F.sequence(F.to_date("visit_start"), F.to_date("visit_end"))).alias("date"))
    comes = F.struct(F.greatest("visit_start", day).alias("time"), F.lit(1).alias("comes"), F.lit(0).alias("goes"))
    goes = F.struct(F.col("visit_end").alias("time"), F.lit(0).alias("comes"), F.lit(1).alias("goes"))
    ends_here = F.to_date("visit_end") == F.col("date")
    changes = (days.select("shop_id", "date", F.inline(F.when(ends_here, F.array(comes, goes)).otherwise(F.array(comes))))
               .groupBy("shop_id", "date", "time").agg(F.sum("comes").alias("comes"), F.sum("goes").alias("goes"))
               .withColumn("hour", F.hour("time")))
    by_hour = Window.partitionBy("shop_id", "date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (changes.groupBy("shop_id", "date", "hour").agg(F.sum(F.col("comes") - F.col("goes")).alias("left"))
              .select("shop_id", "date", "hour", F.coalesce(F.sum("left").over(by_hour), F.lit(0)).alias("before")))
    by_instant = Window.partitionBy("shop_id", "date", "hour").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Those who go at an instant are still inside at it.
    inside = F.sum(F.col("comes") - F.col("goes")).over(by_instant) + F.col("goes")
    counted = changes.withColumn("inside", inside).join(before, ["shop_id", "date", "hour"])
    busiest = F.max(F.struct((F.col("inside") + F.col("before")).alias("peak"), (-F.unix_micros("time")).alias("earliest")))
    return (counted.groupBy("shop_id", "date").agg(busiest.alias("busiest"))
            .select("shop_id", "date", "busiest.peak", F.timestamp_micros(-F.col("busiest.earliest")).alias("peak_time")))


def shared_visitors(visits: DataFrame) -> DataFrame:
    """Per pair of shops with visitors in common, how many, and their share of each shop's visitors.

    Devices that were in the same shops are counted together before any pair is made.
    """
    shops_of = visits.groupBy("mac").agg(F.array_sort(F.collect_set("shop_id")).alias("shops"))
    groups = shops_of.groupBy("shops").agg(F.count("*").alias("n"))
    visitors = groups.select(F.explode("shops").alias("shop"), "n").groupBy("shop").agg(F.sum("n").alias("visitors"))
    firsts = groups.select("n", "shops", F.posexplode("shops").alias("pos", "shop_a"))
    pairs = (firsts.select("n", "shop_a", F.explode(F.slice("shops", F.col("pos") + 2, F.size("shops"))).alias("shop_b"))
             .groupBy("shop_a", "shop_b").agg(F.sum("n").alias("shared")))
    for side in ("a", "b"):
        own = visitors.select(F.col("shop").alias(f"shop_{side}"), F.col("visitors").alias(f"all_{side}"))
        pairs = pairs.join(own, f"shop_{side}").withColumn(f"share_{side}", F.col("shared") / F.col(f"all_{side}"))
    return pairs.select("shop_a", "shop_b", "shared", "share_a", "share_b")


def resident_devices(settled: DataFrame, min_days: int = RESIDENT_MIN_DAYS, percent: int = RESIDENT_PERCENT) -> DataFrame:
    """``(shop_id, mac)`` of devices that one of the shop's probes hears on nearly all of its days.

    Those are staff and equipment. A probe with fewer than ``min_days`` days can't tell.
    """
    heard = settled.where("kept").select("shop_id", "mmac", "mac", F.to_date("ts").alias("date")).distinct()
    days = heard.select("shop_id", "mmac", "date").distinct().groupBy("shop_id", "mmac").agg(F.count("*").alias("days"))
    own = heard.groupBy("shop_id", "mmac", "mac").agg(F.count("*").alias("own_days"))
    enough = (F.col("days") >= min_days) & (100 * F.col("own_days") >= percent * F.col("days"))
    return own.join(days, ["shop_id", "mmac"]).where(enough).select("shop_id", "mac").distinct()


def figures_without(residents: DataFrame, visits: DataFrame, shops: DataFrame) -> DataFrame:
    """Per shop of ``shops(shop_id)``, its residents, and visitors, visits and mean stay of everybody else."""
    others = (visits.join(residents, ["shop_id", "mac"], "left_anti").groupBy("shop_id", "mac")
              .agg(F.count("*").alias("visits"), F.sum("stay_ms").alias("stay_ms"))
              .groupBy("shop_id").agg(F.count("*").alias("visitors"), F.sum("visits").alias("visits"),
                                      (F.sum("stay_ms") / F.sum("visits")).alias("mean_stay_ms")))
    counts = residents.groupBy("shop_id").agg(F.count("*").alias("residents"))
    found = shops.join(counts, "shop_id", "left").join(others, "shop_id", "left")
    return (found.fillna(0, ["residents", "visitors", "visits"])
            .select("shop_id", "residents", "visitors", "visits", "mean_stay_ms"))
