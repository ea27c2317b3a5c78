"""Dashboard and report views over flow facts, visits and visitor profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsense.operators.joins import broadcast_if_small

TOP_BRANDS = 4
OTHER_BRAND = "other"

# Crowding levels of a flow row by its total flow: (upper bound, label); above the last is "90+".
FLOW_LEVELS = [(5, "0-5"), (10, "5-10"), (30, "10-30"), (60, "30-60"), (90, "60-90")]
TOP_FLOW_LEVEL = "90+"

# Bands of a visitor's mean stay in minutes: label, lower bound, upper bound, upper bound included.
DWELL_BANDS = [("0-10", 0, 10, False), ("10-30", 10, 30, False), ("30-60", 30, 60, False),
               ("60-180", 60, 180, True), ("180+", 180, None, False)]


def normalize_owner(c: Column) -> Column:
    """Owner login compared trimmed and case-insensitively."""
    return F.lower(F.trim(c))


def brand_share(profiles: DataFrame, top: int = TOP_BRANDS) -> DataFrame:
    """Per shop: devices and percentage of the ``top`` brands; the rest as 'other'."""
    per = profiles.groupBy("shop_id", "brand").agg(F.count("*").alias("devices"))
    w = Window.partitionBy("shop_id").orderBy(F.desc("devices"), F.asc("brand"))
    ranked = per.withColumn("r", F.row_number().over(w))
    label = F.when(F.col("r") <= top, F.col("brand")).otherwise(F.lit(OTHER_BRAND))
    grouped = ranked.groupBy("shop_id", label.alias("brand")).agg(F.sum("devices").alias("devices"))
    total = F.sum("devices").over(Window.partitionBy("shop_id"))
    return grouped.select("shop_id", "brand", F.col("devices").cast("long").alias("devices"),
                          (F.col("devices") * 100.0 / total).alias("percentage"))


def dwell_band(mean_minutes: Column) -> Column:
    expr = None
    for label, lo, hi, closed in DWELL_BANDS:
        cond = mean_minutes >= lo
        if hi is not None:
            cond = cond & ((mean_minutes <= hi) if closed else (mean_minutes < hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def dwell_distribution(profiles: DataFrame) -> DataFrame:
    """Per shop and stay band: visitors whose mean stay falls in it, and their share.

    All five bands appear for every shop, empty ones with 0.
    """
    mean_min = F.col("stay_ms") / F.col("visits") / 60000.0
    banded = profiles.select("shop_id", dwell_band(mean_min).alias("band"))
    counts = banded.groupBy("shop_id").pivot("band", [b[0] for b in DWELL_BANDS]).count()
    labels = [b[0] for b in DWELL_BANDS]
    total = sum(F.coalesce(F.col(f"`{b}`"), F.lit(0)) for b in labels)
    stacked = counts.select(
        "shop_id", total.alias("devices"),
        F.explode(F.array(*[F.struct(F.lit(b).alias("band"),
                                     F.coalesce(F.col(f"`{b}`"), F.lit(0)).cast("long").alias("visitors"))
                            for b in labels])).alias("b"))
    return stacked.select("shop_id", "b.band", "b.visitors",
                          (F.col("b.visitors") / F.col("devices")).alias("share"))


def shop_scorecard(flow: DataFrame, visits: DataFrame, shops: DataFrame) -> DataFrame:
    """Every shop: entry rate over all its flow (ratio of sums), mean stay and number of visits."""
    f = flow.groupBy("shop_id").agg(
        F.try_divide(F.sum("check_in_flow"), F.sum("total_flow")).cast("double").alias("entry_rate"))
    v = visits.groupBy("shop_id").agg(F.avg("stay_ms").alias("mean_stay_ms"), F.count("*").alias("visits"))
    out = shops.select("shop_id", "shop_name").join(f, "shop_id", "left").join(v, "shop_id", "left")
    return out.select("shop_id", "shop_name", "entry_rate", "mean_stay_ms",
                      F.coalesce("visits", F.lit(0)).cast("long").alias("visits"))


def owned_shops(shops: DataFrame, owners: list[str]) -> DataFrame:
    """Shop ids whose owner is in ``owners`` (trimmed, case-insensitive); null owners match nothing."""
    wanted = [o.strip().lower() for o in owners]
    return shops.where(normalize_owner(F.col("shop_owner")).isin(wanted)).select("shop_id", "shop_name")


def scope_to_owners(facts: DataFrame, shops: DataFrame, owners: list[str]) -> DataFrame:
    """Rows of ``facts`` whose shop belongs to one of ``owners``; the columns are unchanged."""
    owned = broadcast_if_small(owned_shops(shops, owners).select("shop_id"))
    return facts.join(owned, "shop_id", "left_semi")


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` without a single-task window.

    The rows are range-partitioned and sorted; each row takes its place
    within its partition, and the per-partition counts (one row per
    partition) give the offsets. The sorted, tagged rows are checkpointed so
    the counts and the rows come from the same materialised partitions.
    """
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mid").alias("_m0"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("_off", F.coalesce(before, F.lit(0)))
    joined = tagged.join(F.broadcast(offsets), "_part")
    pos = F.col("_off") + (F.col("_mid") - F.col("_m0")) + 1
    return joined.withColumn(name, pos).drop("_part", "_mid", "_n", "_m0", "_off")


def visitor_report(profiles: DataFrame, shops: DataFrame, owner: str) -> DataFrame:
    """One owner's visitors with shop name and display values, positioned by stay."""
    mine = broadcast_if_small(owned_shops(shops, [owner]))
    rows = profiles.join(mine, "shop_id", "inner").select(
        "shop_id", F.coalesce("shop_name", F.lit("")).alias("shop_name"), "mac", "brand",
        "first_time", "recent_time", "stay_ms", "visits",
        F.round(F.col("stay_ms") / 1000.0).cast("long").alias("stay_s"),
        F.round(F.col("visit_cycle_ms") / 86_400_000.0, 2).alias("cycle_days"))
    ranked = with_global_position(rows, [F.desc("stay_ms"), F.asc("shop_id"), F.asc("mac")])
    return ranked.select(F.col("position").cast("int").alias("position"), "shop_id", "shop_name", "mac", "brand",
                         "first_time", "recent_time", "stay_s", "visits", "cycle_days")


def page(df: DataFrame, order: list[Column], offset: int, size: int) -> DataFrame:
    """Rows ``offset+1`` to ``offset+size`` of ``df`` in ``order``, with their position.

    A top-(offset+size) selection: each task keeps only its best rows, so no
    task sees more than one page's worth beyond the offset.
    """
    head = df.orderBy(*order).limit(offset + size)
    w = Window.orderBy(*order)
    return head.withColumn("position", F.row_number().over(w).cast("long")).where(F.col("position") > offset)


def flow_level(total_flow: Column) -> Column:
    expr = F.when(total_flow <= 0, F.lit(None).cast("string"))
    for hi, label in FLOW_LEVELS:
        expr = expr.when(total_flow <= hi, label)
    return expr.otherwise(TOP_FLOW_LEVEL)


def flow_level_bands(flow: DataFrame) -> DataFrame:
    return flow.select("shop_id", "mmac", "time", "total_flow", flow_level(F.col("total_flow")).alias("level"))


def brand_prefix_filter(profiles: DataFrame, prefixes: list[str]) -> DataFrame:
    """Profiles whose brand starts with any of ``prefixes`` (case-sensitive)."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("brand").startswith(p)
    return profiles.where(cond)


def latest_snapshot(flow: DataFrame) -> DataFrame:
    """All rows at the greatest time of the table, ties included."""
    last = flow.agg(F.max("time").alias("time"))
    return flow.join(F.broadcast(last), "time", "left_semi")


def flow_message(flow: DataFrame) -> Column:
    """The six-field dashboard message of a flow row as JSON text; null rates stay JSON null."""
    body = F.struct(
        F.unix_millis("time").cast("string").alias("time"),
        F.col("total_flow").alias("totalFlow"),
        F.col("check_in_flow").alias("checkInFlow"),
        F.col("check_in_rate").alias("checkInRatio"),
        F.col("deep_visit_rate").alias("deepVisitRatio"),
        F.col("shallow_visit_rate").alias("jumpRatio"))
    return F.to_json(body, {"ignoreNullFields": "false"})


def flow_messages(flow: DataFrame) -> DataFrame:
    return flow.select("shop_id", "mmac", "time", flow_message(flow).alias("message"))


def display_metrics(flow: DataFrame) -> DataFrame:
    """Rates rounded half up to two decimals for display."""
    rates = ["check_in_rate", "deep_visit_rate", "shallow_visit_rate"]
    return flow.select(*[F.round(c, 2).alias(c) if c in rates else F.col(c) for c in flow.columns])


def time_formats(flow: DataFrame) -> DataFrame:
    """Window time as epoch ms, date-time text and date text, and that date back as epoch ms."""
    date_text = F.date_format("time", "yyyy-MM-dd")
    return flow.select(
        "shop_id", "mmac", "time",
        F.unix_millis("time").alias("time_ms"),
        F.date_format("time", "yyyy-MM-dd HH:mm:ss").alias("time_text"),
        date_text.alias("date_text"),
        F.unix_millis(F.to_timestamp(date_text, "yyyy-MM-dd")).alias("date_ms"))
