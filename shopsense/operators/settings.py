"""Which shop each probe belongs to, and the footfall rules it applies.

A probe belongs to one shop. A probe address can be registered more than
once; the registration with the greatest ``site_id`` wins. Rules are saved
as versions per shop and probe; the latest ``updated_at`` wins (ties: the
greatest ``property_id``). Missing or unreadable rules take defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsense.functions.probe import int_text, normalize_probe
from shopsense.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class FootfallRules:
    """Defaults for probes without saved rules.

    visit_range: metres; closer than this counts as inside the shop.
    visit_rssi: weakest signal (dBm) that is kept.
    visit_time_split: minutes of stay beyond which a visit is deep.
    visit_cycle: days between visits beyond which a visitor is returning.
    activity_degree: visits beyond which a visitor is active.
    """

    visit_range: float = 10.0
    visit_rssi: int = -80
    visit_time_split: int = 10
    visit_cycle: int = 1
    activity_degree: int = 1


SETTING_COLUMNS = ["visit_range", "visit_rssi", "visit_time_split", "visit_cycle", "activity_degree"]


def probe_registry(sites: DataFrame) -> DataFrame:
    """One row per probe address (trimmed, lower case): its winning registration."""
    site = F.struct("site_id", "shop_id", "lat", "lon", "addr")
    return (sites.withColumn("mmac", normalize_probe("mmac"))
            .groupBy("mmac")
            .agg(F.max_by(site, F.col("site_id")).alias("s"))
            .select("mmac", "s.site_id", "s.shop_id", "s.lat", "s.lon", "s.addr"))


def latest_settings(settings: DataFrame) -> DataFrame:
    """The latest saved rules per shop and probe, as stored (text numbers untouched)."""
    order = F.struct("updated_at", "property_id")
    cols = [c for c in settings.columns if c not in ("shop_id", "mmac")]
    return (settings.withColumn("mmac", normalize_probe("mmac"))
            .groupBy("shop_id", "mmac")
            .agg(F.max_by(F.struct(*cols), order).alias("s"))
            .select("shop_id", "mmac", *[f"s.{c}" for c in cols]))


def probe_rules(sites: DataFrame, settings: DataFrame,
                defaults: FootfallRules = FootfallRules()) -> DataFrame:
    """One row per registered probe: shop, location and effective typed rules."""
    reg = probe_registry(sites)
    rules = latest_settings(settings)
    joined = reg.join(rules, ["shop_id", "mmac"], "left")
    return joined.select(
        "mmac", "shop_id", "site_id", "lat", "lon", "addr",
        F.coalesce(F.col("visit_range"), F.lit(defaults.visit_range)).alias("visit_range"),
        F.coalesce(F.col("visit_rssi"), F.lit(defaults.visit_rssi)).alias("visit_rssi"),
        F.coalesce(int_text(F.col("visit_time_split")), F.lit(defaults.visit_time_split)).alias("visit_time_split"),
        F.coalesce(int_text(F.col("visit_cycle")), F.lit(defaults.visit_cycle)).alias("visit_cycle"),
        F.coalesce(int_text(F.col("activity_degree")), F.lit(defaults.activity_degree)).alias("activity_degree"),
    )


def attach_rules(sightings: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each sighting its shop and rules, and flag it.

    Returns ``(settled, rejects)``. ``settled`` has ``kept`` (signal at least
    ``visit_rssi``) and ``in_shop`` (kept and closer than ``visit_range``; an
    unknown distance is not inside). ``rejects`` are the sightings of probes
    that are registered nowhere.
    """
    lookup = broadcast_if_small(rules.select("mmac", "shop_id", *SETTING_COLUMNS))
    settled = sightings.join(lookup, "mmac", "inner")
    kept = F.col("rssi") >= F.col("visit_rssi")
    in_shop = kept & F.coalesce(F.col("range_m") < F.col("visit_range"), F.lit(False))
    settled = settled.select(
        "ingest_seq", "mmac", "mac", "ts", "rssi", "range_m", "shop_id", *SETTING_COLUMNS,
        kept.alias("kept"), in_shop.alias("in_shop"))
    rejects = sightings.join(lookup.select("mmac"), "mmac", "left_anti")
    return settled, rejects
