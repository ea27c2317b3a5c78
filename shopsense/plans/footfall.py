"""Footfall jobs over a folder of tables.

Each job takes ``(spark, folder)``: ``folder`` holds ``probe_reports``,
``probe_sites``, ``probe_settings``, ``shops`` and ``mac_vendors`` as
Parquet. Jobs that must store results write under the session's checkpoint
folder and return what they stored, read back.
"""

from __future__ import annotations

import secrets
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsense.operators import analysis, ingest, presence, settings, tokens, visitors, visits
from shopsense.operators import flow as flow_ops
from shopsense.session import table_path, use_utc, work_path
from shopsense.sinks.tables import append_facts, read_back, write_partitioned, write_table
from shopsense.sources.probe_reports import read_report_lines, read_stored_reports
from shopsense.sources.tables import read_table


@dataclass
class Footfall:
    """The shared stages of the footfall jobs, built lazily from one folder."""

    spark: SparkSession
    folder: str
    rules_default: settings.FootfallRules = settings.FootfallRules()
    gap_minutes: int = visits.VISIT_GAP_MINUTES

    def __post_init__(self):
        use_utc(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def reports(self) -> DataFrame:
        return read_stored_reports(self.spark, table_path(self.folder, "probe_reports"))

    @cached_property
    def deliveries(self) -> DataFrame:
        return ingest.first_deliveries(self.reports)

    @cached_property
    def elements(self) -> DataFrame:
        return ingest.report_elements(self.deliveries)

    @cached_property
    def sightings(self) -> DataFrame:
        return ingest.sightings_from_elements(self.elements)

    def store_sightings(self, by_date: bool = False) -> None:
        """Write the typed sightings once; every later stage reads them from there.

        Only stages that read single dates need them stored by date. Otherwise they are written where they are read.
        """
        if "attached" in self.__dict__:
            raise RuntimeError("store the sightings before any stage that builds on them")
        path = work_path(self.spark, "sightings")
        rows = self.sightings.withColumn("date", F.to_date("ts"))
        if by_date:
            write_partitioned(rows, path, ["date"], cluster_by=["mmac", "ingest_seq"])
        else:
            write_table(rows, path)
        self.sightings = read_back(self.spark, path, rows.columns, rows.schema)

    @cached_property
    def rules(self) -> DataFrame:
        return settings.probe_rules(self.table("probe_sites"), self.table("probe_settings"), self.rules_default)

    @cached_property
    def attached(self) -> tuple[DataFrame, DataFrame]:
        return settings.attach_rules(self.sightings, self.rules)

    @property
    def settled(self) -> DataFrame:
        return self.attached[0]

    @property
    def rejects(self) -> DataFrame:
        return self.attached[1]

    @cached_property
    def visits(self) -> DataFrame:
        return visits.visits_with_entry(self.settled, self.gap_minutes)

    @cached_property
    def numbered_visits(self) -> DataFrame:
        return visits.number_visits(self.visits)

    @cached_property
    def flow(self) -> DataFrame:
        return flow_ops.user_visit_facts(self.settled, self.visits)

    @cached_property
    def profiles(self) -> DataFrame:
        return visitors.visitor_profiles(self.numbered_visits, self.table("mac_vendors"))


SETTLED_COLUMNS = ["ingest_seq", "mmac", "mac", "ts", "rssi", "range_m", "shop_id", "visit_range", "visit_rssi",
                   "visit_time_split", "visit_cycle", "activity_degree", "kept", "in_shop"]


def ingest_reports(spark: SparkSession, reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop repeated deliveries, flatten reports to sightings and store them by date.

    Returns the stored ``(sightings, quarantine)``. Invalid elements go to the quarantine table with
    the report's ``ingest_seq``, probe and arrival, and the reason. One pass writes both: the typed
    elements are stored partitioned by status and date, so nothing is computed twice. Only invalid
    ones carry the element as it came.
    """
    use_utc(spark)
    base = work_path(spark, "ingest")
    staged = ingest.report_elements(ingest.first_deliveries(reports)).select(
        "ingest_seq", "ingest_ts", "pos", F.when(F.col("reason").isNotNull(), F.col("el")).alias("el"), "mmac", "mac", "ts", "rssi", "range_m", "reason",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
        F.to_date("ts").alias("date"))
    write_partitioned(staged, base, ["status", "date"], cluster_by=["mmac", "ingest_seq"])
    stored = spark.read.schema(staged.schema).parquet(base)
    quarantine = stored.where("status = 'quarantine'").select(
        "ingest_seq", "ingest_ts", "mmac", "pos", F.col("el").alias("element"), "reason")
    write_table(quarantine, f"{base}-quarantine")
    kept = read_back(spark, f"{base}-quarantine", quarantine.columns, quarantine.schema)
    return stored.where("status = 'valid'").select(*ingest.SIGHTING_COLUMNS), kept


def ingest_probe_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sightings of the raw reports, stored by date beside a quarantine of unreadable elements."""
    return ingest_reports(spark, Footfall(spark, folder).reports)[0]


def ingest_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Typed sightings of a folder of one-line JSON reports; lines that can't be read are stored as they are."""
    use_utc(spark)
    reports, unreadable = read_report_lines(spark, path)
    write_table(unreadable, work_path(spark, "unreadable-lines"))
    stored = work_path(spark, "reports")
    write_table(reports, stored)  # they are read several times, and taking JSON apart is slow
    return ingest_reports(spark, read_back(spark, stored, reports.columns, reports.schema))[0]


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable report elements per probe, day of arrival and reason, from the stored quarantine."""
    return analysis.quarantine_counts(ingest_reports(spark, Footfall(spark, folder).reports)[1])


def sighting_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Every sighting with its shop, effective rules, and kept / in_shop flags.

    Sightings of unregistered probes are written to a reject table.
    """
    ff = Footfall(spark, folder)
    write_table(ff.rejects, work_path(spark, "sighting-rejects"))
    return ff.settled.select(*SETTLED_COLUMNS)


def daily_probe_footfall(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per probe and UTC day, how many came in, and at what rate."""
    ff = Footfall(spark, folder)
    kept = ff.settled.where("kept").select("shop_id", "mmac", "mac", "in_shop", F.to_date("ts").alias("date"))
    counts = flow_ops.distinct_device_counts(kept, ["shop_id", "mmac", "date"])
    return counts.select("shop_id", "mmac", "date", "total_flow", "check_in_flow",
                         F.try_divide("check_in_flow", "total_flow").cast("double").alias("check_in_rate"))


def footfall_flow(spark: SparkSession, folder: str) -> DataFrame:
    """The user_visit fact table: flow counts per 3-second window with visit depth shares.

    Appended to a date-partitioned fact table; rejects of unregistered probes
    are stored beside it. Returns the stored facts.
    """
    ff = Footfall(spark, folder)
    path = work_path(spark, "user-visit")
    ff.store_sightings()  # flow counts, visits and rejects all start from them
    facts = ff.flow.withColumn("date", F.to_date("time"))
    write_partitioned(facts, path, ["date"], cluster_by=["shop_id", "mmac"])
    write_table(ff.rejects, f"{path}-rejects")
    return read_back(spark, path, flow_ops.FLOW_COLUMNS, facts.schema)


def append_day(settled: DataFrame, numbered_visits: DataFrame, day: date, flow_path: str, visit_path: str) -> None:
    """Write one UTC day of the flow facts and of the visit log, replacing what the tables hold of it.

    Both inputs have a ``date`` (of the sighting, of the visit's start) to select by. Flow windows
    never cross midnight, so a day needs no other day's sightings. One day is one folder, so the rows
    are written as the last shuffle left them.
    """
    visits_of_day = numbered_visits.where(F.col("date") == F.lit(day))
    flow = flow_ops.user_visit_facts(settled.where(F.col("date") == F.lit(day)), visits_of_day)
    append_facts(flow.withColumn("date", F.to_date("time")), flow_path, ["date"])
    append_facts(visits_of_day.select(*visits.VISIT_COLUMNS, "visit_no", "date"), visit_path, ["date"])


def append_days(ff: Footfall, flow_path: str, visit_path: str, days: list[date] | None = None, at_once: int = 8) -> None:
    """Append the given days (all that have sightings by default), several at a time.

    Sightings and visits are stored by date first, so each day reads only its own folders. Visits are
    numbered over a device's whole history, whatever order the days come in.
    """
    ff.store_sightings(by_date=True)
    numbered = ff.numbered_visits.withColumn("date", F.to_date("visit_start"))
    path = work_path(ff.spark, "numbered-visits")
    write_partitioned(numbered, path, ["date"], cluster_by=["shop_id", "mac"])
    numbered = read_back(ff.spark, path, numbered.columns, numbered.schema)
    if days is None:
        days = [r.date for r in ff.sightings.select("date").distinct().collect()]
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda day: append_day(ff.settled, numbered, day, flow_path, visit_path), days))


def append_flow_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The flow fact table after every day was appended to it and to the visit log, each on its own."""
    ff = Footfall(spark, folder)
    path = work_path(spark, "flow-facts")
    append_days(ff, path, f"{path}-visits")
    return read_back(spark, path, flow_ops.FLOW_COLUMNS, ff.flow.withColumn("date", F.to_date("time")).schema)


def visit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The visit log, stored partitioned by the date of each visit's start."""
    ff = Footfall(spark, folder)
    path = work_path(spark, "visit-log")
    log = visits.visit_log(ff.visits).withColumn("date", F.to_date("visit_start"))
    write_partitioned(log, path, ["date"], cluster_by=["shop_id", "mac"])
    return read_back(spark, path, visits.VISIT_COLUMNS + ["visit_no"], log.schema)


def visit_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Each visit's number and the time since the device's previous visit to the shop."""
    ff = Footfall(spark, folder)
    return ff.numbered_visits.select("shop_id", "mac", "visit_start", "visit_no", "since_prev_ms")


def visitor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The visitor profile table, replaced as a new snapshot."""
    ff = Footfall(spark, folder)
    path = work_path(spark, "visitor-profiles")
    write_table(ff.profiles, path)
    return read_back(spark, path, visitors.PROFILE_COLUMNS)


def shop_visitor_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop: visitors, returning, new and active."""
    prof = Footfall(spark, folder).profiles
    out = prof.groupBy("shop_id").agg(
        F.count("*").alias("visitors"),
        F.count_if("is_returning").alias("returning"),
        F.count_if("is_active").alias("active"))
    return out.select("shop_id", "visitors", "returning",
                      (F.col("visitors") - F.col("returning")).alias("new"), "active")


def device_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The maker of every device address heard."""
    ff = Footfall(spark, folder)
    return visitors.device_brands(ff.sightings, ff.table("mac_vendors"))


def probe_device_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per probe and device heard: first and last time, appearances, brand, location, activity."""
    ff = Footfall(spark, folder)
    return visitors.probe_device_summary(ff.settled, ff.rules, ff.table("mac_vendors"))


def probe_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Sightings of unregistered probes per probe address and UTC day, to find probes that need registering."""
    rejects = Footfall(spark, folder).rejects
    return rejects.groupBy("mmac", F.to_date("ts").alias("date")).agg(F.count("*").alias("sightings"))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and month of first visit, how many visitors come back in each later month."""
    return analysis.visitor_retention(Footfall(spark, folder).visits)


def entry_range_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Per probe, the devices that would count as having entered at each entry distance from 1 to 20 m."""
    return analysis.entries_by_range(Footfall(spark, folder).settled)


def visit_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per shop by weekday (1 is Monday) and hour of start (1 to 24, UTC), for staffing; empty hours are zero."""
    starts = Footfall(spark, folder).visits.groupBy(
        "shop_id", (F.weekday("visit_start") + 1).alias("weekday"), (F.hour("visit_start") + 1).alias("hour")).agg(F.count("*").alias("visits"))
    hours = (starts.select("shop_id").distinct()
             .withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
             .withColumn("hour", F.explode(F.sequence(F.lit(1), F.lit(24)))))
    return hours.join(starts, ["shop_id", "weekday", "hour"], "left").fillna(0, ["visits"])


def pseudonymous_visits(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """The visit log for people who may not see device addresses, stored and read back.

    Without ``key`` a new one is drawn, which nobody keeps: tokens of different runs can't be matched then.
    """
    ff = Footfall(spark, folder)
    path = work_path(spark, "pseudonymous-visits")
    seen = ff.visits
    brands = visitors.device_brands(seen, ff.table("mac_vendors"))
    rows = tokens.pseudonymous_visits(seen, brands, key or secrets.token_bytes(32))
    write_table(rows.repartitionByRange("shop_id", "visitor"), path)
    return read_back(spark, path, rows.columns, rows.schema)


def peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and day, how many visitors were inside at once at the busiest moment, and when that was."""
    return presence.peak_occupancy(Footfall(spark, folder).visits)


def shared_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """For every two shops the visitors they share, to choose partners for joint advertising."""
    return presence.shared_visitors(Footfall(spark, folder).visits)


def shop_figures_without_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's visitor figures without its staff and equipment, whose devices are stored as a list."""
    ff = Footfall(spark, folder)
    ff.store_sightings()
    path = work_path(spark, "resident-devices")
    residents = presence.resident_devices(ff.settled)
    write_table(residents, path)
    stored = read_back(spark, path, residents.columns, residents.schema)
    return presence.figures_without(stored, ff.visits, ff.settled.where("kept").select("shop_id").distinct())
