"""The privacy job over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsense.operators.privacy import old_devices, purged_reports, without_devices
from shopsense.plans.footfall import Footfall
from shopsense.session import work_path
from shopsense.sinks.tables import read_back, write_table


def purge_old_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Reports without devices not heard for 30 days, stored beside sightings, visits and profiles without them.

    Old devices leave the sightings first. Visits and profiles concern one device each, so they are built from what
    is left, and no address to be forgotten is written anywhere. Stored flow counts hold no addresses and stay.
    """
    ff = Footfall(spark, folder)
    base = work_path(spark, "purged")
    old = old_devices(ff.reports).persist()
    sightings = without_devices(ff.sightings, old)
    write_table(sightings, f"{base}/sightings")
    ff.sightings = read_back(spark, f"{base}/sightings", sightings.columns, sightings.schema)
    visits = ff.numbered_visits
    write_table(visits, f"{base}/visits")
    ff.numbered_visits = read_back(spark, f"{base}/visits", visits.columns, visits.schema)
    write_table(ff.profiles, f"{base}/profiles")
    reports = purged_reports(ff.reports, old)
    write_table(reports, f"{base}/reports")
    old.unpersist()
    return read_back(spark, f"{base}/reports", ["ingest_seq", "data"], reports.schema)
