"""Tables kept current run by run: late, repeated and split reports, repeated runs, merges and old states."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsense.operators import flow, visitors, visits
from shopsense.plans.monthly import COLUMNS, ProfileStore
from shopsense.session import work_path

PROBE, OTHER = "2a:5e:10:00:00:01", "2a:5e:10:00:00:02"
NIGHT = dt.datetime(2025, 11, 3, 23, 40)


def report(seq, minutes, macs, probe=PROBE, late_hours=0.0, clock=None):
    """A made-up report: heard ``minutes`` after 23:40, delivered ``late_hours`` later."""
    at = NIGHT + dt.timedelta(minutes=minutes)
    text = clock or at.strftime("%a %b ") + f"{at.day:2d}" + at.strftime(" %H:%M:%S %Y")
    arrived = (at + dt.timedelta(hours=late_hours)).replace(tzinfo=dt.timezone.utc)
    return (seq, arrived, "1", probe, "3", "", "", text, "0", "0", "", [(f"f4:5c:89:00:00:{m:02x}", "-40", "2.0", "", "", "", "") for m in macs])


# Device 1 stays over midnight; what joins its two visits comes a day late. Report 4 is delivered again on both following days.
FIRST = [report(1, 0, [1, 2]), report(2, 0, [1, 3]), report(3, 0, [5], "2a:5e:10:00:00:09"), report(4, 45, [1]), report(5, 50, [7], clock="none")]
SECOND = [report(6, 45, [1], late_hours=20), report(7, 22, [1], late_hours=24), report(8, 1500, [2, 1], OTHER), report(9, 50, [7], clock="none", late_hours=24)]
THIRD = [report(10, 45, [1], late_hours=49), report(11, 3100, [2]), report(12, 0, [4], late_hours=60)]


@pytest.fixture(scope="module")
def lookups(spark):
    sites = spark.createDataFrame([(1, 10, PROBE), (2, 10, OTHER)], "site_id long, shop_id long, mmac string").withColumns({"lat": F.lit(0.0), "lon": F.lit(0.0), "addr": F.lit("")})
    saved = spark.createDataFrame([], "property_id long, shop_id long, mmac string, visit_cycle string, visit_range double, visit_rssi int, activity_degree string, visit_time_split string, updated_at timestamp")
    return sites, saved, spark.createDataFrame([("f4:5c:89", "Maker")], "mac_prefix string, vendor_name string")


def rows(frame):
    return sorted(map(str, frame.select(*sorted(frame.columns)).collect()))


def test_monthly_profiles(spark):
    """Device a comes on 1 and 20 January and 10 February, b in February only; the cycle is 15 days."""
    day = lambda month, n: dt.datetime(2026, month, n, 12, tzinfo=dt.timezone.utc)
    made = [("a", day(1, 1), 5), ("a", day(1, 20), 7), ("a", day(2, 10), 1), ("b", day(2, 3), 2)]
    seen = spark.createDataFrame([(1, mac, at, stay, 15, 2) for mac, at, stay in made], "shop_id long, mac string, visit_start timestamp, stay_ms long, entry_cycle int, entry_activity int")
    store = ProfileStore(spark, work_path(spark, "profiles"), buckets=2)
    for month in (1, 2, 2):
        store.add_month(seen.where(F.month("visit_start") == month), 202600 + month)
    found = lambda month: {r.mac: (r.stay_ms, r.visits, r.visit_cycle_ms, r.is_returning, r.is_active) for r in store.profiles(month).collect()}
    days = 86_400_000
    assert found(202601) == {"a": (12, 2, 19 * days, True, False)}
    assert found(None) == {"a": (13, 3, 21 * days, True, True), "b": (2, 1, None, False, False)}
    assert store.profiles().columns == COLUMNS
