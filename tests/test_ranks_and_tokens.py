"""Places, rank correlations, quartiles and tokens against plain computations."""

import hashlib
import hmac
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopsense.operators import ranks
from shopsense.operators.tokens import keyed_token, pseudonymous_visits


@pytest.fixture(scope="module")
def made():
    """A large group with many ties, a group with one value and a group of one row."""
    rng = random.Random(5)
    rows = [("big", float(rng.randint(-9, 9)), rng.randint(0, 30) / 10, i) for i in range(700)]
    return [*rows, *(("flat", 2.0, float(i), i) for i in range(9)), ("one", 1.0, 1.0, 0), *(("two", float(i), -float(i), i) for i in range(2))]


def test_places_across_ranges(spark, made):
    frame = spark.createDataFrame(made, "g string, x double, y double, i long")
    found = ranks.with_places(frame, ["g"], [F.desc("x"), F.col("i")], "place", ranges=7).collect()
    for group in {r.g for r in found}:
        ordered = sorted((r for r in found if r.g == group), key=lambda r: (-r.x, r.i))
        assert [r.place for r in ordered] == list(range(1, len(ordered) + 1))


def test_correlations_equal_plain_ranks(spark, made):
    found = {r.g: (r.n, r.correlation) for r in ranks.rank_correlations(spark.createDataFrame(made, "g string, x double, y double, i long"), ["g"], ranges=5).collect()}
    big = pd.DataFrame(made, columns=["g", "x", "y", "i"]).query("g == 'big'")
    plain = np.corrcoef(big.x.rank(), big.y.rank())[0, 1]
    assert found == {"big": (700, pytest.approx(plain, abs=1e-12)), "flat": (9, None), "one": (1, None), "two": (2, -1.0)}


def test_limits_equal_plain_quartiles(spark, made):
    frame = spark.createDataFrame(made, "g string, x double, y double, i long")
    found = {r.g: (r.low, r.high) for r in ranks.quartile_limits(frame, ["g"], "y", 3, ranges=6).collect()}
    for group, rows in pd.DataFrame(made, columns=["g", "x", "y", "i"]).groupby("g"):
        q1, q3 = rows.y.quantile([0.25, 0.75])
        assert found[group] == pytest.approx((q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)))


def test_tokens_hide_address_and_key(spark):
    key = b"a made-up key for this test only"
    visits = spark.createDataFrame([(1, "f4:5c:89:00:00:01", 1), (2, "f4:5c:89:00:00:01", 2), (2, "f4:5c:89:00:00:02", 3)], "shop_id long, mac string, stay_ms long")
    visits = visits.withColumns({"visit_start": F.lit(0).cast("timestamp"), "visit_end": F.lit(0).cast("timestamp")})
    brands = visits.select("mac").distinct().withColumn("brand", F.lit("Maker"))
    result = pseudonymous_visits(visits, brands, key)
    found = {r.stay_ms: r.visitor for r in result.collect()}
    token = lambda mac: hmac.new(key, mac.encode(), hashlib.sha256).hexdigest()
    assert found == {1: token("f4:5c:89:00:00:01"), 2: token("f4:5c:89:00:00:01"), 3: token("f4:5c:89:00:00:02")}
    plan = result._jdf.queryExecution().toString().lower()
    blocks = [bytes(b ^ pad for b in key) for pad in (0, 0x36, 0x5C)]
    assert not any(form in plan for b in blocks for form in (b.hex(), b[:12].decode("latin1").lower()))
    with pytest.raises(ValueError):
        keyed_token(spark, "mac", b"short")
