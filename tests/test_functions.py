"""Column rules: addresses, probe clock text, cleaning of dirty values, text terms."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsense.functions.cleaning import clean_cell, clean_target
from shopsense.functions.probe import int_text, normalize_mac, parse_probe_time
from shopsense.functions.text import text_terms

DIRTY = [  # input, target value, cleaned cell
    ("120", 120.0, "120"), ("3.2+", 3.2, "3.2+"), ("> 11.00", 11.0, ""), ("<5", None, ""),
    ("-", None, "0.0"), ("2.2.8", 2.0, "2"), (".5.3", 0.5, ".5"), ("1.25.", 1.25, "1.25."),
    ("7.75轻度", 7.75, "7.75轻度"), ("未查", None, "未查"), (None, None, ""), (" 120 ", 120.0, " 120 "),
]


def test_dirty_values(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in DIRTY], "v string")
    got = df.select(clean_target(F.col("v")).alias("t"), clean_cell(F.col("v")).alias("c")).collect()
    for (v, target, cell), row in zip(DIRTY, got):
        assert row.c == cell, v
        assert (row.t is None and target is None) or row.t == pytest.approx(target), v


def test_mac_forms(spark):
    forms = ["f4:5c:89:ab:cd:ef", "F4:5C:89:AB:CD:EF", "F4-5C-89-AB-CD-EF", "f45c.89ab.cdef", "unknown", "f4:5c:89", None]
    got = [r[0] for r in spark.createDataFrame([(f,) for f in forms], "m string")
           .select(normalize_mac(F.col("m"))).collect()]
    assert got == ["f4:5c:89:ab:cd:ef"] * 4 + [None, None, None]


def test_mac_is_exactly_twelve_digits(spark):
    forms = ["f45c89abcdef\n", " f45c89abcdef", "f45c89abcde", "f45c89abcdef0", "f45c89abcdeg", "f45c89abcdeé", ""]
    got = [r[0] for r in spark.createDataFrame([(f,) for f in forms], "m string")
           .select(normalize_mac(F.col("m"))).collect()]
    assert got == [None] * len(forms)


def test_probe_clock(spark):
    texts = ["Wed Oct  1 13:07:00 2025", "Wed Oct 1 13:07:00 2025", "", "--", "2025-13-45 99:99",
             "Mon Jan 0 00:00:00 0000", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_probe_time(F.col("t"))).collect()]
    assert got[:2] == [dt.datetime(2025, 10, 1, 13, 7)] * 2
    assert got[2:] == [None] * 5


def test_int_text(spark):
    got = [r[0] for r in spark.createDataFrame([(" -60",), ("NaN",), ("",), ("3.5",), ("+7",)], "t string")
           .select(int_text(F.col("t"))).collect()]
    assert got == [-60, None, None, None, 7]


def test_text_terms(spark):
    df = spark.createDataFrame([("左室高电压。Hello World 12ab 中",), (None,), ("a,b",)], "v string")
    got = [r[0] for r in df.select(text_terms(F.col("v"))).collect()]
    assert got == [["左室", "室高", "高电", "电压", "hello", "world", "12ab"], [], ["a", "b"]]
