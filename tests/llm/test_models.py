"""Personal data against the plain patterns, and both classifiers on held-out rows."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from shopsense.llm.passage_quality import score_quality
from shopsense.llm.personal_data import KINDS, find_personal_data, luhn, proposals, train, well_formed
from tests.llm.rows import frame, key

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Made up for the test: none of these belongs to anyone.
ODD = [
    None, "", "a@b.c@d.e.f", "@x.y a@b a@b. a@-.-", "x..%+-@a.b-.c_d", "1.2.3.4.5.6.7.8.9", "256.1.1.1 001.02.255.0 1.1.1.1.", "4111 1111 1111 1111", "4111-1111-1111-1111-2",
    "4111111111111112", "+1 (234) 555-0000.", "+1234 +123456789012345 +1234567890123456", "++49 30 1234567 8", "é😀 a.b@c.de 4111111111111111 1.1.1.1", "1" * 9000, "a" * 9000 + "@", "0000000000000",
    "reach jane dot doe (at) mail dot example dot org", "call (234) 555-0000 now",
]


def plain(text):
    checks = {
        "email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d), "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return [(k, *m.span()) for k in KINDS for m in re.finditer(PATTERNS[k], text or "") if checks[k](m[0])]


def test_well_formed_data_equals_patterns(spark):
    made = list(enumerate(ODD)) + [(None, ODD[7]), (3, ODD[3])]
    for row in find_personal_data(frame(spark, made)).collect():
        texts = [t for i, t in made if i == row.doc_id]
        listed = [",".join(f"{k}:{a}:{b}" for k, a, b in plain(t)) for t in texts]
        assert row.base_sha256 in [hashlib.sha256(x.encode()).hexdigest() for x in listed]
        assert any(set(filter(None, x.split(","))) <= set(row.spans.split(",")) for x in listed)
        assert (row.redacted is None) == (texts[0] is None)
    assert find_personal_data(frame(spark, [])).count() == 0


def test_written_out_addresses_are_learnt(spark):
    """Made-up contact lines teach the trees; a written-out address is found, a version number isn't."""
    rng = np.random.default_rng(1)
    made = [(i, f"contact user{i}@mail{i % 7}.example.org or version {rng.integers(9)}.{rng.integers(9)} of {rng.integers(1e8)} and more") for i in range(600)]
    made += [(1000, "contact jane (at) mail dot example dot org please"), (1001, "version 3.1 of 12345678 and more")]
    found = {r.doc_id: r for r in find_personal_data(frame(spark, made)).collect()}
    assert found[1000].spans.startswith("email:") and "[email]" in found[1000].redacted
    assert found[1001].spans == ""


def test_many_numbers_of_one_kind_leave_room_for_others(spark):
    """Made-up telephone numbers among so many section numbers that not all of these are learnt from."""
    sections = " ".join(f"999.{i % 9}.{i % 7}.{i % 5}" for i in range(40))
    made = [(i, f"{sections} and call +1 234 555 {1000 + i} today") for i in range(300)]
    _, thresholds = train(frame(spark, made), sample_texts=300)
    assert thresholds[KINDS.index("phone")] < 1


def test_quality_on_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").withColumnRenamed("quality", "label")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(documents, labels.where(~held_out)).join(labels.where(held_out), "doc_id").select("score", "label").toPandas()
    assert ((scored.score >= 0.3) == (scored.label == 1)).mean() > 0.93


def test_quality_of_odd_rows(spark):
    made = [(1, None), (2, ""), (3, "word " * 5000), (None, "a b"), (3, "!!"), (4, "\x00")]
    labels = spark.createDataFrame([(1, 0), (3, 1), (3, 0), (None, 1), (4, None), (9, 1)], "doc_id long, label int")
    found = score_quality(frame(spark, made).withColumn("score", F.lit("x")), labels).collect()
    assert sorted([tuple(r[:2]) for r in found], key=key) == sorted(made, key=key) and all(0 <= r.score <= 1 for r in found)
    assert score_quality(frame(spark, []), labels.limit(0)).count() == 0


def test_proposals_avoid_well_formed_spans():
    """Made-up numbers; spans of different kinds may overlap each other."""
    text = "ann@mail.example 10.20.30.40 +49 30 1234567 4111 1111 1111 1111 030 555 1234 bob at mail dot example 1.2.3.4 " * 9
    found = well_formed(text)
    taken = [s for spans in found.values() for s in spans]
    every = list(proposals(text, {k: [] for k in KINDS}))
    free = [p for p in every if not any(a < p[2] and p[1] < b for a, b in taken)]
    assert list(proposals(text, found)) == free and 0 < len(free) < len(every)
