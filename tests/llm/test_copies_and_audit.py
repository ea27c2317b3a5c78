"""Exact copies and filter orders against brute force."""

import hashlib
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from shopsense.llm.exact_dedup import Bucket, CuckooFilter, empty_index, find_exact_copies, live_digests, text_digest, update_index
from shopsense.llm.filter_audit import COUNTS, audit_text_filters
from tests.llm.rows import frame, key, rows


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_copies_equal_brute_force(spark):
    made = [*rows(4), *((i, "The same TEXT") for i in range(6000, 6400)), (7000, "É"), (7001, "é"), (7002, None)]
    groups = defaultdict(list)
    for i, text in made:
        groups[lowered(text)].append(i)
    expected = []
    for i, text in made:
        group = groups[lowered(text)]
        keep = max((x for x in group if x is not None), default=None)
        expected.append((i, keep, len(group), i == keep, hashlib.sha256(lowered(text).encode()).hexdigest()))
    assert sorted(map(tuple, find_exact_copies(frame(spark, made)).collect()), key=key) == sorted(expected, key=key)
    assert find_exact_copies(frame(spark, [])).collect() == []


def digests(n, start=0):
    return [hashlib.sha256(str(i).encode()).digest() for i in range(start, start + n)]


def test_filter_has_no_false_negatives_and_forgets():
    held = digests(3000)
    found = CuckooFilter(1024)
    assert all(found.insert(d) for d in held)
    again = CuckooFilter(slots=found.packed())
    assert all(d in again for d in held)
    assert sum(d in again for d in digests(10_000, 10_000)) < 20
    for d in held[:1500]:
        again.delete(d)
    assert all(d in again for d in held[1500:]) and sum(d in again for d in held[:1500]) < 20


def test_full_bucket_grows_and_keeps_its_digests():
    bucket = Bucket()
    for i, d in enumerate(digests(5000)):
        bucket.add(d, i, 1)
    assert len(bucket.filter.places) * 4 >= 5000 and all(d in bucket.filter for d in bucket.live)


def test_index_over_several_days(spark):
    def texts(pairs, copies=1):
        made = spark.createDataFrame(pairs, "newest long, text string")
        return made.select(text_digest("text").alias("digest"), "newest", F.lit(copies).cast("long").alias("copies"))

    def held(index):
        found = {bytes(r.digest): (r.newest, r.copies) for r in live_digests(index).collect()}
        return [found.get(hashlib.sha256(x).digest()) for x in (b"a", b"b", b"c")]

    one = update_index(empty_index(texts([(1, "a")])), texts([(1, "a"), (2, "b")]), 4)
    two = update_index(one, texts([(3, "A"), (4, "c")]), 4)
    three = update_index(two, texts([(0, "a"), (0, "zz")], 0), 4)
    assert held(two) == [(3, 2), (2, 1), (4, 1)]
    assert held(three) == [None, (2, 1), (4, 1)]
    assert held(update_index(three, texts([(2, "a")]), 4)) == [(2, 1), (2, 1), (4, 1)]


def audit_by_force(documents, labels):
    fails, first = {}, {}
    for n, (i, _, text) in enumerate(documents):
        place = (i is None, i or 0, n)
        first[text or ""] = min(first.get(text or "", place), place)
    for n, (_, _, text) in enumerate(documents):
        text = text or ""
        words = text.encode().split()
        checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
                  "D": any(c in "#$%&*|" for c in text), "E": first[text][2] != n}
        fails[n] = {f for f, bad in checks.items() if bad}
    for part in {lang or "" for _, lang, _ in documents}:
        inside = [n for n, d in enumerate(documents) if (d[1] or "") == part]
        steps, shapley = {}, defaultdict(int)
        for order in permutations("ABCDE"):
            left = inside
            for step, f in enumerate(order, 1):
                gone = [n for n in left if f in fails[n]]
                left = [n for n in left if f not in fails[n]]
                shapley[f] += len(gone)
                told = [labels.get(documents[n][0], (0, 0)) for n in gone]
                steps["".join(order), step] = (len(left), len(gone), sum(f in fails[n] for n in inside) - len(gone), sum(fails[n] == {f} for n in inside),
                                               sum(q == 1 for q, _ in told), sum(t == 1 for _, t in told))
        for (order, step), found in steps.items():
            yield part, order, step, *found, shapley[order[step - 1]]


def test_filter_orders_equal_brute_force(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long + " #", long.upper(), long + " " + long, "short", "SHORT $", None, "", "\v x\f", long + " " + long, "É" * 9]
    documents = [(i, ["en", "fr", None, ""][i * 7 % 4], texts[i * i % len(texts)]) for i in range(90)] + [(None, "en", "short"), (None, "xx", "only #")]
    labels = {i: (i % 3 % 2, 1 if i % 5 == 0 else None) for i in range(60)}
    made = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, lang string, text string, part string")
    told = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_text_filters(made, told).select("part", "filter_order", "step", *COUNTS)
    assert sorted(map(tuple, found.collect())) == sorted(audit_by_force(documents, labels))
    assert audit_text_filters(made.limit(0), told).collect() == []
