"""Similar documents and source mixing against brute force."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopsense.llm import blocks
from shopsense.llm.components import components
from shopsense.llm.jaccard_join import join_similar
from shopsense.llm.source_mixing import mix_sources
from tests.llm.rows import frame, key, rows


def near_copies():
    """Texts with a few words changed, so that similarities lie on both sides of the threshold."""
    base = [f"w{i}" for i in range(90)]
    made = []
    for i in range(60):
        words = list(base)
        for k in range(i % 4):
            words[(i * 13 + k * 37) % 90] = f"new{i}{k}"
        made.append((100 + i, " ".join(words)))
    return made


def similar_by_force(made, threshold=0.8, size=5):
    def runs(text):
        words = re.findall("[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()

    sets = [runs(t) for _, t in made]
    near = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= threshold * len(a | b)] for i, a in enumerate(sets)]
    for i in range(len(made)):
        reached, todo = {i}, [i]
        while todo:
            todo = [k for j in todo for k in near[j] if k not in reached and not reached.add(k)]
        yield made[i][0], len(near[i]), min((made[j][0] for j in reached if made[j][0] is not None), default=None)


@pytest.mark.parametrize("block", [1000, 7])
def test_similar_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK", block)
    made = rows(6)[:-1] + near_copies()
    found = join_similar(frame(spark, made)).collect()
    assert sorted((tuple(r)[:3] for r in found), key=key) == sorted(similar_by_force(made), key=key)


def test_one_of_each_class_stays(spark):
    made = near_copies() + [(1, None), (2, None), (3, "a b"), (4, "A, b!")]
    found = join_similar(frame(spark, made))
    kept = Counter(r.class_id for r in found.where("kept").collect())
    assert set(kept.values()) == {1} and set(kept) == {r.class_id for r in found.collect()}
    assert join_similar(frame(spark, [])).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(1000, 1000 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (2000, 1999)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {1000 + i: 1000 for i in range(30)} | {2000: 1999, 1999: 1999}
    assert found == expected


def targets_by_force(sizes, weights, epochs):
    total, open_, target = sum(sizes.values()), dict(weights), {}
    while open_:
        level = (total - sum(target.values())) / sum(open_.values())
        over = [s for s, w in open_.items() if level * w > epochs * sizes[s]]
        target |= {s: epochs * sizes[s] for s in over} if over else {s: level * w for s, w in open_.items()}
        open_ = {s: w for s, w in open_.items() if s not in over} if over else {}
    return target


def test_mixing(spark):
    made = rows(8)[:-1]
    table = frame(spark, made).withColumn("source", F.when(F.col("doc_id") % 7 > 0, F.concat(F.lit("s"), (F.sqrt(F.abs("doc_id")) % 5).cast("int")))).withColumn("size", F.lit("x"))
    found = mix_sources(table)
    again = mix_sources(table.repartition(5))
    columns = "doc_id", "source", "size", "source_size", "target", "taken"
    got = sorted(map(tuple, found.select(*columns).collect()), key=key)
    assert got == sorted(map(tuple, again.select(*columns).collect()), key=key) and len(got) == len(made)
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, size, _, _, took in got:
        sizes[source] += size
        taken[source] += took
        assert 0 <= took <= 3 * size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = targets_by_force(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    assert {r[1]: r[4] for r in got} == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in expected)
    assert mix_sources(frame(spark, []).withColumn("source", F.lit("a"))).count() == 0


@pytest.mark.parametrize("rows_of_group", [500, 4000])
def test_large_groups_are_cut(spark, monkeypatch, rows_of_group):
    monkeypatch.setattr(blocks, "BLOCK", 100)
    members = spark.range(rows_of_group).select(F.lit(1).alias("group"), F.col("id").alias("node"))
    members = members.unionByName(spark.range(3000).select((F.col("id") + 10).alias("group"), (F.col("id") + 10_000).alias("node")))
    fullest = blocks.in_blocks(members, "group", "node", rows_a_task=200).groupBy("task").count().agg(F.max("count")).first()[0]
    assert fullest <= 300
