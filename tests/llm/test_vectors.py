"""Near-equal vectors against brute force."""

import numpy as np
import pytest

from shopsense.llm import blocks, vector_dedup
from shopsense.llm.vector_dedup import link_near_vectors
from tests.llm.rows import key


def by_force(made, threshold=0.98):
    units = []
    for _, v, label in made:
        ok = v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
        units.append(np.array(v, float) / np.linalg.norm(v) if ok else None)
    near = [[j for j, u in enumerate(units) if i != j and u is not None and w is not None and len(u) == len(w) and made[i][2] == made[j][2] and u @ w >= threshold] for i, w in enumerate(units)]
    for i, row in enumerate(made):
        reached, todo = {i}, [i]
        while todo:
            todo = [k for j in todo for k in near[j] if k not in reached and not reached.add(k)]
        first = min((made[j][0] for j in reached if made[j][0] is not None), default=None)
        yield row[0], len(near[i]), first, row[0] == first


@pytest.mark.parametrize("block", [1000, 60])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(blocks, "BLOCK", block)
    rng = np.random.default_rng(2)
    made = []
    for i in range(500):
        old = made[rng.integers(len(made))][1] if made and rng.random() < 0.5 else None
        vector = rng.normal(size=16) if old is None else np.array(old) + rng.normal(size=16) * rng.choice([0, 0.05, 0.2])
        made.append((i * 7 % 500, [float(np.float32(x)) for x in vector], int(rng.integers(3))))
    made += [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, made[0][1], None), (904, [None] + made[0][1][1:], 1), (905, [float("nan")] * 16, 1),
             (906, [float("inf")] * 16, 1), (907, made[0][1][:5], made[0][2]), (3, made[1][1], made[1][2]), (None, made[2][1], made[2][2])]
    table = spark.createDataFrame([(i, v, c, 1, "x") for i, v, c in made], "vec_id long, embedding array<float>, label int, copy int, unit string")
    found = sorted(map(tuple, link_near_vectors(table).collect()), key=key)
    expected = sorted(by_force(made), key=key)
    assert len(found) == len(expected)
    share = sum(r[1] for r in found) / sum(r[1] for r in expected)
    assert 0.97 <= share <= 1
    assert np.mean([a == b for a, b in zip(found, expected, strict=True)]) > 0.97


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert link_near_vectors(table).count() == 0


def test_low_recall_is_reported(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "audited_recall", lambda *_: 0.5)
    monkeypatch.setattr(vector_dedup, "WIDEST", 2)
    made = spark.createDataFrame([(i, [1.0, float(i)], 1) for i in range(9)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(RuntimeError, match="0.50"):
        link_near_vectors(made)
