"""Text scores against a plain model in Python, and as probabilities."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsense.llm.ppm import ORDER, SYMBOLS, run_scores, score_texts
from tests.llm.rows import frame, key, rows


def lower(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())


def model_by_force(texts):
    follow = defaultdict(Counter)
    for text in texts:
        symbols = [0] * ORDER + [b + 1 for b in lower(text)] + [0]
        for at, k in itertools.product(range(ORDER, len(symbols)), range(ORDER + 1)):
            follow[tuple(symbols[at - k : at])][symbols[at]] += 1

    def score(text):
        symbols, total = [0] * ORDER + [b + 1 for b in lower(text)] + [0], 0.0
        for at in range(ORDER, len(symbols)):
            ruled_out = set()
            for k in range(ORDER, -1, -1):
                seen = {s: n for s, n in follow.get(tuple(symbols[at - k : at]), {}).items() if s not in ruled_out}
                weight = sum(seen.values()) + len(seen)
                if symbols[at] in seen:
                    total += math.log10(seen[symbols[at]] / weight)
                    break
                total += math.log10(len(seen) / weight) if seen else 0
                ruled_out |= set(seen)
            else:
                total -= math.log10(SYMBOLS - len(ruled_out))
        return total

    return score


def test_scores_equal_plain_model(spark):
    made = rows(4, 40)[:-1]
    held_out = lambda i: i is None or i % 4 == 0
    found = score_texts(frame(spark, made).withColumn("held_out", F.col("doc_id") % 4 == 0), chunk_bytes=9000).collect()
    train = [t for i, t in made if not held_out(i)]
    model = model_by_force(train)
    counts = Counter(w for t in train for w in [*lower(t).split(), None])
    n, v = sum(counts.values()), len(counts)
    expected = []
    for i, t in made:
        tokens = [*lower(t).split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens)
        expected.append((i, held_out(i), len(tokens), sum(counts[w] > 0 for w in tokens), n, base, model(t)))
    for a, b in zip(sorted(map(tuple, found), key=key), sorted(expected, key=key), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:])


def test_followers_share_one():
    """The probabilities of all symbols after one context add up to one."""
    rng = np.random.default_rng(5)
    contexts = np.array([[1, 2, 3, 4], [2, 2, 3, 4], [5, 5, 5, 4], [9, 9, 4, 4]], np.uint64)
    runs = np.array([sum(int(x) << 9 * (ORDER - i) for i, x in enumerate(c)) + s for c in contexts for s in range(SYMBOLS)], np.uint64)
    counts = rng.integers(0, 5, len(runs)) * (rng.random(len(runs)) < 0.1)
    counts[2 * SYMBOLS : 3 * SYMBOLS] = 0
    pairs = np.zeros((SYMBOLS, SYMBOLS))
    np.add.at(pairs, ((runs >> np.uint64(9) & np.uint64(511)).astype(int), (runs & np.uint64(511)).astype(int)), counts)
    pairs[7, 100:140] = 3  # another context, whose followers are seen only there
    assert (10 ** run_scores(runs, counts, pairs)).reshape(4, -1).sum(axis=1) == pytest.approx(np.ones(4))


def test_no_training_texts(spark):
    found = score_texts(frame(spark, [(1, "ab"), (2, None)]).withColumn("held_out", F.lit(True))).orderBy("doc_id").collect()
    assert [r.score for r in found] == pytest.approx([-3 * math.log10(SYMBOLS), -math.log10(SYMBOLS)])
    assert score_texts(frame(spark, []).withColumn("held_out", F.lit(True))).count() == 0
