"""Order intervals and action crediting on a hand-built sequence, checked against brute force."""

import datetime as dt
import random

from shopsense.operators import sequences

def D(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def _orders(spark, rows):
    return spark.createDataFrame(rows, "o_id long, user_id long, sku_id long, o_date timestamp, o_area int, "
                                       "o_sku_num int")


def test_intervals_and_attribution_by_hand(spark):
    orders = _orders(spark, [(1, 9, 5, D(5), 1, 1), (2, 9, 5, D(10), 1, 1), (3, 9, 5, D(10), 1, 1),
                             (3, 9, 5, D(10), 1, 1)])
    actions = spark.createDataFrame([(9, 5, D(d), 1, 1) for d in (1, 5, 6, 10, 11)],
                                    "user_id long, sku_id long, a_date timestamp, a_type int, a_num int")
    iv = {r.o_id: r for r in sequences.repurchase_intervals(orders).collect()}
    assert len(iv) == 3
    assert (iv[1].prev_date, iv[2].prev_date, iv[3].prev_date) == (None, D(5), D(10))
    assert (iv[2].interval_days, iv[3].interval_days) == (5, 0)
    got = sorted((r.o_id, r.a_date) for r in
                 sequences.attribute_actions(sequences.repurchase_intervals(orders), actions).collect())
    assert got == sorted([(1, D(1)), (1, D(5)), (2, D(6)), (2, D(10)), (3, None)])


def test_attribution_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    orders = [(i, 1, rng.randint(0, 1), base + dt.timedelta(hours=rng.randint(0, 24 * 20)), 1, 1) for i in range(40)]
    acts = [(1, rng.randint(0, 1), base + dt.timedelta(hours=rng.randint(0, 24 * 22)), 1, i) for i in range(120)]
    odf = _orders(spark, orders)
    adf = spark.createDataFrame(acts, "user_id long, sku_id long, a_date timestamp, a_type int, a_num int")
    iv = sequences.repurchase_intervals(odf)
    got = sorted((r.o_id, r.a_num) for r in sequences.attribute_actions(iv, adf, chunk_seconds=3600 * 7).collect())
    want = []
    for sku in (0, 1):
        seq = sorted((o[3], o[0]) for o in orders if o[2] == sku)
        credited = set()
        for _, _, a_date, _, a_num in [a for a in acts if a[1] == sku]:
            prev = None
            for o_date, o_id in seq:
                if (prev is None or prev < a_date) and a_date <= o_date:
                    want.append((o_id, a_num))
                    credited.add(o_id)
                    break
                prev = o_date
        want += [(o_id, None) for _, o_id in seq if o_id not in credited]
    assert sorted(got, key=str) == sorted(want, key=str)
