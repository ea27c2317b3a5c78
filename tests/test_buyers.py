"""Buyer scores on made-up customers: half of them order every month, half stopped."""

import datetime as dt
import random

from shopsense.operators.buyers import month_starts, score_buyers

CUTOFF = dt.date(2026, 3, 1)


def tables(spark, later=()):
    rng = random.Random(2)
    at = lambda month, day: dt.datetime(2025 + (month > 12), (month - 1) % 12 + 1, day, tzinfo=dt.timezone.utc)
    orders = [(user, at(month, rng.randint(1, 28)), 1) for user in range(200) for month in range(10, 15) if user % 2 == 0 or month == 10]
    orders += [*orders[:20], (500, at(14, 3), None), *later]
    log = spark.createDataFrame(orders, "user_id long, o_date timestamp, o_sku_num int")
    actions = spark.createDataFrame([(user, at(14, 20)) for user in range(0, 200, 4)], "user_id long, a_date timestamp")
    members = spark.createDataFrame([(1, "26-35", 2, 1), (2, None, None, None), (3, "-1", 1, 0)], "user_id long, age string, user_lv_cd int, sex int")
    return log, actions, members


def scores(*made):
    return {r.user_id: r.score for r in score_buyers(*made, CUTOFF, 4).collect()}


def test_month_starts():
    assert month_starts(dt.date(2026, 2, 1), 4) == [dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1)]


def test_buyers_rank_higher_and_later_rows_count_for_nothing(spark):
    found = scores(*tables(spark))
    assert found.keys() == {*range(200), 500}
    assert min(found[u] for u in range(0, 200, 2)) > max(found[u] for u in range(1, 200, 2))
    later = [(u, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), 9) for u in (1, 3, 900)]
    assert scores(*tables(spark, later)) == found


def test_nothing_to_learn_from(spark):
    log, actions, members = tables(spark)
    assert scores(log.limit(0), actions, members) == {}
    assert set(scores(log.where("o_date >= '2026-02-01'"), actions, members).values()) == {0.5}
