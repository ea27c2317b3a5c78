"""Suggested products on made-up customers who order the same product every month."""

import datetime as dt

from shopsense.operators.suggestions import suggest_products

CUTOFF = dt.date(2026, 3, 1)


def at(month, day):
    return dt.datetime(2025 + (month > 12), (month - 1) % 12 + 1, day, tzinfo=dt.timezone.utc)


def tables(spark, later=()):
    """Customer u orders product u % 20 monthly; product 99 was only looked at, and 1 is ordered by many, once."""
    orders = [(u, u % 20, at(month, 1 + u % 25)) for u in range(100) for month in range(10, 15)]
    orders += [(u, 1, at(10, 2)) for u in range(60)] + orders[:9] + [(500, 7, at(14, 3)), *later]
    actions = [(u, 99, at(14, 27)) for u in range(100)] + [(900, 3, at(14, 1))]
    return (spark.createDataFrame(orders, "user_id long, sku_id long, o_date timestamp"),
            spark.createDataFrame(actions, "user_id long, sku_id long, a_date timestamp"),
            spark.createDataFrame([(k, k % 3 if k else None) for k in range(15)], "sku_id long, cate int"))


def lists(*made):
    found = {}
    for r in suggest_products(*made, CUTOFF, 4).orderBy("user_id", "position").collect():
        found.setdefault(r.user_id, []).append(r.sku_id)
        assert r.position == len(found[r.user_id])
    return found


def test_regular_products_come_first_and_later_rows_count_for_nothing(spark):
    found = lists(*tables(spark))
    assert found.keys() == {*range(100), 500}
    assert all(len(set(skus)) == 10 and 99 not in skus for skus in found.values())
    assert all(found[u][0] == u % 20 for u in range(100))
    assert lists(*tables(spark, [(u, 99, at(15, 1)) for u in (1, 2, 901)])) == found


def test_few_products_and_nothing_to_learn_from(spark):
    orders, actions, products = tables(spark)
    assert lists(orders.limit(0), actions, products) == {}
    few = lists(orders.where("sku_id < 3 and o_date >= '2026-02-01'"), actions, products)
    assert few[2] == [2, 0, 1] and all(sorted(skus) == [0, 1, 2] for skus in few.values())
