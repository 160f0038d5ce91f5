"""Approximate counts, quantiles, heavy hitters, sampling, basket mining and
models, each checked against a brute-force computation or a held-out score."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest

from tests.oracle import assert_same, duck
from tillroll import jobs
from tillroll.plans import baskets, sketches
from tillroll.schemas import SALES_SCHEMA

FOLDERS = ["sf0.01", "odd"]


def _sales(spark, root, folder):
    return spark.read.parquet(f"{root}/{folder}/store_sales.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates_within_five_percent(spark, tables_root, folder):
    sales = _sales(spark, tables_root, folder)
    est = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_customers_per_store(sales).collect()}
    con = duck(f"{tables_root}/{folder}")
    exact = con.execute("""
        SELECT ss_store_sk, CAST(year(DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)) AS INTEGER),
               COUNT(DISTINCT ss_customer_sk) FROM store_sales
        WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_customer_sk IS NOT NULL GROUP BY 1, 2
    """).fetchall()
    assert set(est) == {(a, b) for a, b, _ in exact}
    for a, b, n in exact:
        assert abs(est[(a, b)] - n) <= 0.05 * n
    items = {r[0]: r[1] for r in sketches.approx_distinct_items_per_day(sales).collect()}
    exact_items = con.execute("""SELECT ss_sold_date_sk, COUNT(DISTINCT ss_item_sk) FROM store_sales
                                 WHERE ss_sold_date_sk IS NOT NULL GROUP BY 1""").fetchall()
    assert set(items) == {d for d, _ in exact_items}
    for d, n in exact_items:
        assert abs(items[d] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_have_the_promised_rank(spark, tables_root, folder):
    sales = _sales(spark, tables_root, folder)
    got = {r.ss_store_sk: r for r in sketches.approx_net_paid_quantiles_per_store(sales).collect()}
    values = {}
    for store, paid in duck(f"{tables_root}/{folder}").execute(
            "SELECT ss_store_sk, ss_net_paid FROM store_sales WHERE ss_store_sk IS NOT NULL AND ss_net_paid IS NOT NULL"
    ).fetchall():
        values.setdefault(store, []).append(paid)
    assert set(got) == set(values)
    for store, vals in values.items():
        r = got[store]
        assert r.n == len(vals)
        for p, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in set(vals)
            le = sum(1 for v in vals if v <= q)
            lt = sum(1 for v in vals if v < q)
            assert le >= (p - 0.01) * len(vals) and lt <= (p + 0.01) * len(vals)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_items_meet_the_error_bound(spark, tables_root, folder):
    sales = _sales(spark, tables_root, folder)
    phi, eps = 0.002, 0.0005
    got = {r[0]: r[1] for r in sketches.approx_top_items(sales, phi, eps).collect()}
    counts = Counter(r[0] for r in sales.select("ss_item_sk").collect())
    n = sum(counts.values())
    for item, f in counts.items():
        if f >= phi * n:
            assert item in got
        if f < (phi - eps) * n:
            assert item not in got
    for item, est in got.items():
        assert counts[item] - eps * n <= est <= counts[item] + eps * n


def test_sample_is_per_store_fraction_of_unchanged_rows(spark, tables_root):
    sales = _sales(spark, tables_root, "sf0.01")
    f = 0.05
    a = sketches.sample_sales_by_store(sales, f, seed=7)
    b = sketches.sample_sales_by_store(sales, f, seed=7)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert a.exceptAll(sales).count() == 0
    per_store = Counter(r[0] for r in sales.select("ss_store_sk").collect())
    sampled = Counter(r[0] for r in a.select("ss_store_sk").collect())
    for store, n in per_store.items():
        assert abs(sampled.get(store, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_pairs_match_sql(spark, tables_root, folder):
    tables_dir = f"{tables_root}/{folder}"
    got = jobs.frequent_item_pairs(spark, tables_dir).collect()
    want = duck(tables_dir).execute(baskets.FREQUENT_ITEM_PAIRS_SQL).fetchall()
    assert_same(got, want, ordered=False)


# Receipts made up for the mining tests: ticket -> items.
TICKETS = {
    1: [1, 2, 3], 2: [1, 2], 3: [1, 2, 3, 4], 4: [2, 3], 5: [1, 3], 6: [1, 2, 3],
    7: [4], 8: [1, 2, 4], 9: [2, 3, 4], 10: [1, 2, 3, 4],
}


@pytest.fixture(scope="module")
def basket_sales(spark):
    rows = []
    for ticket, items in TICKETS.items():
        for item in items + items[:1]:
            r = [None] * 23
            r[0], r[2], r[9] = 2451000, item, ticket
            rows.append(tuple(r))
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _brute_sets(min_count):
    counts = Counter()
    for items in TICKETS.values():
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
    return {s: c for s, c in counts.items() if c >= min_count}


def test_item_sets_match_brute_force(basket_sales):
    got = {tuple(r.items): (r.size, r.tickets) for r in baskets.frequent_item_sets(basket_sales, 0.3).collect()}
    want = _brute_sets(3)
    assert got == {s: (len(s), c) for s, c in want.items()}


def test_rules_match_brute_force(basket_sales):
    t = len(TICKETS)
    sets = _brute_sets(3)
    want = {}
    for s, c in sets.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = c / sets[x]
            if conf >= 0.6:
                want[(x, y)] = (c / t, conf, conf / (sets[(y,)] / t))
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in baskets.item_association_rules(basket_sales, 0.3, 0.6).collect()}
    assert set(got) == set(want)
    for key, vals in want.items():
        assert all(math.isclose(a, b) for a, b in zip(got[key], vals))


def test_item_sets_are_downward_closed(spark, tables_root):
    sets = {tuple(r.items) for r in jobs.frequent_item_sets(spark, f"{tables_root}/sf0.01").collect()}
    for s in sets:
        for size in range(1, len(s)):
            for sub in itertools.combinations(s, size):
                assert sub in sets


def test_pairs_of_large_equal_receipts(spark):
    sales = spark.range(25).selectExpr("id as ss_ticket_number", "explode(sequence(1, 40)) as ss_item_sk")
    found = baskets.frequent_item_pairs(sales).collect()
    assert len(found) == 40 * 39 // 2
    assert all(x["item_a"] < x["item_b"] and x["tickets"] == 25 and x["support"] == 1 for x in found)
