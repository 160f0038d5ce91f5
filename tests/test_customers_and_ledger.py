"""Recommendations, purchase sequences, share shifts, gap repair and the month ledger against plain versions."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tillroll.plans.recommendations import item_recommendations
from tillroll.plans.shopping_habits import cheapest_cuts, purchase_sequences, store_level_shifts


def test_recommendations_follow_tastes(spark):
    """Made-up customers buy from one of two ranges of goods, and best sellers besides."""
    draw = random.Random(2)
    rows, held_out = [], defaultdict(set)
    for customer in range(600):
        taste = draw.randrange(2)
        own = draw.sample(range(100 + 20 * taste, 120 + 20 * taste), 9) + draw.sample(range(12), 6)
        held_out[customer] = set(own[:2])
        rows += [(customer, x) for x in own[2:]] * 2
    table = spark.createDataFrame([*rows, (None, 5), (7000, 3)], "ss_customer_sk int, ss_item_sk int")
    found = defaultdict(list)
    for x in item_recommendations(table, k=8, min_support=0.01, min_lift=1.2).orderBy("ss_customer_sk", "rank").collect():
        found[x["ss_customer_sk"]].append(x["ss_item_sk"])
    bought = defaultdict(set)
    for customer, item in rows:
        bought[customer].add(item)
    assert len(found) == 601 and all(len(x) == 8 for x in found.values())
    assert not any(bought[k] & set(x) for k, x in found.items())
    counts = Counter(x for items in bought.values() for x in items)
    best = {k: [x for x, _ in counts.most_common() if x not in bought[k]][:8] for k in held_out}
    hits = lambda lists: sum(len(held_out[k] & set(lists[k])) for k in held_out)
    assert hits(found) > 1.5 * hits(best)
    assert item_recommendations(table.limit(0)).count() == 0


def test_purchase_sequences(spark):
    draw = random.Random(6)
    sales = [(c, draw.randrange(6), draw.choice([1, 1, 2, 3, 4])) for c in range(40) for _ in range(draw.randrange(1, 9))]
    sales += sales[:20]
    days = defaultdict(lambda: defaultdict(set))
    for customer, day, item in sales:
        days[customer][day].add(item)
    histories = [[x[d] for d in sorted(x)] for x in days.values() if len(x) > 1]

    def follows(history, sequence):
        at = 0
        for items in history:
            at += at < len(sequence) and sequence[at] in items
        return at == len(sequence)

    least, expected = max(2, math.ceil(0.2 * len(histories))), {}
    for size in range(2, 7):
        for x in product(range(1, 5), repeat=size):
            n = sum(follows(h, x) for h in histories)
            if n >= least:
                expected[x] = n
    table = spark.createDataFrame([*sales, (None, 1, 1), (1, None, 4)], "ss_customer_sk int, ss_sold_date_sk int, ss_item_sk int")
    found = purchase_sequences(table, 0.2).collect()
    assert {tuple(x["items"]): x["customers"] for x in found} == expected and len(found) == len(expected) > 10
    assert purchase_sequences(table.limit(0)).count() == 0


def test_cuts_are_the_cheapest():
    draw = np.random.default_rng(3)
    for n in (5, 6, 9, 12):
        for _ in range(20):
            y = draw.normal(size=n) + 4 * (np.arange(n) > n // 2) * draw.integers(0, 2)
            v = np.mean(np.diff(y) ** 2) / 2
            cost = lambda cuts: sum(((x - x.mean()) ** 2).sum() + 3 * v * np.log(n) for x in np.split(y, cuts))
            options = [[k for k in range(1, n) if bits >> k & 1] for bits in range(0, 1 << n, 2)]
            options = [x for x in options if min(np.diff([0, *x, n])) >= 3]
            assert cost(cheapest_cuts(y, 3)) <= min(map(cost, options or [[]])) * (1 + 1e-9)
    assert cheapest_cuts(np.ones(50), 8) == []


def test_a_planted_shift_is_found(spark):
    monday = 2440588 + 7 * 1500 - 3
    receipts = [(1 + (k % (4 if week < 30 else 2) == 0), monday + 7 * week + k % 7, 1000 * week + k) for week in range(60) for k in range(96 + week % 3)]
    table = spark.createDataFrame(receipts + receipts[:50] + [(None, monday, 5), (1, None, 5)], "ss_store_sk int, ss_sold_date_sk int, ss_ticket_number long")
    found = store_level_shifts(table).collect()
    assert sorted((x["ss_store_sk"], (x["week"] - datetime.date(1970, 1, 1)).days) for x in found) == [(k, 7 * 1530 - 3) for k in (1, 2)]
    assert store_level_shifts(table.limit(0)).count() == 0


def test_recommendations_for_many_like_customers(spark):
    alike = spark.range(31).selectExpr("id as ss_customer_sk", "explode(sequence(1, if(id = 0, 39, 40))) as ss_item_sk")
    others = spark.range(100, 160).selectExpr("id as ss_customer_sk", "100 as ss_item_sk")
    found = item_recommendations(alike.union(others), k=2).where("ss_customer_sk = 0").orderBy("rank").collect()
    assert [x["ss_item_sk"] for x in found] == [40, 100]
