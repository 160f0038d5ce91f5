"""Returned units matched to the oldest sale, against a replay day by day."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import pytest

from tests.oracle import assert_same, duck
from tillroll import jobs
from tillroll.plans.returns import RETURNS_FROM_OLDEST_SALES_SQL, returns_from_oldest_sales
from tillroll.sources.tables import read_returns, read_sales


def replay(sales, returns):
    """Open units wait in a queue per item; returns take from its front."""
    events = [(x[0], x[1], 0, x[2]) for x in sales] + [(x[0], x[1], 1, x[2]) for x in returns]
    queues, found = defaultdict(deque), Counter()
    for item, day, back, units in sorted(x for x in events if None not in x and x[3] > 0):
        queue = queues[item]
        if not back:
            queue.append([day, units])
            continue
        while units:
            taken = min(units, queue[0][1]) if queue else units
            found[item, queue[0][0] if queue else None, day] += taken
            units -= taken
            if queue:
                queue[0][1] -= taken
                if not queue[0][1]:
                    queue.popleft()
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_replay_and_sql(spark, tables_root, folder):
    folder = f"{tables_root}/{folder}"
    sales = {tuple(x) for x in read_sales(spark, folder).collect()}
    returns = {tuple(x.asDict().items()) for x in read_returns(spark, folder).collect()}
    back = [(x["sr_item_sk"], x["sr_returned_date_sk"], x["sr_return_quantity"]) for x in map(dict, returns)]
    found = jobs.returns_from_oldest_sales(spark, folder).collect()
    assert {tuple(x)[:3]: x["units"] for x in found} == replay([(x[2], x[0], x[10]) for x in sales], back)
    assert_same(found, duck(folder).execute(RETURNS_FROM_OLDEST_SALES_SQL).fetchall(), False)


def test_more_returned_than_sold(spark):
    """Made-up units: a shortage before the first sale, then returns over several sale days."""
    sales = [(1, 10, 5), (1, 12, 3), (1, 12, 1), (1, 20, 4), (2, 3, 1)]
    returns = [(1, 9, 2), (1, 10, 1), (1, 13, 6), (1, 14, 9), (1, 20, 4), (3, 1, 1)]
    found = returns_from_oldest_sales(
        spark.createDataFrame([(*x, k) for k, x in enumerate(sales)], "ss_item_sk int, ss_sold_date_sk int, ss_quantity int, line int"),
        spark.createDataFrame(returns, "sr_item_sk long, sr_returned_date_sk long, sr_return_quantity int")).collect()
    assert {tuple(x)[:3]: x["units"] for x in found} == replay(sales, returns)
    assert len(found) == len(replay(sales, returns))
