"""Visits from landing events: restarts, late and re-sent events against a plain version."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tillroll.session import run_folder
from tillroll.streaming.jobs import await_all
from tillroll.streaming.visits import EVENT_SCHEMA, read_visits, start_visits

GAP, LATENESS = timedelta(minutes=30), timedelta(days=1)


def plain_visits(events):
    """Every visit that no event within the allowed lateness of the last one can extend."""
    found, latest = [], max(x[1] for x in events if x[1] and x[2] is not None)
    for _, at, user, kind, value, _ in sorted({x for x in events if x[1] and x[2] is not None}, key=lambda x: (x[2], x[1])):
        if not found or found[-1][0] != user or at - found[-1][2] >= GAP:
            found.append([user, at, at, 0, 0, Decimal(0)])
        visit = found[-1]
        visit[2], visit[3] = at, visit[3] + 1
        if kind == "purchase":
            visit[4] += 1
            visit[5] += Decimal(str(value))
    return sorted(tuple(x) for x in found if x[2] + GAP <= latest - LATENESS)


def test_visits_survive_restarts_late_and_resent_events(spark):
    """The events are made up: three days of five users, one of them very busy."""
    draw, start = random.Random(4), datetime(2024, 1, 1)
    events = [
        (k, start + timedelta(seconds=draw.randrange(3 * 86400)), draw.choice([1, 1, 1, 2, 3, 4, 5]), draw.choice(["view", "purchase"]), draw.randrange(9999) / 100, None)
        for k in range(900)
    ]
    events += [(900, None, 1, "view", 1.0, None), (901, start, None, "view", 1.0, None)]
    arrival = {x[0]: (x[1] or start) + timedelta(hours=draw.choice([0, 0, 0, 20])) for x in events}
    run = run_folder(spark, "test")
    for day in range(5):
        landed = [x for x in events if arrival[x[0]].day == day + 1]
        again = [x for x in landed if x[0] % 10 == 0]
        spark.createDataFrame(landed + again, EVENT_SCHEMA).write.mode("append").parquet(f"{run}/landing")
        await_all(start_visits(spark, f"{run}/landing", f"{run}/visits", f"{run}/checkpoint"))
    found = sorted(tuple(x) for x in read_visits(spark, f"{run}/visits").collect())
    assert found == plain_visits(events) and len(found) > 100
