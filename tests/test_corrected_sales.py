"""Corrected sales lines: hand-worked days, and a brute-force replay of the raw lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.functions.calendar import UNIX_EPOCH_JULIAN_DAY
from tillroll.plans import corrected_sales
from tillroll.schemas import SALES_COLUMNS, SALES_TEXT_SCHEMA, STORE_COLUMNS, STORE_TEXT_SCHEMA


def line(day: int, store: int, ticket: int, paid: str) -> str:
    """A made-up extract line of item 5."""
    values = dict(ss_sold_date_sk=day, ss_item_sk=5, ss_store_sk=store, ss_ticket_number=ticket, ss_quantity=2, ss_net_paid=paid)
    return "|".join(str(values.get(c, "")) for c in SALES_COLUMNS)


def night(day: int, *values: str) -> list[tuple]:
    loaded = dt.datetime(1970, 1, 1) + dt.timedelta(days=day - UNIX_EPOCH_JULIAN_DAY)
    return [(f"night{day}", k + 1, loaded, x) for k, x in enumerate(values)]


FIRST = night(2451001, line(2451000, 1, 10, "5.00"), line(2451000, 1, 11, "3.00"), line(2451000, 1, 12, "1.00"), "x|y")
#: Ticket 10 gets another amount, ticket 11 moves to store 2, ticket 12 comes again unchanged.
SECOND = night(2451004, line(2451000, 1, 10, "6.50"), line(2451000, 2, 11, "3.00"), line(2451000, 1, 12, "1.00"))


def test_restated_days(spark):
    lines = spark.createDataFrame(FIRST + SECOND, SALES_TEXT_SCHEMA)
    got = {tuple(r) for r in corrected_sales.restated_store_days(lines).collect()}
    assert got == {
        (1, 2451000, Decimal("9.00"), Decimal("7.50"), Decimal("-1.50")),
        (2, 2451000, Decimal("0.00"), Decimal("3.00"), Decimal("3.00")),
    }
    assert corrected_sales.restated_store_days(lines.limit(0)).count() == 0


def test_nights_in_any_split(spark, scratch):
    store = {"s_store_sk": 1, "s_store_id": "A", "s_floor_space": 90}
    stores = spark.createDataFrame(
        [("stores", 1, "|".join(str(store.get(c, "")) for c in STORE_COLUMNS)), ("stores", 2, "")], STORE_TEXT_SCHEMA)

    def run(name: str, *nights: list[tuple]):
        for k, rows in enumerate(nights):
            found = corrected_sales.nightly_store_day_totals(
                spark, spark.createDataFrame(rows, SALES_TEXT_SCHEMA), stores, f"{scratch}/{name}", f"{scratch}/{name}{k}")
        return found

    want = [(1, 2451000, "A", 90, 2, 4, Decimal("7.50")), (2, 2451000, None, 0, 1, 2, Decimal("3.00"))]
    for name, nights in {"one": [FIRST + SECOND], "two": [FIRST, SECOND], "again": [FIRST, SECOND, FIRST]}.items():
        found = run(name, *nights)
        assert sorted(map(tuple, found.store_days.collect())) == want
        assert found.sales.count() == 3
        assert {(r.file_name, r.line_number) for r in found.rejected_sales.collect()} == {("night2451001", 4)}
        assert [r.line_number for r in found.rejected_stores.collect()] == [2]
