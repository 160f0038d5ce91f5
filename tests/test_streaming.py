"""Streaming jobs over landing folders: restarts, late lines and exactly-once output."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tillroll.schemas import SALES_TEXT_SCHEMA
from tillroll.streaming import jobs as sj
from tillroll.streaming import sinks


def sale(day, store, paid, item=1, ticket=1):
    fields = [str(day), "", str(item), "", "", "", "", str(store), "", str(ticket), "1"] + [""] * 9 + [paid, paid, "1.00"]
    return "|".join(fields) + "|"


# Extract files made up for these tests: (file, loaded_at, lines). Julian day
# 2451000 is 1998-07-05.
FILES = [
    ("f1.dat", datetime(1998, 7, 6, 3), [sale(2451000, 1, "10.00"), sale(2451000, 2, "5.00"), "", "junk line"]),
    ("f2.dat", datetime(1998, 7, 7, 3), [sale(2451001, 1, "1.25"), sale(2451000, 1, "10.00") + "\r"]),
    ("f3.dat", datetime(1998, 8, 20, 3), [sale(2451000, 2, "7.00"), sale(2451046, 1, "2.00")]),
    ("f4.dat", datetime(1998, 9, 30, 3), [sale(2451000, 1, "100.00"), sale(2451086, 3, "3.00"), sale(2451000, 2, "5.00")]),
]


def land(spark, landing, files):
    for name, loaded, lines in files:
        rows = [(name, i + 1, loaded, v) for i, v in enumerate(lines)]
        spark.createDataFrame(rows, SALES_TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def run_in_two_phases(spark, tmp_path, start):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, FILES[:2])
    sj.await_all(start(landing, out, ckpt))
    land(spark, landing, FILES[2:])
    sj.await_all(start(landing, out, ckpt))
    return out


def test_ingest_is_exactly_once_across_restart(spark, tmp_path):
    out = run_in_two_phases(spark, tmp_path, lambda l, o, c: sj.start_sales_ingest(spark, l, o, c))
    rows = sj.read_ingested_sales(spark, out)
    keys = [(r.file_name, r.line_number) for r in rows.collect()]
    assert len(keys) == len(set(keys)) == 9


def test_store_totals_and_ranking(spark, tmp_path):
    out = run_in_two_phases(spark, tmp_path, lambda l, o, c: sj.start_top_stores(spark, l, o, c, k=2))
    top = [tuple(r) for r in sj.read_top_stores(spark, out).orderBy("store_rank").collect()]
    assert top == [(1, 1, Decimal("123.25")), (2, 2, Decimal("17.00"))]


def test_cutoff_drops_lines_more_than_max_lag_days_late(spark, tmp_path):
    out = run_in_two_phases(
        spark, tmp_path, lambda l, o, c: sj.start_store_day_totals_with_cutoff(spark, l, o, c, max_lag=30))
    got = {(r.ss_store_sk, r.ss_sold_date_sk): (r.net_paid, r.line_count)
           for r in sj.read_store_day_totals(spark, out).collect()}
    # f3 and f4 arrive 46 and 87 days after day 2451000: their lines for it are dropped.
    assert got == {
        (1, 2451000): (Decimal("20.00"), 2), (2, 2451000): (Decimal("5.00"), 1),
        (1, 2451001): (Decimal("1.25"), 1), (1, 2451046): (Decimal("2.00"), 1),
        (3, 2451086): (Decimal("3.00"), 1),
    }
    assert sj.read_dropped_lines(spark, out) == 3


def test_resent_lines_keep_their_first_copy(spark, tmp_path):
    out = run_in_two_phases(spark, tmp_path, lambda l, o, c: sj.start_drop_resent_lines(spark, l, o, c))
    rows = {r.record: r for r in sj.read_distinct_records(spark, out).collect()}
    first = rows[sale(2451000, 1, "10.00")]
    assert (first.file_name, first.line_number, first.copies) == ("f1.dat", 1, 2)
    assert rows[sale(2451000, 2, "5.00")].copies == 2
    assert "" not in rows and "junk line" in rows


def test_daily_counts_and_arrival_volume(spark, tmp_path):
    out = run_in_two_phases(spark, tmp_path / "c", lambda l, o, c: sj.start_daily_sales_counts(spark, l, o, c))
    counts = {r.ss_sold_date_sk: r.sales_count for r in sj.read_daily_sales_counts(spark, out).collect()}
    assert counts == {2451000: 6, 2451001: 1, 2451046: 1, 2451086: 1}
    out = run_in_two_phases(spark, tmp_path / "v", lambda l, o, c: sj.start_arrival_volume(spark, l, o, c))
    vol = {r.window_start: (r.files, r.lines, r.blank_lines) for r in sj.read_arrival_volume(spark, out).collect()}
    assert vol[datetime(1998, 7, 6)] == (1, 4, 1)
    assert sum(v[1] for v in vol.values()) == 11


def run_file_by_file(spark, tmp_path, files, start):
    """Every file is landed and read before the next one."""
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for file in files:
        land(spark, landing, [file])
        sj.await_all(start(landing, out, ckpt))
    return out


def test_a_future_sale_day_loses_no_later_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    files = [
        ("f1.dat", datetime(1998, 7, 6, 3), [sale(2451000, 1, "10.00"), sale(2461000, 1, "1.00")]),
        ("f2.dat", datetime(1998, 7, 7, 3), [sale(2451001, 1, "2.00")]),
        ("f3.dat", datetime(1998, 7, 8, 3), [sale(2451000, 1, "3.00"), sale(-2147483648, 1, "9.00")]),
        ("f4.dat", datetime(1998, 8, 5, 3), [sale(2451001, 1, "4.00"), sale(2451000, 1, "5.00")]),
    ]
    out = run_file_by_file(spark, tmp_path, files, lambda l, o, c: sj.start_store_day_totals_with_cutoff(spark, l, o, c))
    got = {r.ss_sold_date_sk: (r.net_paid, r.line_count) for r in sj.read_store_day_totals(spark, out).collect()}
    assert got == {2451000: (Decimal("13.00"), 2), 2451001: (Decimal("6.00"), 2), 2461000: (Decimal("1.00"), 1)}
    assert sj.read_dropped_lines(spark, out) == 2
    assert [r.ss_sold_date_sk for r in sj.read_finished_store_days(spark, out).collect()] == [2451000]


def test_files_that_land_out_of_order_all_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    out = run_file_by_file(spark, tmp_path, FILES[::-1], lambda l, o, c: sj.start_arrival_volume(spark, l, o, c))
    volume = {r.window_start: (r.files, r.lines, r.blank_lines) for r in sj.read_arrival_volume(spark, out).collect()}
    assert volume == {datetime(1998, 7, 6): (1, 4, 1), datetime(1998, 7, 7): (1, 2, 0),
                      datetime(1998, 8, 20): (1, 2, 0), datetime(1998, 9, 30): (1, 3, 0)}


def test_merged_totals_keep_the_latest_value(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    out = run_file_by_file(spark, tmp_path, FILES, lambda l, o, c: sj.start_store_net_paid(spark, l, o, c))
    got = {r.ss_store_sk: (r.net_paid, r.line_count) for r in sj.read_store_net_paid(spark, out).collect()}
    assert got == {1: (Decimal("123.25"), 5), 2: (Decimal("17.00"), 3), 3: (Decimal("3.00"), 1)}
