"""Reports over pipe-delimited files, compared line for line with hand-checked output."""

from __future__ import annotations

import pytest

from tillroll.plans import reports, text_reports
from tillroll.sources.text_files import read_lines, read_sales_text, read_store_text

# Sales and store extract lines made up for these tests. Amounts are multiples
# of 0.25; odd lines carry empty fields where a report must skip them.
SALES = """\
2451000||1|||||1|||5||||||||||100.00|108.00|10.00|
2451000||2|||||2|||7||||||||||200.50|216.50|20.00|
2451001||1|||||1|||5||||||||||50.25|54.25|5.00|
2451001||3|||||3|||10||||||||||300.00|324.00|30.00|
2451002||4|||||4|||1||||||||||25.00|27.00|2.00|
2451003||2|||||5|||2||||||||||400.00|432.00|40.00|
2450999||9|||||1|||99||||||||||999.00|999.00|9.00|
2451004||9|||||1|||99||||||||||999.00|999.00|9.00|
||9|||||1|||99||||||||||999.00|999.00|9.00|
2451002||5||||||||12||||||||||60.00|64.75|6.00|
2451002||4|||||2|||||||||||||10.00|10.75||
2451003||4|||||3|||3|||||||||||||
2451003||6|||||6|||1||||||||||0.00|0.00|-1.00|
2451001|||||||7|||4||||||||||75.00|81.00|7.00|
2451000||6|||||3|||1||||||||||||-2.00|
"""
STORES = """\
1|S1||||Store 1|20|5000|8AM-4PM|
2|S2||||Store 2|20|7000|8AM-4PM|
3|S3||||Store 3|20|7000|8AM-4PM|
4|S4||||Store 4|20|9000|8AM-4PM|
6|S6||||Store 6|20|9500|8AM-4PM|
7|S7||||Store 7|20||8AM-4PM|
8|S8||||Store 8|20|9900|8AM-4PM|
"""
START, END = 2451000, 2451003


@pytest.fixture()
def files(tmp_path):
    (tmp_path / "sales.dat").write_text(SALES)
    (tmp_path / "store.dat").write_text(STORES)
    return tmp_path


def _report(spark, path):
    return [r.value for r in spark.read.text(str(path)).collect()]


def test_store_report_file(spark, files):
    run = text_reports.store_net_paid_report(spark, read_lines(spark, str(files / "sales.dat")),
                                             str(files / "r1"), str(files / "w1"), 3, START, END)
    assert _report(spark, run.output) == ["2\t210.5", "3\t300.0", "5\t400.0"]
    run = text_reports.store_net_paid_report(spark, read_lines(spark, str(files / "sales.dat")),
                                             str(files / "r1b"), str(files / "w1b"), 10, START, END)
    assert _report(spark, run.output) == ["6\t0.0", "4\t25.0", "7\t75.0", "1\t150.25", "2\t210.5",
                                          "3\t300.0", "5\t400.0"]


def test_item_report_file(spark, files):
    run = text_reports.item_quantity_report(spark, read_lines(spark, str(files / "sales.dat")),
                                            str(files / "r2"), str(files / "w2"), 3, START, END)
    assert _report(spark, run.output) == ["ss_item_sk:5\t12", "ss_item_sk:3\t10", "ss_item_sk:1\t10"]


def test_day_report_file(spark, files):
    run = text_reports.day_net_paid_inc_tax_report(spark, read_lines(spark, str(files / "sales.dat")),
                                                   str(files / "r3"), str(files / "w3"), 4, START, END)
    assert _report(spark, run.output) == ["2451001\t459.25", "2451003\t432.0", "2451000\t324.5", "2451002\t91.75"]


def test_floor_space_report_file(spark, files):
    run = text_reports.floor_space_report(
        spark, read_lines(spark, str(files / "sales.dat")), read_lines(spark, str(files / "store.dat")),
        str(files / "r4"), str(files / "w4"), 10, START, END)
    assert _report(spark, run.output) == ["4\t9000\t25.0", "3\t7000\t300.0", "2\t7000\t210.5",
                                          "1\t5000\t150.25", "5\t0\t400.0", "7\t0\t75.0"]
    assert run.skipped_store_lines == 1


def test_daily_counts_report_file(spark, files):
    run = text_reports.daily_counts_report(spark, read_lines(spark, str(files / "sales.dat")),
                                           str(files / "r5"), str(files / "w5"), START, END)
    assert _report(spark, run.output) == ["2451000\t3", "2451001\t3", "2451002\t3", "2451003\t2"]


def test_typed_text_readers_feed_the_table_reports(spark, files):
    sales = read_sales_text(spark, str(files / "sales.dat"))
    stores = read_store_text(spark, str(files / "store.dat"))
    # The line without a day is rejected, and so is store 7 without floor space.
    assert sales.count() == 14 and stores.count() == 6
    got = [tuple(r) for r in reports.top_stores_by_floor_space(sales, stores, 3, START, END).collect()]
    assert [r[0] for r in got] == [4, 3, 2]


def test_floor_space_report_reads_only_key_and_floor(spark, files):
    # Store 5's line has a malformed date, which this report does not read.
    (files / "store.dat").write_text(STORES + "5|S5|1997-13-45|||Store 5|20|100|\n")
    run = text_reports.floor_space_report(
        spark, read_lines(spark, str(files / "sales.dat")), read_lines(spark, str(files / "store.dat")),
        str(files / "r6"), str(files / "w6"), 10, START, END)
    assert _report(spark, run.output)[4] == "5\t100\t400.0"


def test_narrow_records_count_on_request(spark, files):
    lines = read_lines(spark, str(files / "sales.dat"))
    typed = read_sales_text(spark, str(files / "sales.dat"))
    narrow, wide = (
        (
            text_reports.daily_counts_report(spark, lines, str(files / f"c{x}"), str(files / f"cw{x}"), START, END, full_width=x).result.collect(),
            text_reports.day_net_paid_inc_tax_report(spark, lines, str(files / f"d{x}"), str(files / f"dw{x}"), 9, START, END, full_width=x).result.collect(),
        )
        for x in (False, True)
    )
    counts, days = ({tuple(x)[0]: tuple(x)[1] for x in rows} for rows in narrow)
    assert counts == {x[0]: x[1] + (x[0] == 2451003) for x in wide[0]}  # one line has no amounts
    assert days == {x[0]: float(x[1]) + 10.75 * (x[0] == 2451002) for x in wide[1]}  # one has no profit
    assert reports.daily_sales_counts(typed, START, END, full_width=False).collect() == narrow[0]
    assert reports.top_days_by_net_paid_inc_tax(typed, 9, START, END, full_width=False).collect() == narrow[1]
