"""Parsing of raw extract lines and the reports that run from them."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.oracle import assert_same, duck
from tillroll import jobs
from tillroll.plans import text_reports
from tillroll.schemas import SALES_TEXT_SCHEMA


def sale_line(day="2451000", item="1", store="1", qty="5", paid="100.00", inc="108.00", profit="10.00",
              ticket="7", trailing="|"):
    fields = [day, "", item, "", "", "", "", store, "", ticket, qty] + [""] * 9 + [paid, inc, profit]
    return "|".join(fields) + trailing


# Raw lines made up for these tests, including the kinds of damage the
# extracts carry: blanks, headers, bad numbers, carriage returns, two records
# on one line and lines that are too long.
LINES = [
    ("a.dat", 1, sale_line()),
    ("a.dat", 2, sale_line(store="2", paid="200.50") + "\r"),
    ("a.dat", 3, "   "),
    ("a.dat", 4, ""),
    ("a.dat", 5, "ss_sold_date_sk|ss_sold_time_sk|ss_item_sk"),
    ("a.dat", 6, sale_line(qty=" 5")),
    ("a.dat", 7, sale_line(paid="1,234.50")),
    ("a.dat", 8, sale_line(day="")),
    ("a.dat", 9, sale_line() + "extra|"),
    ("a.dat", 10, sale_line(day="02451001", store="3", paid="-5.25")),
    ("a.dat", 11, sale_line(day="2451002", store="3", paid="5.0", trailing="")),
    ("b.dat", 1, sale_line(day="2451003", store="4", paid="1.5") + " " + sale_line(day="2451003", store="4")),
    ("b.dat", 2, sale_line(qty="5.0")),
    ("b.dat", 3, sale_line(item="١٢")),
    ("b.dat", 4, sale_line(ticket="99999999999")),
    ("b.dat", 5, sale_line(qty="99999999999")),
    ("b.dat", 6, sale_line(qty="5\r")),
]


@pytest.fixture(scope="module")
def lines(spark):
    t = datetime(1998, 1, 4, 3, 0)
    return spark.createDataFrame([(f, n, t, v) for f, n, v in LINES], SALES_TEXT_SCHEMA)


def test_store_net_paid_report_counts_rejects(spark, scratch, lines):
    run = text_reports.store_net_paid_report(spark, lines, f"{scratch}/out", f"{scratch}/work",
                                             k=10, start=2451000, end=2451003)
    assert [tuple(r) for r in run.result.collect()] == [
        (3, Decimal("-0.25")), (4, Decimal("1.50")), (2, Decimal("200.50")), (1, Decimal("800.00"))]
    # The report reads only day, store and net paid, so store 1 collects eight
    # lines whose other fields are damaged; a.dat:7 (net paid 1,234.50) is the
    # only qualifying line that fails to parse.
    assert run.rejected == 1
    text = spark.read.text(run.output).collect()
    assert [r.value for r in text] == ["3\t-0.25", "4\t1.5", "2\t200.5", "1\t800.0"]
    with pytest.raises(Exception):
        text_reports.store_net_paid_report(spark, lines, run.output, f"{scratch}/work2")


def test_strict_reports_fail_on_a_bad_number(spark, scratch, lines):
    with pytest.raises(ValueError, match="1 lines"):
        text_reports.store_net_paid_report(spark, lines, f"{scratch}/out", f"{scratch}/work", 10, 2451000, 2451003, strict=True)
    clean = lines.where("not (file_name = 'a.dat' and line_number = 7)")
    run = text_reports.store_net_paid_report(spark, clean, f"{scratch}/out", f"{scratch}/work2", 10, 2451000, 2451003, strict=True)
    assert run.rejected == 0 and run.result.count() == 4


def test_day_report_reads_every_record_on_a_line(spark, scratch, lines):
    run = text_reports.day_net_paid_inc_tax_report(spark, lines, f"{scratch}/out", f"{scratch}/work",
                                                   k=10, start=2451000, end=2451003)
    got = dict((r.ss_sold_date_sk, r.net_paid_inc_tax) for r in run.result.collect())
    # b.dat:1 holds two records for day 2451003.
    assert got[2451003] == Decimal("216.00")
    side = spark.read.option("sep", "\t").csv(f"{scratch}/work/day_totals").count()
    assert side == len(got)


TEXT_ORACLE = [
    ("top_stores_by_net_paid_report", text_reports.STORE_NET_PAID_REPORT_SQL),
    ("top_items_by_quantity_report", text_reports.ITEM_QUANTITY_REPORT_SQL),
    ("daily_sales_counts_report", text_reports.DAILY_COUNTS_REPORT_SQL),
    ("top_days_by_net_paid_inc_tax_report", text_reports.DAY_NET_PAID_INC_TAX_REPORT_SQL),
    ("top_stores_by_floor_space_report", text_reports.FLOOR_SPACE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", TEXT_ORACLE, ids=[c[0] for c in TEXT_ORACLE])
def test_text_reports_match_sql(spark, tables_root, folder, name, sql):
    tables_dir = f"{tables_root}/{folder}"
    got = getattr(jobs, name)(spark, tables_dir).collect()
    want = duck(tables_dir).execute(sql).fetchall()
    assert_same(got, want, ordered=True)


def test_ingest_keeps_every_line(spark, tables_root):
    tables_dir = f"{tables_root}/odd"
    accepted = jobs.ingest_store_sales_text(spark, tables_dir).count()
    rejected = jobs.sales_line_rejects(spark, tables_dir).count()
    total = spark.read.parquet(f"{tables_dir}/store_sales_text.parquet").count()
    assert accepted + rejected == total
