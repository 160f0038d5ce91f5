"""Single odd rows neither fail a job nor change what the others give."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.plans import sketches, store_analytics, text_reports
from tillroll.session import run_folder

DAY = datetime.date(2001, 1, 1)


def test_state_is_that_of_the_stores_current_version(spark):
    stores = spark.createDataFrame(
        [(1, "A", DAY, "tn"), (2, "A", None, " ga "), (3, "B", DAY, "CA"), (None, "B", None, "NY")],
        "s_store_sk int, s_store_id string, s_rec_end_date date, s_state string",
    )
    sales = spark.createDataFrame(
        [(2450815, k, Decimal(10 * k)) for k in (1, 2, 3, 4)], "ss_sold_date_sk int, ss_store_sk int, ss_net_paid decimal(12,2)"
    )
    rows = store_analytics.net_paid_rollup_by_state_store_year(sales, stores).collect()
    assert {x["s_state"]: int(x["net_paid"]) for x in rows if x["level"] == "state"} == {"GA": 30, "NY": 30, None: 40}


def test_floor_space_of_zero(spark):
    stores = spark.createDataFrame([(1, 0), (2, 10)], "s_store_sk int, s_floor_space int")
    sales = spark.createDataFrame([(2450815, k, Decimal(50)) for k in (1, 2)], "ss_sold_date_sk int, ss_store_sk int, ss_net_paid decimal(12,2)")
    rows = store_analytics.net_paid_per_floor_space(sales, stores).collect()
    assert {x["ss_store_sk"]: x["net_paid_per_unit"] for x in rows} == {1: None, 2: 5.0}


def test_amounts_with_many_decimals_count_in_reports(spark):
    line = "2450815|||||||7|" + "|" * 12 + "{}|"
    lines = spark.createDataFrame([(line.format(x),) for x in ("1.004", "1.004", "1.004", "20000000000.5")], "value string")
    folder = run_folder(spark, "test")
    run = text_reports.store_net_paid_report(spark, lines, f"{folder}/report", f"{folder}/work")
    assert run.rejected == 0 and run.result.first()["net_paid"] == Decimal("20000000003.51")


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(20_000).select((F.col("id") % 7).alias("store"), (F.col("id") % 9000).alias("item"))
    samples = [sorted(sketches.sample_sales_by_store(rows.repartition(n), 0.1).collect()) for n in (1, 7)]
    assert samples[0] == samples[1] and 1700 < len(samples[0]) < 2300
