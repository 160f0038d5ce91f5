"""Store days kept by signed changes, against adding up all standing lines."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.test_corrected_sales import FIRST, SECOND, line, night
from tillroll.plans import live_store_days as live
from tillroll.schemas import SALES_TEXT_SCHEMA


def test_any_order_repeats_and_stops(spark, scratch, monkeypatch):
    first, second = (spark.createDataFrame(x, SALES_TEXT_SCHEMA) for x in (FIRST, SECOND))
    want = [(1, 2451000, 2, 4, 7.5), (2, 2451000, 1, 2, 3.0)]
    for name, loads in {"forward": (first, second), "backward": (second, first)}.items():
        table = f"{scratch}/{name}"
        assert live.read_store_days(spark, table).count() == 0
        with monkeypatch.context() as stop:  # the run stops before the load is listed
            stop.setattr(live, "_figures", None)
            with pytest.raises(TypeError):
                live.apply_lines(spark, loads[0], table, "0")
        assert live.read_store_days(spark, table).count() == 0
        assert [live.apply_lines(spark, x, table, str(k)) for k, x in enumerate(loads)] == [True, True]
        assert not live.apply_lines(spark, second, table, "1")
        assert live.apply_lines(spark, first, table, "the same lines again")
        assert_same(sorted(map(tuple, live.read_store_days(spark, table).collect())), want, True)


def test_reads_touched_blocks_only(spark, scratch):
    """With the other blocks' files spoilt on purpose, a load still works."""
    rows = night(2451001, line(2451000, 1, 10, "5.00"), line(2451000, 1, 9_000_010, "3.00"))
    live.apply_lines(spark, spark.createDataFrame(rows, SALES_TEXT_SCHEMA), scratch, "a")
    spoilt = list(Path(scratch).glob("lines/run_id=*/block=9/*.parquet"))
    assert spoilt
    for path in spoilt:
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
        path.write_bytes(b"not a table")
    again = night(2451002, line(2451000, 1, 10, "6.00"))
    live.apply_lines(spark, spark.createDataFrame(again, SALES_TEXT_SCHEMA), scratch, "b")
    assert live.read_store_days(spark, scratch).select(F.col("net_paid").cast("double")).first()[0] == 9.0
