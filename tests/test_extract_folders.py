"""Plain-text extract folders: true line numbers however files are cut, and streams that restart."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.test_corrected_sales import line
from tillroll.sources.text_files import read_numbered_lines
from tillroll.streaming import jobs as sj


@pytest.fixture()
def small_blocks(spark):
    """Files are read in blocks of 64 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {x: spark.conf.get(x) for x in names}
    for x in names:
        spark.conf.set(x, "64")
    yield
    for x, value in before.items():
        spark.conf.set(x, value)


def test_line_numbers(spark, tmp_path, small_blocks):
    texts = {"a.dat": [f"line {k}" + " long" * (k % 40) for k in range(300)], "b +b.dat": ["", "x\ry", "", "é", ""]}
    (tmp_path / "in").mkdir()
    for name, lines in texts.items():
        end = "\r\n" if name == "a.dat" else "\n"
        (tmp_path / "in" / name).write_bytes("".join(x + end for x in lines).encode())
    raw = read_numbered_lines(spark, str(tmp_path / "in"), str(tmp_path / "lines"))
    got = {(r.file_name, r.line_number): r.value for r in raw.collect()}
    assert got == {(name, k + 1): x for name, lines in texts.items() for k, x in enumerate(lines)}


def test_stream_counts_each_file_once(spark, tmp_path):
    landing, out, progress = (str(tmp_path / x) for x in ("in", "out", "progress"))
    (tmp_path / "in").mkdir()
    for name, text in (("b", line(2451005, 1, 1, "2.00") + "\n\n"), ("a", line(2451001, 1, 1, "2.00") + "\nbad\n"), ("c", "\n")):
        (tmp_path / "in" / name).write_text(text)
        sj.await_all(sj.start_extract_folder_load(spark, landing, out, progress))
    sj.await_all(sj.start_extract_folder_load(spark, landing, out, progress))
    got = sorted(map(tuple, sj.read_extract_file_totals(spark, out).collect()))
    assert got == [
        ("a", 2, 1, Decimal("2.00"), 2451001, 2451001),
        ("b", 2, 1, Decimal("2.00"), 2451005, 2451005),
        ("c", 1, 0, Decimal("0.00"), None, None),
    ]
    assert spark.read.parquet(f"{out}/rows").where("outcome = 'rejected'").count() == 3
