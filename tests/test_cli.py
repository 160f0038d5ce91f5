"""The command line runs a report over text files and refuses an existing output."""

from __future__ import annotations

import pytest

from tillroll.__main__ import main

# Sales lines made up for this test.
SALES = """\
2451000||1|||||1|||5||||||||||100.00|108.00|10.00|
2451000||2|||||2|||7||||||||||200.50|216.50|20.00|
2451001||1|||||1|||5||||||||||50.25|54.25|5.00|
abc|||||||1|||||||||||||1.00|1.00|1.00|
"""


def test_store_report_from_the_command_line(spark, tmp_path, capsys):
    (tmp_path / "sales.dat").write_text(SALES)
    out = tmp_path / "out"
    assert main(["stores", "2", "2451000", "2451003", str(tmp_path / "sales.dat"), str(out)]) == 0
    lines = [r.value for r in spark.read.text(str(out)).collect()]
    assert lines == ["1\t150.25", "2\t200.5"]
    assert "rejected lines 1" in capsys.readouterr().out
    with pytest.raises(Exception):
        main(["stores", "2", "2451000", "2451003", str(tmp_path / "sales.dat"), str(out)])
