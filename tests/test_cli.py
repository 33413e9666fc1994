"""The command-line runner lists reports and writes one."""

from __future__ import annotations

import os
import tempfile

from creasekit.__main__ import main, report_names


def test_lists_reports(capsys):
    main(["--list"])
    out = capsys.readouterr().out.split()
    assert "batting_summary" in out and out == report_names()


def test_writes_a_report(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    main(["top_wicket_takers", sf0001, "--out", target, "--format", "csv"])
    back = spark.read.option("header", True).csv(target)
    assert back.columns == ["bowler", "wickets"] and back.count() == 15
