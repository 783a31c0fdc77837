"""The command-line runner lists every report and writes one."""

from __future__ import annotations

import os

from postscope.__main__ import main, reports


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"busiest_days_top_author", "top_emojis", "top_mentions", "ingest_post_lines"} <= set(listed)
    assert set(listed) == set(reports())


def test_writes_a_report(spark, tmp_path):
    from table_folders import data_root

    out = str(tmp_path / "top")
    assert main(["top_mentions", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
