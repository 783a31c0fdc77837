"""The shared working folder comes from the session's checkpoint setting."""

from __future__ import annotations

from postscope.session import checkpoint_root, work_dir


def test_checkpoint_root_is_the_configured_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    assert configured and configured.rstrip("/").split("/")[-1] in root


def test_work_dirs_are_new_each_time(spark):
    a, b = work_dir(spark, "report"), work_dir(spark, "report")
    assert a != b
    assert a.startswith(checkpoint_root(spark).rstrip("/") + "/report-")
