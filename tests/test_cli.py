"""The command-line runner."""

import tempfile

import pytest
from pyspark.errors import AnalysisException

from clickpulse.__main__ import jobs, main


def test_jobs_are_batch_plans():
    found = jobs()
    assert {"item_window_counts", "late_message_report", "purchase_paths"} <= set(found)
    assert "_topic_replay" not in found


def test_run_writes_the_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-") + "/totals"
    main(["run", "window_totals", "--tables", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(AnalysisException):  # what is there stays
        main(["run", "behavior_value_profile", "--tables", sf0001, "--out", out])
    assert "items" in spark.read.parquet(out).columns
