"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from reelstar.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "monthly_country_category" in names and "fact_revenue_stream" in names
    assert set(names) == set(available_jobs())


def test_writes_result(spark, sf_small):
    out = tempfile.mkdtemp(prefix="reelstar-test-cli-") + "/top5"
    assert main(["top_five_countries", sf_small, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 5
