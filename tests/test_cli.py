"""The command-line runner."""

from __future__ import annotations

from custscope.__main__ import available_jobs, main


def test_unknown_job_prints_usage(capsys):
    assert main(["no_such_job", "in", "out"]) == 2
    assert "jobs:" in capsys.readouterr().out


def test_lists_every_job():
    names = available_jobs()
    assert {"cohort_retention", "ltv_scores", "churn_risk_scores", "incremental_refresh"} <= set(names)


def test_runs_a_job_to_parquet(spark, data_root, scratch):
    out = str(scratch / "cli-out")
    assert main(["cohort_sizes", str(data_root / "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["cohort_month", "cohort_size"]
    assert written.count() > 0
