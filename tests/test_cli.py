"""The command line lists every job and runs one."""

from __future__ import annotations

from churnlens.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"churn_base_table", "renewal_chains", "nightly_churn_refresh"} <= set(listed)
    assert not any(name.startswith(("build_", "_")) for name in listed)


def test_runs_one_job(spark, sf_small, capsys):
    assert main(["churn_rate_by_plan_type", sf_small, "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "plan_mix" in out and "churn_rate" in out
