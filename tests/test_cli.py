"""The command-line runner."""

import pytest

from ratewise.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_runs_a_job_with_a_parameter_and_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "sheet")
    main(["rates_on_day", data_dir("sf0.01"), "--param", "day=2026-12-21", "--out", out])
    written = spark.read.parquet(out)
    assert written.count() > 0
    assert {r["full_date"].isoformat() for r in written.select("full_date").collect()} == {"2026-12-21"}


def test_unknown_parameter_is_refused(spark):
    with pytest.raises(SystemExit):
        main(["rates_on_day", data_dir("sf0.01"), "--param", "month=1"])


def test_every_job_is_offered():
    jobs = available_jobs()
    assert "build_fx_mart" in jobs and "rate_feed" not in jobs and len(jobs) == 59
