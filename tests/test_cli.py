"""The job registry and the command line."""

import os
import tempfile

from wardlens.__main__ import main
from wardlens.jobs import JOBS
from wardlens.plans.reports import REPORT_JOBS


def test_every_job_builds(spark, sf001):
    elsewhere = {*REPORT_JOBS, "kpi_board", "chart_series_all", "report_json_export"}  # in test_reports, with their tables
    for name, job in JOBS.items():
        if name in elsewhere:
            continue
        if name.startswith("stream_") or name in ("ingest_validate", "orphan_reference_audit", "predict_exam_abnormal"):
            continue
        assert job(spark, sf001).columns, name


def test_run_writes_the_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="wardlens-cli-"), "opd_bill")
    assert main(["run", "opd_bill", "--root", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["opd_bill"](spark, sf001).count()
