"""Physical plans: filters reach the scan, scans read only needed columns, no pair explosions."""

import pytest

from wardlens.plans import analytics, finance, inpatient, outpatient, pharmacy, procedures, quality


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> list[str]:
    return [line for line in plan_of(df).splitlines() if "FileScan parquet" in line]


JOBS = [
    outpatient.opd_reg_job, outpatient.opd_bill_job, outpatient.payer_mix_monthly_job,
    inpatient.inp_discharge_job, inpatient.readmission_30d_job, inpatient.daily_inpatient_census_job,
    pharmacy.drug_rx_job, pharmacy.top_drugs_per_department_job, pharmacy.co_prescribed_pairs_job,
    procedures.exam_stat_job, procedures.exam_finding_frequency_job, quality.qual_sat_job,
    finance.department_revenue_monthly_job, analytics.patient_visit_summary_job,
    analytics.registration_volume_anomalies_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_products_or_row_udfs(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_status_filter_reaches_the_scan(spark, sf001):
    (scan,) = scans(inpatient.kpi_inpatients_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,在院)]" in scan


def test_keyword_filter_reaches_the_scan(spark, sf001):
    scan = [s for s in scans(quality.qual_sat_job(spark, sf001)) if "quality_metrics" in s][0]
    assert "StringContains(metric_name,满意度)" in scan


def test_scans_read_only_needed_columns(spark, sf001):
    scan = [s for s in scans(outpatient.opd_reg_job(spark, sf001)) if "outpatient_registrations" in s][0]
    schema = scan[scan.index("ReadSchema"):]
    assert "created_at" not in schema and "patient_id" not in schema
    bill = scans(outpatient.opd_bill_job(spark, sf001))[0]
    assert "registration_id" not in bill[bill.index("ReadSchema"):]


def test_aggregations_combine_map_side(spark, sf001):
    plan = plan_of(outpatient.opd_reg_job(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_windows_are_partitioned(spark, sf001):
    for job in (pharmacy.top_drugs_per_department_job, inpatient.daily_inpatient_census_job,
                analytics.registration_volume_anomalies_job):
        plan = plan_of(job(spark, sf001))
        window_lines = [line for line in plan.splitlines() if "Window [" in line]
        assert window_lines and all("department_id" in line for line in window_lines)
