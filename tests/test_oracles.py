"""Each job matches its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from wardlens.plans import analytics, audits, charts, dashboard, finance, inpatient, outpatient, pharmacy, procedures, quality
from wardlens.streaming import alerts, billing, totals

from tests.oracle import assert_same, duck

CASES = [
    (outpatient.opd_reg_job, outpatient.OPD_REG_SQL),
    (outpatient.opd_bill_job, outpatient.OPD_BILL_SQL),
    (outpatient.opd_monthly_volume_job, outpatient.OPD_MONTHLY_VOLUME_SQL),
    (outpatient.late_registration_audit_job, outpatient.LATE_REGISTRATION_AUDIT_SQL),
    (outpatient.payer_mix_monthly_job, outpatient.PAYER_MIX_MONTHLY_SQL),
    (outpatient.billing_refund_audit_job, outpatient.BILLING_REFUND_AUDIT_SQL),
    (inpatient.inp_admit_job, inpatient.INP_ADMIT_SQL),
    (inpatient.inp_discharge_job, inpatient.INP_DISCHARGE_SQL),
    (inpatient.inp_bill_job, inpatient.INP_BILL_SQL),
    (inpatient.kpi_inpatients_job, inpatient.KPI_INPATIENTS_SQL),
    (inpatient.readmission_30d_job, inpatient.READMISSION_30D_SQL),
    (inpatient.daily_inpatient_census_job, inpatient.DAILY_INPATIENT_CENSUS_SQL),
    (inpatient.inpatient_cost_reconciliation_job, inpatient.INPATIENT_COST_RECONCILIATION_SQL),
    (pharmacy.drug_rx_job, pharmacy.DRUG_RX_SQL),
    (pharmacy.kpi_medicines_job, pharmacy.KPI_MEDICINES_SQL),
    (pharmacy.top_drugs_per_department_job, pharmacy.TOP_DRUGS_PER_DEPARTMENT_SQL),
    (pharmacy.approx_top_medicines_job, pharmacy.APPROX_TOP_MEDICINES_SQL),
    (procedures.surg_record_job, procedures.SURG_RECORD_SQL),
    (procedures.exam_stat_job, procedures.EXAM_STAT_SQL),
    (procedures.surgery_success_rate_job, procedures.SURGERY_SUCCESS_RATE_SQL),
    (procedures.exam_abnormal_by_age_job, procedures.EXAM_ABNORMAL_BY_AGE_SQL),
    (procedures.exam_finding_frequency_job, procedures.EXAM_FINDING_FREQUENCY_SQL),
    (quality.qual_metric_job, quality.QUAL_METRIC_SQL),
    (quality.qual_sat_job, quality.QUAL_SAT_SQL),
    (quality.satisfaction_trend_job, quality.SATISFACTION_TREND_SQL),
    (finance.daily_operations_rollup_write_job, finance.DAILY_OPERATIONS_ROLLUP_SQL),
    (finance.department_revenue_monthly_job, finance.DEPARTMENT_REVENUE_MONTHLY_SQL),
    (finance.department_performance_rollup_job, finance.DEPARTMENT_PERFORMANCE_ROLLUP_SQL),
    (dashboard.kpi_active_staff_job, dashboard.KPI_ACTIVE_STAFF_SQL),
    (charts.line_registration_trend_job, charts.LINE_REGISTRATION_TREND_SQL),
    (charts.bar_top_drugs_job, pharmacy.BAR_TOP_DRUGS_SQL),
    (audits.unbalanced_bills_job, outpatient.UNBALANCED_BILLS_SQL),
    (audits.billing_current_job, outpatient.BILLING_CURRENT_SQL),
    (audits.registrations_clean_job, outpatient.REGISTRATIONS_CLEAN_SQL),
    (audits.orphan_reference_audit_job, audits.ORPHAN_REFERENCE_AUDIT_SQL),
    (audits.ingest_validate_job, audits.INGEST_VALIDATE_SQL),
    (analytics.patient_visit_summary_job, analytics.PATIENT_VISIT_SUMMARY_SQL),
    (analytics.doctor_monthly_workload_job, analytics.DOCTOR_MONTHLY_WORKLOAD_SQL),
    (analytics.registration_volume_anomalies_job, analytics.REGISTRATION_VOLUME_ANOMALIES_SQL),
    (billing.stream_billing_upsert_job, billing.CURRENT_BILLS_SQL),
    (totals.stream_registration_counts_job, totals.REGISTRATION_COUNTS_SQL),
    (totals.stream_inpatient_charges_job, totals.INPATIENT_CHARGES_SQL),
    (alerts.stream_quality_alerts_job, alerts.QUALITY_ALERTS_SQL),
    (inpatient.inpatient_payer_mix_job, inpatient.INPATIENT_PAYER_MIX_SQL),
    (procedures.surgery_monthly_volume_job, procedures.SURGERY_MONTHLY_VOLUME_SQL),
    (quality.quality_status_recheck_job, quality.QUALITY_STATUS_RECHECK_SQL),
    (inpatient.late_charge_audit_job, inpatient.LATE_CHARGE_AUDIT_SQL),
    (analytics.forecast_daily_registrations_job, analytics.FORECAST_DAILY_REGISTRATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, root), duck(root), sql)


def test_reports_keep_their_order(spark, sf001):
    bills = [r.total_amount for r in outpatient.opd_bill_job(spark, sf001).collect()]
    assert bills == sorted(bills, reverse=True)
    reg = [(r.reg_date, r.department) for r in outpatient.opd_reg_job(spark, sf001).collect()]
    assert [d for d, _ in reg] == sorted((d for d, _ in reg), reverse=True)
    qm = quality.qual_metric_job(spark, sf001).collect()
    assert [r.stat_date for r in qm] == sorted((r.stat_date for r in qm), reverse=True)
