"""Registry of the jobs that run over the hospital tables under one root folder.

Each entry maps a job name to a function ``(spark, root) -> DataFrame``.
A job needs the tables that it reads under that root, under the names and
columns of ``wardlens.schemas``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import (
    analytics,
    audits,
    charts,
    courses,
    dashboard,
    finance,
    inpatient,
    outpatient,
    patients,
    periods,
    pharmacy,
    procedures,
    quality,
    release,
    reports,
    stays,
    supply,
)
from wardlens.streaming import alerts, billing, silent, totals, unbilled

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = reports.REPORT_JOBS | {
    "kpi_board": reports.kpi_board_job,
    "chart_series_all": reports.chart_series_all_job,
    "report_json_export": reports.report_json_export_job,
    "dashboard_publish": reports.dashboard_publish_job,
    "drug_stock_cover": supply.drug_stock_cover_job,
    "prescription_cost_asof": supply.prescription_cost_asof_job,
    "purchase_lot_usage": supply.purchase_lot_usage_job,
    "bed_double_bookings": stays.bed_double_bookings_job,
    "length_of_stay_survival": stays.length_of_stay_survival_job,
    "distinct_patients_any_period": periods.distinct_patients_any_period_job,
    "department_performance_rollup": finance.department_performance_rollup_job,
    "care_episodes": courses.care_episodes_job,
    "repeat_examinations": courses.repeat_examinations_job,
    "department_pathways": courses.department_pathways_job,
    "research_release": release.research_release_job,
    "patient_master_index": patients.patient_master_index_job,
    "opd_reg": outpatient.opd_reg_job,
    "opd_bill": outpatient.opd_bill_job,
    "opd_monthly_volume": outpatient.opd_monthly_volume_job,
    "approx_distinct_patients": outpatient.approx_distinct_patients_job,
    "late_registration_audit": outpatient.late_registration_audit_job,
    "payer_mix_monthly": outpatient.payer_mix_monthly_job,
    "billing_refund_audit": outpatient.billing_refund_audit_job,
    "inp_admit": inpatient.inp_admit_job,
    "inp_discharge": inpatient.inp_discharge_job,
    "inp_bill": inpatient.inp_bill_job,
    "kpi_inpatients": inpatient.kpi_inpatients_job,
    "los_quantiles_approx": inpatient.los_quantiles_approx_job,
    "readmission_30d": inpatient.readmission_30d_job,
    "daily_inpatient_census": inpatient.daily_inpatient_census_job,
    "inpatient_cost_reconciliation": inpatient.inpatient_cost_reconciliation_job,
    "inpatient_payer_mix": inpatient.inpatient_payer_mix_job,
    "late_charge_audit": inpatient.late_charge_audit_job,
    "drug_rx": pharmacy.drug_rx_job,
    "kpi_medicines": pharmacy.kpi_medicines_job,
    "medicine_name_conflicts": pharmacy.medicine_name_conflicts_job,
    "top_drugs_per_department": pharmacy.top_drugs_per_department_job,
    "co_prescribed_pairs": pharmacy.co_prescribed_pairs_job,
    "frequent_drug_sets": pharmacy.frequent_drug_sets_job,
    "approx_top_medicines": pharmacy.approx_top_medicines_job,
    "surg_record": procedures.surg_record_job,
    "exam_stat": procedures.exam_stat_job,
    "surgery_success_rate": procedures.surgery_success_rate_job,
    "surgery_monthly_volume": procedures.surgery_monthly_volume_job,
    "exam_abnormal_by_age": procedures.exam_abnormal_by_age_job,
    "exam_finding_frequency": procedures.exam_finding_frequency_job,
    "predict_exam_abnormal": procedures.predict_exam_abnormal_job,
    "qual_metric": quality.qual_metric_job,
    "qual_sat": quality.qual_sat_job,
    "satisfaction_trend": quality.satisfaction_trend_job,
    "quality_status_recheck": quality.quality_status_recheck_job,
    "daily_operations_rollup": finance.daily_operations_rollup_write_job,
    "department_revenue_monthly": finance.department_revenue_monthly_job,
    "kpi_active_staff": dashboard.kpi_active_staff_job,
    "pie_pay_method": charts.pie_pay_method_job,
    "bar_top_drugs": charts.bar_top_drugs_job,
    "line_registration_trend": charts.line_registration_trend_job,
    "ingest_validate": audits.ingest_validate_job,
    "orphan_reference_audit": audits.orphan_reference_audit_job,
    "registrations_clean": audits.registrations_clean_job,
    "unbalanced_bills": audits.unbalanced_bills_job,
    "billing_current": audits.billing_current_job,
    "patient_visit_summary": analytics.patient_visit_summary_job,
    "doctor_monthly_workload": analytics.doctor_monthly_workload_job,
    "registration_volume_anomalies": analytics.registration_volume_anomalies_job,
    "forecast_daily_registrations": analytics.forecast_daily_registrations_job,
    "stream_billing_upsert": billing.stream_billing_upsert_job,
    "stream_registration_counts": totals.stream_registration_counts_job,
    "stream_inpatient_charges": totals.stream_inpatient_charges_job,
    "stream_quality_alerts": alerts.stream_quality_alerts_job,
    "stream_unbilled_registrations": unbilled.stream_unbilled_registrations_job,
    "stream_silent_stays": silent.stream_silent_stays_job,
}
