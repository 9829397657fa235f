"""All eighteen reports and eight cards over a folder of hospital tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import charts, dashboard, finance, inpatient, outpatient, pharmacy, procedures, publish, quality
from wardlens.sources import Tables, work_dir
from wardlens.sources.export import export_reports

Build = Callable[[], DataFrame]


def report_builders(t: Tables) -> dict[str, Build]:
    """Each report's name and a function that builds it; tables are opened when it is called."""
    return {
        "opd_reg": lambda: outpatient.opd_reg(t.outpatient_registrations, t.departments, t.staff),
        "opd_diag": lambda: outpatient.opd_diag(t.outpatient_diagnoses),
        "opd_bill": lambda: outpatient.opd_bill(t.outpatient_billing),
        "inp_admit": lambda: inpatient.inp_admit(t.inpatient_admissions, t.departments),
        "inp_discharge": lambda: inpatient.inp_discharge(t.discharges, t.inpatient_admissions, t.departments),
        "inp_bed": lambda: inpatient.inp_bed(t.wards, t.beds),
        "inp_bill": lambda: inpatient.inp_bill(t.inpatient_billing),
        "drug_stock": lambda: pharmacy.drug_stock(t.medicine_inventory, t.medicines, t.suppliers),
        "drug_rx": lambda: pharmacy.drug_rx(t.prescription_items, t.medicines),
        "drug_cons": lambda: pharmacy.drug_cons(t.consumables, t.suppliers),
        "surg_record": lambda: procedures.surg_record(t.surgeries, t.departments, t.staff),
        "exam_stat": lambda: procedures.exam_stat(t.examinations, t.departments, t.staff),
        "equip_stat": lambda: procedures.equip_stat(t.equipment_usage, t.departments),
        "fin_daily": lambda: finance.fin_daily(t.daily_operations),
        "fin_perf": lambda: finance.fin_perf(t.department_performance, t.departments),
        "fin_ins": lambda: finance.fin_ins(t.insurance_settlements),
        "qual_metric": lambda: quality.qual_metric(t.quality_metrics, t.departments),
        "qual_sat": lambda: quality.qual_sat(t.quality_metrics, t.departments),
    }


def card_builders(t: Tables) -> dict[str, Build]:
    """Each dashboard card's name and a function that builds it."""
    return {
        "kpi_patients": lambda: dashboard.kpi_patients(t.patients),
        "kpi_latest_outpatients": lambda: finance.kpi_latest_outpatients(t.daily_operations),
        "kpi_inpatients": lambda: inpatient.kpi_inpatients(t.inpatient_admissions),
        "kpi_latest_surgeries": lambda: finance.kpi_latest_surgeries(t.daily_operations),
        "kpi_revenue_10k": lambda: finance.kpi_revenue_10k(t.daily_operations, null_if_empty=True),
        "kpi_bed_occupancy": lambda: dashboard.kpi_bed_occupancy(t.beds),
        "kpi_active_staff": lambda: dashboard.kpi_active_staff(t.staff),
        "kpi_medicines": lambda: pharmacy.kpi_medicines(t.medicines),
    }


def report_job(name: str, spark: SparkSession, root: str) -> DataFrame:
    return report_builders(Tables(spark, root))[name]()


def card_job(name: str, spark: SparkSession, root: str) -> DataFrame:
    return card_builders(Tables(spark, root))[name]()


def kpi_board_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.kpi_board(card_builders(Tables(spark, root)), spark)


def chart_series_all_job(spark: SparkSession, root: str) -> DataFrame:
    return charts.chart_series_all(report_builders(Tables(spark, root)))


def report_json_export_job(spark: SparkSession, root: str) -> DataFrame:
    return export_reports(spark, report_builders(Tables(spark, root)), work_dir(spark, "report_json_export"))


def dashboard_publish_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return publish.dashboard_publish(spark, report_builders(t), card_builders(t), work_dir(spark, "dashboard"))


REPORT_JOBS = {
    name: partial(report_job, name)
    for name in ("opd_diag", "inp_bed", "drug_stock", "drug_cons", "equip_stat", "fin_daily", "fin_perf", "fin_ins")
} | {
    name: partial(card_job, name)
    for name in ("kpi_patients", "kpi_latest_outpatients", "kpi_latest_surgeries", "kpi_revenue_10k", "kpi_bed_occupancy")
}
