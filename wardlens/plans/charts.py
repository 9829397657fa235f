"""The chart bindings of the eighteen reports and the series they produce.

Each binding names a report, a chart kind and the label and value
columns.  ``chart_series_all`` numbers each report's rows once, in
report order, and derives every chart of that report from the numbered
rows: pies and lines take all rows, bars the first fifteen.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions import label_text
from wardlens.operators.charts import BAR_POINTS, LABEL_WIDTH, bar_series, line_series, pie_series
from wardlens.operators.ordering import OrderKey, number_rows, order_keys, severity_rank
from wardlens.plans import finance, inpatient, outpatient, pharmacy, procedures, quality

# (report, kind, label column, value column), in the order each report
# page shows its charts.
CHART_BINDINGS = (
    ("opd_reg", "pie", "reg_type", "registrations"),
    ("opd_reg", "bar", "department", "registrations"),
    ("opd_reg", "line", "reg_date", "registrations"),
    ("opd_diag", "pie", "diagnosis", "cases"),
    ("opd_diag", "bar", "diagnosis", "cases"),
    ("opd_bill", "pie", "pay_method", "total_amount"),
    ("opd_bill", "bar", "pay_method", "total_amount"),
    ("inp_admit", "pie", "admission_source", "admissions"),
    ("inp_admit", "bar", "department", "admissions"),
    ("inp_discharge", "pie", "discharge_condition", "discharges"),
    ("inp_discharge", "bar", "department", "discharges"),
    ("inp_bed", "bar", "ward", "occupancy_pct"),
    ("inp_bed", "pie", "ward_type", "bed_count"),
    ("inp_bill", "pie", "item_type", "total_amount"),
    ("inp_bill", "bar", "item_type", "total_amount"),
    ("drug_stock", "pie", "category", "stock_qty"),
    ("drug_rx", "pie", "medicine", "total_amount"),
    ("drug_rx", "bar", "medicine", "total_amount"),
    ("drug_cons", "pie", "category", "stock_value"),
    ("surg_record", "pie", "surgery_grade", "surgery_cost"),
    ("surg_record", "pie", "outcome", "surgery_cost"),
    ("exam_stat", "pie", "exam_type", "exams"),
    ("exam_stat", "bar", "department", "exams"),
    ("equip_stat", "pie", "equipment_type", "total_uses"),
    ("equip_stat", "bar", "equipment", "total_uses"),
    ("fin_daily", "line", "stat_date", "total_revenue"),
    ("fin_daily", "line", "stat_date", "outpatient_count"),
    ("fin_perf", "bar", "department", "performance_score"),
    ("fin_perf", "bar", "department", "attainment_pct"),
    ("fin_ins", "pie", "insurance_type", "total_cost"),
    ("fin_ins", "bar", "status", "settlements"),
    ("qual_metric", "pie", "status", "metric_value"),
    ("qual_metric", "bar", "department", "metric_value"),
    ("qual_sat", "bar", "department", "avg_satisfaction"),
)

REPORT_ORDERS: Mapping[str, tuple] = {
    "opd_reg": outpatient.OPD_REG_ORDER,
    "opd_diag": outpatient.OPD_DIAG_ORDER,
    "opd_bill": outpatient.OPD_BILL_ORDER,
    "inp_admit": inpatient.INP_ADMIT_ORDER,
    "inp_discharge": inpatient.INP_DISCHARGE_ORDER,
    "inp_bed": inpatient.INP_BED_ORDER,
    "inp_bill": inpatient.INP_BILL_ORDER,
    "drug_stock": pharmacy.DRUG_STOCK_ORDER,
    "drug_rx": pharmacy.DRUG_RX_ORDER,
    "drug_cons": pharmacy.DRUG_CONS_ORDER,
    "surg_record": procedures.SURG_RECORD_ORDER,
    "exam_stat": procedures.EXAM_STAT_ORDER,
    "equip_stat": procedures.EQUIP_STAT_ORDER,
    "fin_daily": finance.FIN_DAILY_ORDER,
    "fin_perf": finance.FIN_PERF_ORDER,
    "fin_ins": finance.FIN_INS_ORDER,
    "qual_metric": (("stat_date", "desc"),),
    "qual_sat": quality.QUAL_SAT_ORDER,
}


def report_keys(report_id: str, report: DataFrame) -> list:
    """The full sort keys of a report, tie-breakers included."""
    primary: tuple[OrderKey, ...] = REPORT_ORDERS[report_id]
    if report_id == "qual_metric":
        primary = (*primary, severity_rank(F.col("status")).asc())
    return order_keys(report, primary)


def report_points(report_id: str, numbered: DataFrame, combine: bool = False) -> DataFrame:
    """Points of every chart of a report whose rows are numbered by ``pos``.

    With ``combine``, rows of one label become one point with the sum of
    their values, at the place of the first.
    """
    parts = []
    bindings = [b for b in CHART_BINDINGS if b[0] == report_id]
    for chart_no, (_, kind, label, value) in enumerate(bindings, start=1):
        width = None if kind == "pie" else LABEL_WIDTH
        points = numbered.select(
            F.col("pos").cast("bigint").alias("pos"), label_text(label, width).alias("label"),
            F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("value"),
        )
        if combine:
            points = points.groupBy("label").agg(F.min("pos").alias("pos"), F.sum("value").alias("value"))
            points = points.orderBy("pos").limit(BAR_POINTS) if kind == "bar" else points
        elif kind == "bar":
            points = points.where(F.col("pos") <= BAR_POINTS)
        parts.append(
            points.select(
                F.lit(report_id).alias("report_id"), F.lit(chart_no).alias("chart"), F.lit(kind).alias("kind"),
                F.lit(label).alias("label_field"), F.lit(value).alias("value_field"), "pos", "label", "value",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def chart_series_all(reports: Mapping[str, DataFrame | Callable[[], DataFrame]], combine: bool = False) -> DataFrame:
    """Points of every binding whose report is given, as one DataFrame.

    ``reports`` maps report ids to DataFrames or to functions building
    them.  Columns: report_id, chart (1-based within the report), kind,
    label_field, value_field, pos, label, value.
    """
    ids = [r for r in dict.fromkeys(b[0] for b in CHART_BINDINGS) if r in reports]

    def numbered(report_id: str) -> DataFrame:
        given = reports[report_id]
        report = given() if callable(given) else given
        return number_rows(report, report_keys(report_id, report))

    # Numbering writes each report once; the reports are independent, so
    # they are built and written side by side.
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(ids)))) as pool:
        numbered_all = pool.map(numbered, ids)
        return reduce(DataFrame.unionByName, [report_points(i, n, combine) for i, n in zip(ids, numbered_all)])


# Chart jobs over the tables under ``root``.

def pie_pay_method_job(spark, root: str) -> DataFrame:
    """Pie points of the paid-bill report: payment method and total amount."""
    report = outpatient.opd_bill_job(spark, root)
    return pie_series(report, outpatient.OPD_BILL_ORDER, "pay_method", "total_amount")


def bar_top_drugs_job(spark, root: str) -> DataFrame:
    """Bar points of the prescribed-drug report: the first fifteen drugs by total amount."""
    report = pharmacy.drug_rx_job(spark, root)
    return bar_series(report, pharmacy.DRUG_RX_ORDER, "medicine", "total_amount")


def line_registration_trend_job(spark, root: str) -> DataFrame:
    """Line points of the registration report: registrations per row, newest date first."""
    report = outpatient.opd_reg_job(spark, root)
    return line_series(report, outpatient.OPD_REG_ORDER, "reg_date", "registrations")


LINE_REGISTRATION_TREND_SQL = """
WITH r AS (SELECT DISTINCT id, reg_date, department_id, doctor_id, reg_type, reg_fee FROM outpatient_registrations),
g AS (SELECT r.reg_date, d.dept_name AS department, s.name AS doctor, r.reg_type, count(*) AS registrations,
             CAST(sum(r.reg_fee) AS DECIMAL(24,2)) AS fee_total
      FROM r JOIN departments d ON r.department_id = d.id JOIN staff s ON r.doctor_id = s.id GROUP BY 1, 2, 3, 4)
SELECT row_number() OVER (ORDER BY reg_date DESC NULLS LAST, department NULLS FIRST, doctor NULLS FIRST,
                          reg_type NULLS FIRST, registrations NULLS FIRST, fee_total NULLS FIRST) AS pos,
       strftime(reg_date, '%Y-%m-%d') AS label, CAST(registrations AS DOUBLE) AS value
FROM g
"""
