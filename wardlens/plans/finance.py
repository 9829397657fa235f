"""Finance reports, the daily-operations rollup and the cards that read it.

``daily_operations`` holds two grains: one row per day and department
and one hospital-wide row per day with a NULL department.  The cards
sum both grains by default, which is how the dashboard cards are defined; pass
``hospital_only=True`` to read the hospital-wide row alone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardlens.functions import exact_mean, month_start, percent, round_half_up
from wardlens.operators import one_per_id, report_order
from wardlens.plans.common import department_names
from wardlens.plans.inpatient import admission_departments
from wardlens.sources import Tables, work_dir
from wardlens.sources.sinks import write_table
from wardlens.vocabulary import DISCHARGE_DIED, SATISFACTION_KEYWORD

SUM = DecimalType(24, 2)

FIN_DAILY_ORDER = ("stat_date",)
FIN_PERF_ORDER = ("stat_year", "stat_month", ("performance_score", "desc"))
FIN_INS_ORDER = (("total_cost", "desc"),)


def fin_daily(daily_operations: DataFrame) -> DataFrame:
    """Hospital-wide daily rows with counts, revenue, cost, profit and margin (%, 2 places)."""
    rows = daily_operations.where(F.col("department_id").isNull())
    out = rows.select(
        "stat_date",
        *[F.col(c).cast("int").alias(c) for c in ("outpatient_count", "admission_count", "discharge_count", "surgery_count")],
        *[F.col(c).cast(SUM).alias(c) for c in ("total_revenue", "total_cost", "net_profit")],
        percent("net_profit", "total_revenue", 2).alias("margin_pct"),
        F.col("bed_occupancy_rate").cast(DecimalType(14, 2)).alias("bed_occupancy_rate"),
        F.col("patient_satisfaction").cast(DecimalType(14, 2)).alias("patient_satisfaction"),
    )
    return report_order(out, *FIN_DAILY_ORDER)


def fin_perf(performance: DataFrame, departments: DataFrame) -> DataFrame:
    """Department performance per month with revenue attainment (%, 2 places)."""
    rows = performance.join(department_names(departments), "department_id")
    out = rows.select(
        "department", F.col("stat_year").cast("int").alias("stat_year"), F.col("stat_month").cast("int").alias("stat_month"),
        F.col("total_revenue").cast(SUM).alias("total_revenue"),
        F.col("revenue_target").cast(DecimalType(14, 2)).alias("revenue_target"),
        percent("total_revenue", "revenue_target", 2).alias("attainment_pct"),
        *[F.col(c).cast(DecimalType(14, 2)).alias(c) for c in ("performance_score",)],
        "grade",
        *[F.col(c).cast(DecimalType(14, 2)).alias(c) for c in ("patient_satisfaction", "mortality_rate")],
    )
    return report_order(out, *FIN_PERF_ORDER)


def fin_ins(settlements: DataFrame) -> DataFrame:
    """Settlements per insurance type and status: count, sums and mean reimbursement rate."""
    out = settlements.groupBy("insurance_type", "status").agg(
        F.count(F.lit(1)).alias("settlements"),
        F.sum("total_cost").cast(SUM).alias("total_cost"),
        F.sum("insurance_pay").cast(SUM).alias("insurance_pay"),
        F.sum("self_pay").cast(SUM).alias("self_pay"),
        exact_mean("reimbursement_rate", 1).alias("avg_reimbursement_rate"),
    )
    return report_order(out, *FIN_INS_ORDER)


def _latest_day_sum(daily_operations: DataFrame, column: str, hospital_only: bool) -> DataFrame:
    rows = daily_operations.where(F.col("department_id").isNull()) if hospital_only else daily_operations
    per_day = rows.groupBy("stat_date").agg(F.sum(column).alias("s"))
    return per_day.agg(F.coalesce(F.max_by("s", "stat_date"), F.lit(0)).cast("bigint").alias("value"))


def kpi_latest_outpatients(daily_operations: DataFrame, hospital_only: bool = False) -> DataFrame:
    """Card: outpatient visits on the latest day in the data (both grains unless ``hospital_only``)."""
    return _latest_day_sum(daily_operations, "outpatient_count", hospital_only)


def kpi_latest_surgeries(daily_operations: DataFrame, hospital_only: bool = False) -> DataFrame:
    """Card: surgeries on the latest day in the data (both grains unless ``hospital_only``)."""
    return _latest_day_sum(daily_operations, "surgery_count", hospital_only)


def kpi_revenue_10k(daily_operations: DataFrame, hospital_only: bool = False, null_if_empty: bool = False) -> DataFrame:
    """Card: all-time revenue in units of ten thousand, 1 place; 0.0 without any row, or NULL on request."""
    rows = daily_operations.where(F.col("department_id").isNull()) if hospital_only else daily_operations
    total = F.coalesce(F.sum("total_revenue"), F.lit(Decimal(0)))
    value = round_half_up(total / F.lit(Decimal(10000)), 1, 24)
    return rows.agg((F.when(F.count(F.lit(1)) > 0, value) if null_if_empty else value).alias("value"))


def daily_operations_rollup(
    registrations: DataFrame, admissions: DataFrame, discharges: DataFrame, surgeries: DataFrame
) -> DataFrame:
    """Daily fact counts per department and hospital-wide (department NULL).

    The four fact streams are unioned and counted with one rollup over
    (stat_date, department_id): a single shuffle gives both grains.
    """
    regs = one_per_id(registrations.select("id", "reg_date", "department_id")).select(
        F.col("reg_date").alias("stat_date"), "department_id", F.lit(0).alias("k")
    )
    adm = one_per_id(admissions.select("id", "admitted_at", "department_id")).select(
        F.to_date("admitted_at").alias("stat_date"), "department_id", F.lit(1).alias("k")
    )
    dis_rows = discharges.distinct().select("admission_id", F.to_date("discharged_at").alias("stat_date"))
    dis = dis_rows.join(admission_departments(admissions), "admission_id", "left").select(
        "stat_date", "department_id", F.lit(2).alias("k")
    )
    sur = one_per_id(surgeries.select("id", "surgery_date", "department_id")).select(
        F.col("surgery_date").alias("stat_date"), "department_id", F.lit(3).alias("k")
    )
    facts = regs.unionByName(adm).unionByName(dis).unionByName(sur)
    names = ("outpatient_count", "admission_count", "discharge_count", "surgery_count")
    g = facts.rollup("stat_date", "department_id").agg(
        *[F.count_if(F.col("k") == i).cast("bigint").alias(n) for i, n in enumerate(names)],
        F.grouping_id().alias("_g"),
    )
    keep = ((F.col("_g") == 0) & F.col("department_id").isNotNull()) | (F.col("_g") == 1)
    return g.where(keep).select("stat_date", "department_id", *names)


def department_revenue_monthly(registrations: DataFrame, charges: DataFrame, admissions: DataFrame) -> DataFrame:
    """Monthly revenue per department: registration fees plus inpatient charges."""
    opd = (
        one_per_id(registrations.select("id", "reg_date", "department_id", "reg_fee"))
        .where(F.col("department_id").isNotNull() & F.col("reg_fee").isNotNull())
        .groupBy("department_id", month_start("reg_date").alias("rev_month"))
        .agg(F.sum("reg_fee").alias("outpatient_fees"))
    )
    per_stay = (
        one_per_id(charges.select("id", "admission_id", "amount", "charged_at"))
        .where(F.col("amount").isNotNull())
        .groupBy("admission_id", month_start("charged_at").alias("rev_month"))
        .agg(F.sum("amount").alias("a"))
    )
    ipd = (
        per_stay.join(admission_departments(admissions).where(F.col("department_id").isNotNull()), "admission_id")
        .groupBy("department_id", "rev_month").agg(F.sum("a").alias("inpatient_charges"))
    )
    both = opd.join(ipd, ["department_id", "rev_month"], "full")
    o = F.coalesce("outpatient_fees", F.lit(Decimal(0))).cast(SUM)
    i = F.coalesce("inpatient_charges", F.lit(Decimal(0))).cast(SUM)
    return both.select(
        "department_id", "rev_month", o.alias("outpatient_fees"), i.alias("inpatient_charges"),
        (o + i).cast(DecimalType(25, 2)).alias("total"),
    )


def department_performance_rollup(
    revenue: DataFrame, discharges: DataFrame, admissions: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Per department and month: revenue, discharges, mortality and patient satisfaction.

    ``revenue`` is what ``department_revenue_monthly`` returns.  All facts are added up per department and month before
    they meet.
    """
    month = ["department_id", "stat_month"]
    left = discharges.distinct().join(admission_departments(admissions), "admission_id")
    left = left.groupBy("department_id", month_start("discharged_at").alias("stat_month")).agg(
        F.count("*").alias("discharges"), F.count_if(F.col("discharge_condition") == DISCHARGE_DIED).alias("deaths")
    )
    readings = one_per_id(metrics.select("id", "department_id", "metric_name", "metric_value", "stat_date"))
    readings = readings.where(F.col("metric_name").contains(SATISFACTION_KEYWORD) & F.col("metric_value").isNotNull())
    satisfied = readings.groupBy("department_id", month_start("stat_date").alias("stat_month")).agg(
        exact_mean("metric_value", 2).alias("patient_satisfaction")
    )
    earned = revenue.select("department_id", F.col("rev_month").alias("stat_month"), "total")
    known = [df.where("department_id IS NOT NULL") for df in (earned, left, satisfied)]
    return known[0].join(known[1], month, "full").join(known[2], month, "full").select(
        *month,
        F.coalesce("total", F.lit(Decimal(0))).cast(DecimalType(25, 2)).alias("total_revenue"),
        F.coalesce("discharges", F.lit(0)).cast("bigint").alias("discharges"),
        percent("deaths", "discharges", 2).alias("mortality_rate"),
        "patient_satisfaction",
    )


# Jobs over the tables under ``root``.

def daily_operations_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_operations_rollup(t.outpatient_registrations, t.inpatient_admissions, t.discharges, t.surgeries)


def department_revenue_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return department_revenue_monthly(t.outpatient_registrations, t.inpatient_billing, t.inpatient_admissions)


# Reference SQL (DuckDB dialect) used as independent checks.

DAILY_OPERATIONS_ROLLUP_SQL = """
WITH f AS (
  SELECT reg_date AS stat_date, department_id, 0 AS k FROM (SELECT DISTINCT id, reg_date, department_id FROM outpatient_registrations)
  UNION ALL SELECT CAST(admitted_at AS DATE), department_id, 1
  FROM (SELECT DISTINCT id, admitted_at, department_id FROM inpatient_admissions)
  UNION ALL SELECT CAST(x.discharged_at AS DATE), a.department_id, 2
  FROM (SELECT DISTINCT * FROM discharges) x
  LEFT JOIN (SELECT DISTINCT id, department_id FROM inpatient_admissions) a ON x.admission_id = a.id
  UNION ALL SELECT surgery_date, department_id, 3 FROM (SELECT DISTINCT id, surgery_date, department_id FROM surgeries)),
c AS (SELECT stat_date, department_id, count(*) FILTER (WHERE k = 0) AS outpatient_count,
             count(*) FILTER (WHERE k = 1) AS admission_count, count(*) FILTER (WHERE k = 2) AS discharge_count,
             count(*) FILTER (WHERE k = 3) AS surgery_count
      FROM f GROUP BY GROUPING SETS ((stat_date, department_id), (stat_date))
      HAVING grouping(department_id) = 1 OR department_id IS NOT NULL)
SELECT * FROM c
"""

DEPARTMENT_REVENUE_MONTHLY_SQL = """
WITH o AS (SELECT department_id, CAST(date_trunc('month', reg_date) AS DATE) AS rev_month, sum(reg_fee) AS f
           FROM (SELECT DISTINCT id, reg_date, department_id, reg_fee FROM outpatient_registrations)
           WHERE department_id IS NOT NULL AND reg_fee IS NOT NULL GROUP BY 1, 2),
i AS (SELECT a.department_id, CAST(date_trunc('month', c.charged_at) AS DATE) AS rev_month, sum(c.amount) AS ch
      FROM (SELECT DISTINCT id, admission_id, amount, charged_at FROM inpatient_billing) c
      JOIN (SELECT DISTINCT id, department_id FROM inpatient_admissions) a ON c.admission_id = a.id
      WHERE a.department_id IS NOT NULL AND c.amount IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(o.department_id, i.department_id) AS department_id, coalesce(o.rev_month, i.rev_month) AS rev_month,
       CAST(coalesce(f, 0) AS DECIMAL(24,2)) AS outpatient_fees, CAST(coalesce(ch, 0) AS DECIMAL(24,2)) AS inpatient_charges,
       CAST(coalesce(f, 0) + coalesce(ch, 0) AS DECIMAL(25,2)) AS total
FROM o FULL JOIN i ON o.department_id = i.department_id AND o.rev_month = i.rev_month
"""


def daily_operations_rollup_write_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the daily operations table, write it, and return the stored table."""
    return write_table(daily_operations_rollup_job(spark, root), work_dir(spark, "daily_operations"))


def department_performance_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the department performance table, write it, and return the stored table."""
    t = Tables(spark, root)
    revenue = department_revenue_monthly_job(spark, root)
    table = department_performance_rollup(revenue, t.discharges, t.inpatient_admissions, t.quality_metrics)
    return write_table(table, work_dir(spark, "department_performance"))


DEPARTMENT_PERFORMANCE_ROLLUP_SQL = f"""
WITH revenue AS ({DEPARTMENT_REVENUE_MONTHLY_SQL}),
stays AS (SELECT DISTINCT id, department_id FROM inpatient_admissions),
departures AS (
    SELECT s.department_id, date_trunc('month', d.discharged_at)::DATE AS stat_month, count(*) AS n,
           count(*) FILTER (WHERE d.discharge_condition = '死亡') AS deaths
    FROM (SELECT DISTINCT * FROM discharges) d JOIN stays s ON d.admission_id = s.id GROUP BY 1, 2
),
satisfied AS (
    SELECT department_id, date_trunc('month', stat_date)::DATE AS stat_month, sum(metric_value * 100)::HUGEINT AS total, count(*) AS n
    FROM (SELECT DISTINCT * FROM quality_metrics) WHERE metric_name LIKE '%满意度%' AND metric_value IS NOT NULL GROUP BY 1, 2
),
months AS (
    SELECT department_id, rev_month AS stat_month FROM revenue UNION SELECT department_id, stat_month FROM departures
    UNION SELECT department_id, stat_month FROM satisfied
)
SELECT m.department_id, m.stat_month, coalesce(r.total, 0)::DECIMAL(25,2) AS total_revenue, coalesce(d.n, 0) AS discharges,
       (((2 * d.deaths * 10000 + d.n) // (2 * d.n)) / 100)::DECIMAL(18,2) AS mortality_rate,
       (((2 * s.total + s.n) // (2 * s.n)) / 100)::DECIMAL(18,2) AS patient_satisfaction
FROM months m LEFT JOIN revenue r ON m.department_id = r.department_id AND m.stat_month = r.rev_month
LEFT JOIN departures d ON m.department_id = d.department_id AND m.stat_month = d.stat_month
LEFT JOIN satisfied s ON m.department_id = s.department_id AND m.stat_month = s.stat_month
WHERE m.department_id IS NOT NULL
"""
