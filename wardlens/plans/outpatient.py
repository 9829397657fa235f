"""Outpatient reports: registrations, diagnoses, paid bills and their history.

Grouping is by names where the report shows names: two doctors with one
name share a row.  Facts are first reduced to one row per id, then
pre-aggregated on their keys, and only the aggregate meets the master
lists; Spark broadcasts a master list when its statistics show it is
small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardlens.functions import exact_mean, month_start, percent
from wardlens.operators import latest_version, one_per_id, report_order
from wardlens.plans.common import department_names, staff_names
from wardlens.sources import Tables
from wardlens.vocabulary import BILL_PAID, BILL_REFUNDED

SUM = DecimalType(24, 2)

OPD_REG_ORDER = (("reg_date", "desc"), "department")
OPD_DIAG_ORDER = (("cases", "desc"),)
OPD_BILL_ORDER = (("total_amount", "desc"),)


def opd_reg(registrations: DataFrame, departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Registrations per date, department name, doctor name and type: count and fee total."""
    regs = one_per_id(
        registrations.select("id", "reg_date", "department_id", "doctor_id", "reg_type", "reg_fee")
    )
    per_key = regs.groupBy("reg_date", "department_id", "doctor_id", "reg_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reg_fee").alias("fee")
    )
    named = per_key.join(department_names(departments), "department_id").join(
        staff_names(staff, "doctor_id", "doctor"), "doctor_id"
    )
    out = named.groupBy("reg_date", "department", "doctor", "reg_type").agg(
        F.sum("n").cast("bigint").alias("registrations"), F.sum("fee").cast(SUM).alias("fee_total")
    )
    return report_order(out, *OPD_REG_ORDER)


def opd_diag(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis rows counted per name and type (rows, not distinct patients)."""
    out = diagnoses.groupBy(
        F.col("diagnosis_name").alias("diagnosis"), "diagnosis_type"
    ).agg(F.count(F.lit(1)).alias("cases"))
    return report_order(out, *OPD_DIAG_ORDER)


def current_bills(billing: DataFrame) -> DataFrame:
    """One row per bill: its latest version in the change log."""
    return latest_version(billing, "id", "updated_at")


def opd_bill(billing: DataFrame, paid: str = BILL_PAID) -> DataFrame:
    """Paid bills per payment method: count, sums and share of the paid total (%, 2 places)."""
    bills = current_bills(
        billing.select("id", "updated_at", "pay_method", "total_amount", "insurance_pay", "self_pay", "status")
    ).where(F.col("status") == paid)
    per_method = bills.groupBy("pay_method").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("total_amount").cast(SUM).alias("total_amount"),
        F.sum("insurance_pay").cast(SUM).alias("insurance_pay"),
        F.sum("self_pay").cast(SUM).alias("self_pay"),
    )
    # One row per payment method: the grand total is a window over a
    # handful of rows, after the aggregation has shrunk the data.
    grand = F.sum("total_amount").over(Window.partitionBy())
    out = per_method.withColumn("amount_pct", percent("total_amount", grand, 2))
    return report_order(out, *OPD_BILL_ORDER)


def opd_monthly_volume(registrations: DataFrame) -> DataFrame:
    """Per department and month: registrations, distinct patients and fees."""
    regs = one_per_id(registrations.select("id", "patient_id", "reg_date", "department_id", "reg_fee"))
    return regs.groupBy("department_id", month_start("reg_date").alias("reg_month")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("reg_fee").cast(SUM).alias("fee_total"),
    )


def approx_distinct_patients(registrations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per department and month (HyperLogLog++).

    No de-duplication is needed: a repeated row adds nothing to a sketch,
    so this is one aggregation with a map-side partial step.
    """
    return registrations.groupBy("department_id", month_start("reg_date").alias("reg_month")).agg(
        F.approx_count_distinct("patient_id", rsd).alias("patients_est")
    )


def late_registration_audit(registrations: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Registrations entered at or after the start of reg_date + 2 days, per month and department."""
    regs = one_per_id(registrations.select("id", "reg_date", "department_id", "created_at"))
    cutoff = F.date_add("reg_date", late_after_days).cast("timestamp_ntz")
    late = F.col("created_at") >= cutoff
    delay = F.datediff(F.col("created_at").cast("date"), "reg_date")
    return regs.groupBy(month_start("reg_date").alias("reg_month"), "department_id").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days"),
    )


def payer_mix_monthly(billing: DataFrame, paid: str = BILL_PAID) -> DataFrame:
    """Paid amounts per month of the paying version and method, with the insured share."""
    bills = current_bills(
        billing.select("id", "updated_at", "pay_method", "total_amount", "insurance_pay", "status")
    ).where(F.col("status") == paid)
    agg = bills.groupBy(month_start("updated_at").alias("pay_month"), "pay_method").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("total_amount").cast(SUM).alias("total_amount"),
        F.coalesce(F.sum("insurance_pay"), F.lit(0)).cast(SUM).alias("insurance_pay"),
    )
    return agg.withColumn("insured_pct", percent("insurance_pay", "total_amount", 2))


def billing_current(billing: DataFrame) -> DataFrame:
    """One current row per bill, with its version count and first appearance."""
    cols = ["registration_id", "pay_method", "total_amount", "insurance_pay", "self_pay", "status"]
    agg = billing.groupBy("id").agg(
        F.max(F.struct("updated_at", *cols)).alias("_v"),
        F.count_distinct("updated_at").alias("versions"),
        F.min("updated_at").alias("first_seen"),
    )
    return agg.select(
        "id", *[F.col(f"_v.{c}").alias(c) for c in cols], F.col("_v.updated_at").alias("updated_at"),
        "versions", "first_seen",
    )


def unbalanced_bills(billing: DataFrame) -> DataFrame:
    """Current bills whose insurance and self-paid parts do not add up to the total."""
    bills = current_bills(billing.select("id", "updated_at", "total_amount", "insurance_pay", "self_pay"))
    gap = (F.col("total_amount") - F.col("insurance_pay") - F.col("self_pay")).cast(DecimalType(16, 2))
    return bills.where(
        F.col("total_amount").isNotNull() & F.col("insurance_pay").isNotNull() & F.col("self_pay").isNotNull()
    ).select("id", "total_amount", "insurance_pay", "self_pay", gap.alias("gap")).where(F.col("gap") != 0)


def billing_refund_audit(billing: DataFrame, paid: str = BILL_PAID, refunded: str = BILL_REFUNDED) -> DataFrame:
    """Refunds of previously paid bills per month of the refund version.

    The first paid time of each bill is an aggregate (partial steps
    map-side), refund versions meet it in a join keyed by bill id, and
    the earliest qualifying refund per bill is another aggregate; no
    step gathers a bill's whole history in one task.  Identical repeated
    rows need no removal: they change neither a minimum nor the per-bill
    result.
    """
    v = billing.select("id", "status", "updated_at", "total_amount")
    first_paid = v.where(F.col("status") == paid).groupBy("id").agg(F.min("updated_at").alias("first_paid"))
    refunds = (
        v.where(F.col("status") == refunded)
        .join(first_paid, "id")
        .where(F.col("updated_at") > F.col("first_paid"))
        .groupBy("id")
        .agg(
            F.min("updated_at").alias("refund_at"),
            F.min_by("total_amount", "updated_at").alias("amount"),
            F.min("first_paid").alias("first_paid"),
        )
    )
    days = F.datediff(F.col("refund_at").cast("date"), F.col("first_paid").cast("date"))
    return refunds.groupBy(month_start("refund_at").alias("refund_month")).agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("amount").cast(SUM).alias("refunded_amount"),
        exact_mean(days, 1).alias("days_to_refund_avg"),
    )


def registrations_clean(registrations: DataFrame, departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Registrations once per id, flagged for known department and doctor."""
    regs = one_per_id(registrations)
    dept_ids = departments.select(F.col("id").alias("department_id"), F.lit(True).alias("known_department"))
    doc_ids = staff.select(F.col("id").alias("doctor_id"), F.lit(True).alias("known_doctor"))
    out = regs.join(dept_ids, "department_id", "left").join(doc_ids, "doctor_id", "left")
    return out.select(
        *registrations.columns,
        F.coalesce("known_department", F.lit(False)).alias("known_department"),
        F.coalesce("known_doctor", F.lit(False)).alias("known_doctor"),
    )


# Jobs over the tables under ``root``.

def opd_reg_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return opd_reg(t.outpatient_registrations, t.departments, t.staff)


def opd_bill_job(spark: SparkSession, root: str) -> DataFrame:
    return opd_bill(Tables(spark, root).outpatient_billing)


def opd_monthly_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return opd_monthly_volume(Tables(spark, root).outpatient_registrations)


def approx_distinct_patients_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_patients(Tables(spark, root).outpatient_registrations)


def late_registration_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return late_registration_audit(Tables(spark, root).outpatient_registrations)


def payer_mix_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return payer_mix_monthly(Tables(spark, root).outpatient_billing)


def billing_refund_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return billing_refund_audit(Tables(spark, root).outpatient_billing)


# Reference SQL (DuckDB dialect) stating what the reports return, used as
# independent checks.  Percentages are rounded exactly with integer
# arithmetic: round(n / d, k) = sign · ((2|n| + |d|) div 2|d|) / 10^k.

OPD_REG_SQL = """
WITH r AS (SELECT DISTINCT id, reg_date, department_id, doctor_id, reg_type, reg_fee
           FROM outpatient_registrations)
SELECT r.reg_date, d.dept_name AS department, s.name AS doctor, r.reg_type,
       count(*) AS registrations, CAST(sum(r.reg_fee) AS DECIMAL(24,2)) AS fee_total
FROM r JOIN departments d ON r.department_id = d.id JOIN staff s ON r.doctor_id = s.id
GROUP BY 1, 2, 3, 4
"""

OPD_BILL_SQL = """
WITH v AS (SELECT DISTINCT id, updated_at, pay_method, total_amount, insurance_pay, self_pay, status
           FROM outpatient_billing),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
g AS (SELECT pay_method, count(*) AS bills,
             CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount,
             CAST(sum(insurance_pay) AS DECIMAL(24,2)) AS insurance_pay,
             CAST(sum(self_pay) AS DECIMAL(24,2)) AS self_pay
      FROM cur WHERE status = '已收费' GROUP BY pay_method),
x AS (SELECT g.*, CAST(g.total_amount * 100 AS HUGEINT) * 10000 AS n,
             CAST((SELECT sum(total_amount) FROM g) * 100 AS HUGEINT) AS d FROM g)
SELECT pay_method, bills, total_amount, insurance_pay, self_pay,
       CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)) / 100 AS DECIMAL(18,2))
         AS amount_pct
FROM x
"""

OPD_MONTHLY_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT id, patient_id, reg_date, department_id, reg_fee FROM outpatient_registrations)
SELECT department_id, CAST(date_trunc('month', reg_date) AS DATE) AS reg_month, count(*) AS registrations,
       count(DISTINCT patient_id) AS patients, CAST(sum(reg_fee) AS DECIMAL(24,2)) AS fee_total
FROM r GROUP BY 1, 2
"""

LATE_REGISTRATION_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT id, reg_date, department_id, created_at FROM outpatient_registrations),
f AS (SELECT *, created_at >= CAST(reg_date + 2 AS TIMESTAMP) AS late FROM r)
SELECT CAST(date_trunc('month', reg_date) AS DATE) AS reg_month, department_id, count(*) AS registrations,
       count(*) FILTER (WHERE late) AS late,
       CAST(max(CASE WHEN late THEN CAST(created_at AS DATE) - reg_date END) AS INTEGER) AS max_delay_days
FROM f GROUP BY 1, 2
"""

PAYER_MIX_MONTHLY_SQL = """
WITH v AS (SELECT DISTINCT id, updated_at, pay_method, total_amount, insurance_pay, status FROM outpatient_billing),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
g AS (SELECT CAST(date_trunc('month', updated_at) AS DATE) AS pay_month, pay_method, count(*) AS bills,
             CAST(sum(total_amount) AS DECIMAL(24,2)) AS total_amount,
             CAST(coalesce(sum(insurance_pay), 0) AS DECIMAL(24,2)) AS insurance_pay
      FROM cur WHERE status = '已收费' GROUP BY 1, 2),
x AS (SELECT g.*, CAST(insurance_pay * 100 AS HUGEINT) * 10000 AS n, CAST(total_amount * 100 AS HUGEINT) AS d FROM g)
SELECT pay_month, pay_method, bills, total_amount, insurance_pay,
       CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // nullif(2 * abs(d), 0)) / 100 AS DECIMAL(18,2))
         AS insured_pct
FROM x
"""

UNBALANCED_BILLS_SQL = """
WITH v AS (SELECT DISTINCT id, updated_at, total_amount, insurance_pay, self_pay FROM outpatient_billing),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT id, total_amount, insurance_pay, self_pay,
       CAST(total_amount - insurance_pay - self_pay AS DECIMAL(16,2)) AS gap
FROM cur
WHERE total_amount IS NOT NULL AND insurance_pay IS NOT NULL AND self_pay IS NOT NULL
  AND insurance_pay + self_pay <> total_amount
"""

BILLING_CURRENT_SQL = """
WITH v AS (SELECT DISTINCT * FROM outpatient_billing),
cur AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
h AS (SELECT id, count(DISTINCT updated_at) AS versions, min(updated_at) AS first_seen
      FROM outpatient_billing GROUP BY id)
SELECT cur.id, registration_id, pay_method, total_amount, insurance_pay, self_pay, status, updated_at,
       versions, first_seen
FROM cur JOIN h USING (id)
"""

BILLING_REFUND_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT id, status, updated_at, total_amount FROM outpatient_billing),
p AS (SELECT id, min(updated_at) AS first_paid FROM v WHERE status = '已收费' GROUP BY id),
r AS (SELECT v.id, p.first_paid, v.updated_at, v.total_amount FROM v JOIN p USING (id)
      WHERE v.status = '已退费' AND v.updated_at > p.first_paid
      QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY v.updated_at) = 1),
g AS (SELECT CAST(date_trunc('month', updated_at) AS DATE) AS refund_month, count(*) AS refunds,
             CAST(sum(total_amount) AS DECIMAL(24,2)) AS refunded_amount,
             sum(CAST(updated_at AS DATE) - CAST(first_paid AS DATE)) AS days
      FROM r GROUP BY 1)
SELECT refund_month, refunds, refunded_amount,
       CAST(sign(days) * ((2 * abs(days) * 10 + refunds) // (2 * refunds)) / 10 AS DECIMAL(18,1))
         AS days_to_refund_avg
FROM g
"""

REGISTRATIONS_CLEAN_SQL = """
SELECT DISTINCT r.*, r.department_id IN (SELECT id FROM departments) IS TRUE AS known_department,
       r.doctor_id IN (SELECT id FROM staff) IS TRUE AS known_doctor
FROM outpatient_registrations r
"""
