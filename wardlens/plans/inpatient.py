"""Inpatient reports and analyses: admissions, discharges, beds, charges, stays.

Discharges are attributed to the department of the admission they name;
that fact-to-fact join runs on pre-aggregated discharges where the
report allows it.  Stays (admission plus earliest discharge) feed the
census and readmission analyses, which avoid pairing every admission of
a patient with every other: readmission probes only the admissions that
fall into the 30-day buckets a stay's end can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardlens.functions import exact_mean, month_start, percent, round_half_up
from wardlens.operators import one_per_id, report_order
from wardlens.plans.common import department_names
from wardlens.sources import Tables
from wardlens.vocabulary import BED_FREE, BED_OCCUPIED, IN_HOSPITAL

SUM = DecimalType(24, 2)

INP_ADMIT_ORDER = (("admissions", "desc"),)
INP_DISCHARGE_ORDER = (("discharges", "desc"),)
INP_BED_ORDER = (("occupancy_pct", "desc"),)
INP_BILL_ORDER = (("total_amount", "desc"),)


def inp_admit(admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Admissions of any status per department name, source and condition."""
    adm = one_per_id(
        admissions.select("id", "department_id", "admission_source", "patient_condition", "deposit_amount")
    )
    per_key = adm.groupBy("department_id", "admission_source", "patient_condition").agg(
        F.count(F.lit(1)).alias("n"), F.sum("deposit_amount").alias("dep")
    )
    out = (
        per_key.join(department_names(departments), "department_id")
        .groupBy("department", "admission_source", "patient_condition")
        .agg(F.sum("n").cast("bigint").alias("admissions"), F.sum("dep").cast(SUM).alias("deposit_total"))
    )
    return report_order(out, *INP_ADMIT_ORDER)


def admission_departments(admissions: DataFrame) -> DataFrame:
    """``(admission_id, department_id)``, one row per admission id."""
    return one_per_id(admissions.select(F.col("id").alias("admission_id"), "department_id"), "admission_id")


def inp_discharge(discharges: DataFrame, admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Discharges per admitting department name and outcome: count, mean stay and cost, insurance."""
    dis = discharges.distinct()
    per_adm = dis.groupBy("admission_id", "discharge_condition").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("los_days").alias("los_sum"), F.count("los_days").alias("los_n"),
        F.sum("total_cost").alias("cost_sum"), F.count("total_cost").alias("cost_n"),
        F.sum("insurance_pay_amount").alias("ins"),
    )
    joined = per_adm.join(admission_departments(admissions), "admission_id").join(
        department_names(departments), "department_id"
    )
    g = joined.groupBy("department", "discharge_condition").agg(
        F.sum("n").cast("bigint").alias("discharges"),
        F.sum("los_sum").alias("los_sum"), F.sum("los_n").alias("los_n"),
        F.sum("cost_sum").alias("cost_sum"), F.sum("cost_n").alias("cost_n"),
        F.sum("ins").cast(SUM).alias("insurance_total"),
    )
    out = g.select(
        "department", "discharge_condition", "discharges",
        round_half_up(F.try_divide(F.col("los_sum").cast(DecimalType(20, 0)), F.col("los_n").cast(DecimalType(20, 0))), 1)
        .alias("avg_los_days"),
        round_half_up(F.try_divide(F.col("cost_sum").cast(SUM), F.col("cost_n").cast(DecimalType(20, 0))), 2).alias("avg_cost"),
        "insurance_total",
    )
    return report_order(out, *INP_DISCHARGE_ORDER)


def inp_bed(wards: DataFrame, beds: DataFrame, occupied: str = BED_OCCUPIED, free: str = BED_FREE) -> DataFrame:
    """Occupied and free beds per ward, and occupancy against declared capacity (%, 1 place)."""
    per_ward = beds.groupBy("ward_id").agg(
        F.count_if(F.col("status") == occupied).alias("occ"), F.count_if(F.col("status") == free).alias("fre")
    )
    g = (
        per_ward.join(wards.withColumnRenamed("id", "ward_id"), "ward_id")
        .groupBy(F.col("ward_name").alias("ward"), "ward_type", "bed_count")
        .agg(F.sum("occ").cast("bigint").alias("occupied"), F.sum("fre").cast("bigint").alias("free"))
    )
    out = g.withColumn("occupancy_pct", percent("occupied", "bed_count", 1))
    return report_order(out, *INP_BED_ORDER)


def inp_bill(charges: DataFrame) -> DataFrame:
    """Charge lines per item type: count, total, mean, insurance and self-paid sums."""
    lines = one_per_id(charges.select("id", "item_type", "amount", "insurance_pay", "self_pay"))
    out = lines.groupBy("item_type").agg(
        F.count(F.lit(1)).alias("charges"),
        F.sum("amount").cast(SUM).alias("total_amount"),
        exact_mean("amount", 2).alias("avg_amount"),
        F.sum("insurance_pay").cast(SUM).alias("insurance_pay"),
        F.sum("self_pay").cast(SUM).alias("self_pay"),
    )
    return report_order(out, *INP_BILL_ORDER)


def kpi_inpatients(admissions: DataFrame, in_hospital: str = IN_HOSPITAL) -> DataFrame:
    """Card: admissions whose stored status is in hospital."""
    # The status test reaches the Parquet scan; repeats of an id are
    # copies, so filtering before de-duplication keeps the same rows.
    adm = one_per_id(admissions.select("id", "status").where(F.col("status") == in_hospital))
    return adm.agg(F.count(F.lit(1)).cast("bigint").alias("value"))


def los_quantiles_approx(
    discharges: DataFrame, admissions: DataFrame, departments: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Estimated median and 90th percentile stay per admitting department.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches map-side, so a large department costs no more
    memory than a small one.  Rank error is at most stays / accuracy.
    """
    dis = discharges.where(F.col("los_days").isNotNull()).distinct().select("admission_id", "los_days")
    joined = dis.join(admission_departments(admissions), "admission_id").join(
        department_names(departments), "department_id"
    )
    q = F.percentile_approx("los_days", [0.5, 0.9], accuracy)
    return joined.groupBy("department").agg(F.count(F.lit(1)).alias("stays"), q.alias("q")).select(
        "department", "stays", F.col("q")[0].cast("int").alias("median_los"), F.col("q")[1].cast("int").alias("p90_los")
    )


def stays(admissions: DataFrame, discharges: DataFrame) -> DataFrame:
    """Admissions once per id with ``stay_end``: the earliest discharge naming them, else NULL."""
    ends = discharges.groupBy("admission_id").agg(F.min("discharged_at").alias("stay_end"))
    adm = one_per_id(admissions.select("id", "patient_id", "department_id", "admitted_at"))
    return adm.join(ends, adm["id"] == ends["admission_id"], "left").drop("admission_id")


def readmission_30d(
    admissions: DataFrame, discharges: DataFrame, departments: DataFrame, days: int = 30
) -> DataFrame:
    """Share of discharged stays followed by another admission of the patient within ``days``.

    Admissions fall into ``days``-wide blocks of calendar days; a stay's
    window [end, end + days] touches its own block and the next.  In its own
    block the latest admission decides, in the next the earliest.  Two of
    each are kept per patient and block, since one may be the stay itself,
    so a patient with many admissions costs no more than their number.
    """

    def slot(c):
        # Whole days since 1970-01-01, in blocks of ``days``: a window of
        # ``days`` days from a stay's end day reaches its block and the next.
        return F.floor(F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")) / days)

    s = stays(admissions, discharges).where(F.col("stay_end").isNotNull())
    probe = s.where(F.col("patient_id").isNotNull()).select(
        F.col("id").alias("stay_id"), "patient_id", "stay_end",
        F.posexplode(F.array(slot("stay_end"), slot("stay_end") + 1)).alias("ahead", "slot"),
    )
    others = one_per_id(admissions.select("id", "patient_id", "admitted_at")).where(F.col("patient_id").isNotNull())
    others = others.select(F.col("id").alias("next_id"), "patient_id", "admitted_at", slot("admitted_at").alias("slot"))

    def two(ahead: int, *order) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("patient_id", "slot").orderBy(*order, "next_id"))
        return others.withColumn("place", place).where("place <= 2").drop("place").withColumn("ahead", F.lit(ahead))

    later = two(0, F.desc("admitted_at")).unionByName(two(1, F.asc("admitted_at")))
    cond = (
        (probe["patient_id"] == later["patient_id"]) & (probe["slot"] == later["slot"]) & (probe["ahead"] == later["ahead"])
        & (later["next_id"] != probe["stay_id"])
        & (later["admitted_at"] >= probe["stay_end"])
        & (later["admitted_at"] <= probe["stay_end"] + F.expr(f"INTERVAL {days * 24} HOURS"))
    )
    readmitted = probe.join(later, cond, "left_semi").select("stay_id").distinct().withColumn("re", F.lit(1))
    flagged = s.join(readmitted, s["id"] == readmitted["stay_id"], "left")
    per_dept = flagged.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("re").alias("r")
    )
    g = per_dept.join(department_names(departments), "department_id").groupBy("department").agg(
        F.sum("n").cast("bigint").alias("discharged_stays"), F.sum("r").cast("bigint").alias("readmitted")
    )
    return g.withColumn("readmit_pct", percent("readmitted", "discharged_stays", 1))


def daily_inpatient_census(admissions: DataFrame, discharges: DataFrame) -> DataFrame:
    """Patients in hospital at the end of each day, per department.

    Each stay adds one on its admission day and removes one on its end
    day.  Deltas are summed per department and day, a running sum per
    department (one row per day, bounded by the calendar) gives the
    census at each change, and each value is expanded over the days until
    the next change.  No calendar is crossed with the departments.
    """
    s = stays(admissions, discharges).where(F.col("department_id").isNotNull())
    a_day = F.to_date("admitted_at")
    e_day = F.to_date("stay_end")
    counted = s.where(F.col("stay_end").isNull() | (e_day > a_day))
    deltas = counted.select("department_id", a_day.alias("day"), F.lit(1).alias("d")).unionByName(
        counted.where(F.col("stay_end").isNotNull()).select("department_id", e_day.alias("day"), F.lit(-1).alias("d"))
    )
    per_day = deltas.groupBy("department_id", "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("department_id").orderBy("day")
    last_day = F.greatest(
        admissions.select(F.max(F.to_date("admitted_at"))).scalar(),
        discharges.select(F.max(F.to_date("discharged_at"))).scalar(),
    )
    runs = per_day.select(
        "department_id", "day",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("in_hospital"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), last_day).alias("until"),
    ).where(F.col("in_hospital") > 0)
    return runs.select(
        F.explode(F.sequence("day", "until")).alias("stat_date"), "department_id",
        F.col("in_hospital").cast("bigint").alias("in_hospital"),
    )


def inpatient_cost_reconciliation(charges: DataFrame, discharges: DataFrame) -> DataFrame:
    """Per admission: itemised charges against the discharge record's total cost."""
    ch = one_per_id(charges.select("id", "admission_id", "amount")).groupBy("admission_id").agg(
        F.sum("amount").cast(SUM).alias("charges_total")
    )
    dis = discharges.distinct().groupBy("admission_id").agg(F.sum("total_cost").cast(SUM).alias("discharge_total"))
    out = ch.join(dis, "admission_id", "full")
    return out.select(
        "admission_id", "charges_total", "discharge_total",
        (F.col("discharge_total") - F.col("charges_total")).cast(DecimalType(25, 2)).alias("difference"),
    )


def bed_turnover(discharges: DataFrame, beds: DataFrame) -> DataFrame:
    """Discharges per bed by ward and month.

    ``discharges`` carries ``ward_id`` and ``discharged_at``; ``beds`` one
    row per bed with ``ward_id``.  turnover is discharges / beds, 2 places.
    """
    bed_counts = beds.groupBy("ward_id").agg(F.count(F.lit(1)).alias("beds"))
    per_month = discharges.groupBy("ward_id", month_start("discharged_at").alias("stat_month")).agg(
        F.count(F.lit(1)).alias("discharges")
    )
    out = per_month.join(bed_counts, "ward_id")
    turnover = round_half_up(
        F.try_divide(F.col("discharges").cast(DecimalType(20, 0)), F.col("beds").cast(DecimalType(20, 0))), 2
    )
    return out.select("ward_id", "stat_month", "beds", "discharges", turnover.alias("turnover"))


def inpatient_payer_mix(discharges: DataFrame, admissions: DataFrame, departments: DataFrame) -> DataFrame:
    """Insured share of inpatient cost per admitting department and month of discharge.

    Discharge rows (repeats once) are summed per admission and month
    before meeting the admissions, then per department name.
    insured_pct is 100 × insurance paid / total cost, 2 places.
    """
    per_adm = discharges.distinct().groupBy("admission_id", month_start("discharged_at").alias("discharge_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_cost").alias("cost"),
        F.sum(F.coalesce("insurance_pay_amount", F.lit(0))).alias("ins"),
    )
    g = (
        per_adm.join(admission_departments(admissions), "admission_id")
        .join(department_names(departments), "department_id")
        .groupBy("department", "discharge_month")
        .agg(F.sum("n").cast("bigint").alias("discharges"), F.sum("cost").cast(SUM).alias("total_cost"),
             F.sum("ins").cast(SUM).alias("insurance_paid"))
    )
    return g.withColumn("insured_pct", percent("insurance_paid", "total_cost", 2))


def late_charge_audit(charges: DataFrame, discharges: DataFrame) -> DataFrame:
    """Charge lines posted after their stay's discharge, per month of discharge.

    A stay ends at its earliest discharge; a line is late when
    ``charged_at`` is after that end.  Per discharge month: late lines,
    stays with late lines, their amount and the longest lag in calendar
    days.  Stay ends are one row per admission, so the join to the charge
    lines is keyed by an evenly spread admission id.
    """
    ends = discharges.groupBy("admission_id").agg(F.min("discharged_at").alias("stay_end"))
    lines = one_per_id(charges.select("id", "admission_id", "amount", "charged_at"))
    late = lines.join(ends, "admission_id").where(F.col("charged_at") > F.col("stay_end"))
    lag = F.datediff(F.to_date("charged_at"), F.to_date("stay_end"))
    return late.groupBy(month_start("stay_end").alias("discharge_month")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.count_distinct("admission_id").alias("stays"),
        F.sum("amount").cast(SUM).alias("late_amount"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


# Jobs over the tables under ``root``.

def late_charge_audit_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return late_charge_audit(t.inpatient_billing, t.discharges)


def inpatient_payer_mix_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inpatient_payer_mix(t.discharges, t.inpatient_admissions, t.departments)


def inp_admit_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inp_admit(t.inpatient_admissions, t.departments)


def inp_discharge_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inp_discharge(t.discharges, t.inpatient_admissions, t.departments)


def inp_bill_job(spark: SparkSession, root: str) -> DataFrame:
    return inp_bill(Tables(spark, root).inpatient_billing)


def kpi_inpatients_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi_inpatients(Tables(spark, root).inpatient_admissions)


def los_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return los_quantiles_approx(t.discharges, t.inpatient_admissions, t.departments)


def readmission_30d_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return readmission_30d(t.inpatient_admissions, t.discharges, t.departments)


def daily_inpatient_census_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_inpatient_census(t.inpatient_admissions, t.discharges)


def inpatient_cost_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inpatient_cost_reconciliation(t.inpatient_billing, t.discharges)


# Reference SQL (DuckDB dialect) used as independent checks.

INP_ADMIT_SQL = """
WITH a AS (SELECT DISTINCT id, department_id, admission_source, patient_condition, deposit_amount
           FROM inpatient_admissions)
SELECT d.dept_name AS department, admission_source, patient_condition, count(*) AS admissions,
       CAST(sum(deposit_amount) AS DECIMAL(24,2)) AS deposit_total
FROM a JOIN departments d ON a.department_id = d.id GROUP BY 1, 2, 3
"""

INP_DISCHARGE_SQL = """
WITH x AS (SELECT DISTINCT * FROM discharges),
a AS (SELECT DISTINCT id, department_id FROM inpatient_admissions),
g AS (SELECT d.dept_name AS department, x.discharge_condition, count(*) AS discharges,
             sum(x.los_days) AS ls, count(x.los_days) AS ln,
             CAST(sum(x.total_cost) * 100 AS HUGEINT) AS cs, count(x.total_cost) AS cn,
             CAST(sum(x.insurance_pay_amount) AS DECIMAL(24,2)) AS insurance_total
      FROM x JOIN a ON x.admission_id = a.id JOIN departments d ON a.department_id = d.id GROUP BY 1, 2)
SELECT department, discharge_condition, discharges,
       CAST(sign(ls) * ((2 * abs(ls) * 10 + ln) // nullif(2 * ln, 0)) / 10 AS DECIMAL(18,1)) AS avg_los_days,
       CAST(sign(cs) * ((2 * abs(cs) + cn) // nullif(2 * cn, 0)) / 100 AS DECIMAL(18,2)) AS avg_cost,
       insurance_total
FROM g
"""

INP_BILL_SQL = """
WITH l AS (SELECT DISTINCT id, item_type, amount, insurance_pay, self_pay FROM inpatient_billing),
g AS (SELECT item_type, count(*) AS charges, CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount,
             CAST(sum(amount) * 100 AS HUGEINT) AS s, count(amount) AS n,
             CAST(sum(insurance_pay) AS DECIMAL(24,2)) AS insurance_pay,
             CAST(sum(self_pay) AS DECIMAL(24,2)) AS self_pay
      FROM l GROUP BY 1)
SELECT item_type, charges, total_amount,
       CAST(sign(s) * ((2 * abs(s) + n) // nullif(2 * n, 0)) / 100 AS DECIMAL(18,2)) AS avg_amount,
       insurance_pay, self_pay
FROM g
"""

KPI_INPATIENTS_SQL = """
SELECT count(*) FILTER (WHERE status = '在院') AS value
FROM (SELECT DISTINCT id, status FROM inpatient_admissions)
"""

READMISSION_30D_SQL = """
WITH a AS (SELECT DISTINCT id, patient_id, department_id, admitted_at FROM inpatient_admissions),
e AS (SELECT admission_id, min(discharged_at) AS stay_end FROM discharges GROUP BY 1),
s AS (SELECT a.*, e.stay_end FROM a JOIN e ON a.id = e.admission_id),
f AS (SELECT s.*, EXISTS (SELECT 1 FROM a b WHERE b.patient_id = s.patient_id AND b.id <> s.id
                          AND b.admitted_at >= s.stay_end
                          AND b.admitted_at <= s.stay_end + INTERVAL 720 HOUR) AS re
      FROM s),
g AS (SELECT d.dept_name AS department, count(*) AS discharged_stays, count(*) FILTER (WHERE re) AS readmitted
      FROM f JOIN departments d ON f.department_id = d.id GROUP BY 1)
SELECT department, discharged_stays, readmitted,
       CAST(((2 * readmitted * 1000 + discharged_stays) // (2 * discharged_stays)) / 10 AS DECIMAL(18,1))
         AS readmit_pct
FROM g
"""

DAILY_INPATIENT_CENSUS_SQL = """
WITH a AS (SELECT DISTINCT id, department_id, admitted_at FROM inpatient_admissions),
e AS (SELECT admission_id, min(discharged_at) AS stay_end FROM discharges GROUP BY 1),
s AS (SELECT a.*, e.stay_end FROM a LEFT JOIN e ON a.id = e.admission_id WHERE a.department_id IS NOT NULL),
b AS (SELECT (SELECT min(CAST(admitted_at AS DATE)) FROM inpatient_admissions) AS lo,
             greatest((SELECT max(CAST(admitted_at AS DATE)) FROM inpatient_admissions),
                      (SELECT max(CAST(discharged_at AS DATE)) FROM discharges)) AS hi),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS stat_date FROM b)
SELECT days.stat_date, s.department_id, count(*) AS in_hospital
FROM days JOIN s ON s.admitted_at < CAST(days.stat_date + 1 AS TIMESTAMP)
                AND (s.stay_end IS NULL OR s.stay_end >= CAST(days.stat_date + 1 AS TIMESTAMP))
GROUP BY 1, 2
"""

INPATIENT_COST_RECONCILIATION_SQL = """
WITH c AS (SELECT admission_id, CAST(sum(amount) AS DECIMAL(24,2)) AS charges_total
           FROM (SELECT DISTINCT id, admission_id, amount FROM inpatient_billing) GROUP BY 1),
d AS (SELECT admission_id, CAST(sum(total_cost) AS DECIMAL(24,2)) AS discharge_total
      FROM (SELECT DISTINCT * FROM discharges) GROUP BY 1)
SELECT coalesce(c.admission_id, d.admission_id) AS admission_id, charges_total, discharge_total,
       CAST(discharge_total - charges_total AS DECIMAL(25,2)) AS difference
FROM c FULL JOIN d ON c.admission_id = d.admission_id
"""

INPATIENT_PAYER_MIX_SQL = """
WITH x AS (SELECT DISTINCT * FROM discharges),
a AS (SELECT DISTINCT id, department_id FROM inpatient_admissions),
g AS (SELECT d.dept_name AS department, CAST(date_trunc('month', x.discharged_at) AS DATE) AS discharge_month,
             count(*) AS discharges, CAST(sum(x.total_cost) AS DECIMAL(24,2)) AS total_cost,
             CAST(sum(coalesce(x.insurance_pay_amount, 0)) AS DECIMAL(24,2)) AS insurance_paid
      FROM x JOIN a ON x.admission_id = a.id JOIN departments d ON a.department_id = d.id GROUP BY 1, 2),
y AS (SELECT g.*, CAST(insurance_paid * 100 AS HUGEINT) * 10000 AS n, CAST(total_cost * 100 AS HUGEINT) AS dd FROM g)
SELECT department, discharge_month, discharges, total_cost, insurance_paid,
       CAST(sign(n) * sign(dd) * ((2 * abs(n) + abs(dd)) // nullif(2 * abs(dd), 0)) / 100 AS DECIMAL(18,2)) AS insured_pct
FROM y
"""

LATE_CHARGE_AUDIT_SQL = """
WITH e AS (SELECT admission_id, min(discharged_at) AS stay_end FROM discharges GROUP BY 1),
l AS (SELECT DISTINCT id, admission_id, amount, charged_at FROM inpatient_billing),
x AS (SELECT l.*, e.stay_end FROM l JOIN e ON l.admission_id = e.admission_id WHERE l.charged_at > e.stay_end)
SELECT CAST(date_trunc('month', stay_end) AS DATE) AS discharge_month, count(*) AS late_lines,
       count(DISTINCT admission_id) AS stays, CAST(sum(amount) AS DECIMAL(24,2)) AS late_amount,
       CAST(max(CAST(charged_at AS DATE) - CAST(stay_end AS DATE)) AS INTEGER) AS max_lag_days
FROM x GROUP BY 1
"""
