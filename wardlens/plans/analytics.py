"""Patient, doctor and volume analyses over the activity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions import month_start
from wardlens.operators import one_per_id
from wardlens.sources import Tables, work_dir
from wardlens.sources.sinks import write_table


def patient_visit_summary(registrations: DataFrame, admissions: DataFrame) -> DataFrame:
    """One row per patient: visits, first and last visit, departments seen, admissions.

    Both sides are aggregated to one row per patient before they meet,
    so the full outer join is one-to-one and a frequent patient is just
    one more row.
    """
    regs = one_per_id(registrations.select("id", "patient_id", "reg_date", "department_id")).where(
        F.col("patient_id").isNotNull()
    )
    v = regs.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("visits"), F.min("reg_date").alias("first_visit"), F.max("reg_date").alias("last_visit"),
        F.count_distinct("department_id").alias("departments"),
    )
    a = (
        one_per_id(admissions.select("id", "patient_id")).where(F.col("patient_id").isNotNull())
        .groupBy("patient_id").agg(F.count(F.lit(1)).alias("admissions"))
    )
    out = v.join(a, "patient_id", "full")
    return out.select(
        "patient_id", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"), "first_visit", "last_visit",
        F.coalesce("departments", F.lit(0)).cast("bigint").alias("departments"),
        F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"),
    )


def doctor_monthly_workload(
    staff: DataFrame, registrations: DataFrame, examinations: DataFrame, surgeries: DataFrame
) -> DataFrame:
    """Per doctor and month: registrations seen, examinations ordered, operations performed."""
    facts = (
        one_per_id(registrations.select("id", "doctor_id", "reg_date"))
        .select("doctor_id", month_start("reg_date").alias("work_month"), F.lit(0).alias("k"))
        .unionByName(
            one_per_id(examinations.select("id", "order_doctor_id", "exam_time")).select(
                F.col("order_doctor_id").alias("doctor_id"), month_start("exam_time").alias("work_month"), F.lit(1).alias("k")
            )
        )
        .unionByName(
            one_per_id(surgeries.select("id", "surgeon_id", "surgery_date")).select(
                F.col("surgeon_id").alias("doctor_id"), month_start("surgery_date").alias("work_month"), F.lit(2).alias("k")
            )
        )
        .where(F.col("doctor_id").isNotNull())
    )
    g = facts.groupBy("doctor_id", "work_month").agg(
        F.count_if(F.col("k") == 0).alias("registrations"),
        F.count_if(F.col("k") == 1).alias("exams"),
        F.count_if(F.col("k") == 2).alias("surgeries"),
    )
    names = staff.select(F.col("id").alias("doctor_id"), "name")
    return g.join(names, "doctor_id").select("doctor_id", "name", "work_month", "registrations", "exams", "surgeries")


def daily_counts(registrations: DataFrame) -> DataFrame:
    """Registrations per department and date over the whole span, 0 on days without any.

    Registrations are counted once per (department, day), NULL
    departments included since they still define the span, and the
    counts are written under ``spark.checkpoint.dir``.  The span bounds
    and the calendar then come from that small stored table, so the
    registrations are read once.  Each department's calendar is generated
    from its own row (no cross join).
    """
    spark = registrations.sparkSession
    regs = one_per_id(registrations.select("id", "reg_date", "department_id"))
    counted = write_table(
        regs.groupBy("department_id", "reg_date").agg(F.count(F.lit(1)).alias("c")),
        work_dir(spark, "daily_counts"),
    )
    lo = counted.select(F.min("reg_date")).scalar()
    hi = counted.select(F.max("reg_date")).scalar()
    counts = counted.where(F.col("department_id").isNotNull())
    grid = counts.select("department_id").distinct().select("department_id", F.explode(F.sequence(lo, hi)).alias("reg_date"))
    return grid.join(counts, ["department_id", "reg_date"], "left").select(
        "department_id", "reg_date", F.coalesce("c", F.lit(0)).cast("bigint").alias("registrations")
    )


def registration_volume_anomalies(registrations: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Department days whose count departs by more than ``threshold`` SDs from the previous ``days`` days.

    The baseline is a sliding window over each department's own calendar
    (one row per day, so the window partition is bounded by the span).
    """
    c = daily_counts(registrations)
    w = Window.partitionBy("department_id").orderBy("reg_date").rowsBetween(-days, -1)
    x = F.col("registrations").cast("double")
    b = c.select(
        "department_id", "reg_date", "registrations",
        F.count(F.lit(1)).over(w).alias("n"), F.avg(x).over(w).alias("baseline_mean"),
        F.stddev_pop(x).over(w).alias("baseline_sd"),
    )
    z = (F.col("registrations") - F.col("baseline_mean")) / F.col("baseline_sd")
    return b.where(
        (F.col("n") == days) & (F.col("baseline_sd") > 0)
        & (F.abs(F.col("registrations") - F.col("baseline_mean")) > threshold * F.col("baseline_sd"))
    ).select("department_id", "reg_date", "registrations", "baseline_mean", "baseline_sd", z.alias("z"))


def forecast_daily_registrations(registrations: DataFrame, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Next ``horizon`` days of registrations per department: a seasonal weekday profile.

    Each future day is forecast as the mean count of the same weekday over
    the last ``weeks`` weeks of history (days without registrations count
    as 0), with a band of ±1.96 sample standard deviations floored at 0.
    """
    c = daily_counts(registrations)
    hi = c.select(F.max("reg_date")).scalar()
    recent = c.where(F.col("reg_date") > F.date_sub(hi, 7 * weeks))
    profile = recent.groupBy("department_id", F.dayofweek("reg_date").alias("dow")).agg(
        F.avg(F.col("registrations").cast("double")).alias("mean"),
        F.coalesce(F.stddev_samp(F.col("registrations").cast("double")), F.lit(0.0)).alias("sd"),
        F.count(F.lit(1)).alias("history_days"),
    )
    future = c.select("department_id").distinct().select(
        "department_id", F.explode(F.sequence(F.date_add(hi, 1), F.date_add(hi, horizon))).alias("forecast_date")
    )
    joined = future.join(profile, (future["department_id"] == profile["department_id"]) & (F.dayofweek("forecast_date") == profile["dow"]))
    return joined.select(
        future["department_id"], "forecast_date", F.col("mean").alias("registrations_forecast"),
        F.greatest(F.col("mean") - 1.96 * F.col("sd"), F.lit(0.0)).alias("lower"),
        (F.col("mean") + 1.96 * F.col("sd")).alias("upper"), "history_days",
    )


# Jobs over the tables under ``root``.

def patient_visit_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return patient_visit_summary(t.outpatient_registrations, t.inpatient_admissions)


def doctor_monthly_workload_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return doctor_monthly_workload(t.staff, t.outpatient_registrations, t.examinations, t.surgeries)


def registration_volume_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return registration_volume_anomalies(Tables(spark, root).outpatient_registrations)


def forecast_daily_registrations_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_daily_registrations(Tables(spark, root).outpatient_registrations)


# Reference SQL (DuckDB dialect) used as independent checks.

PATIENT_VISIT_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT id, patient_id, reg_date, department_id FROM outpatient_registrations WHERE patient_id IS NOT NULL),
v AS (SELECT patient_id, count(*) AS visits, min(reg_date) AS first_visit, max(reg_date) AS last_visit,
             count(DISTINCT department_id) AS departments FROM r GROUP BY 1),
a AS (SELECT patient_id, count(*) AS admissions
      FROM (SELECT DISTINCT id, patient_id FROM inpatient_admissions WHERE patient_id IS NOT NULL) GROUP BY 1)
SELECT coalesce(v.patient_id, a.patient_id) AS patient_id, coalesce(visits, 0) AS visits, first_visit, last_visit,
       coalesce(departments, 0) AS departments, coalesce(admissions, 0) AS admissions
FROM v FULL JOIN a ON v.patient_id = a.patient_id
"""

DOCTOR_MONTHLY_WORKLOAD_SQL = """
WITH f AS (
  SELECT doctor_id, CAST(date_trunc('month', reg_date) AS DATE) AS m, 0 AS k
  FROM (SELECT DISTINCT id, doctor_id, reg_date FROM outpatient_registrations)
  UNION ALL SELECT order_doctor_id, CAST(date_trunc('month', exam_time) AS DATE), 1
  FROM (SELECT DISTINCT id, order_doctor_id, exam_time FROM examinations)
  UNION ALL SELECT surgeon_id, CAST(date_trunc('month', surgery_date) AS DATE), 2
  FROM (SELECT DISTINCT id, surgeon_id, surgery_date FROM surgeries))
SELECT f.doctor_id, s.name, f.m AS work_month, count(*) FILTER (WHERE k = 0) AS registrations,
       count(*) FILTER (WHERE k = 1) AS exams, count(*) FILTER (WHERE k = 2) AS surgeries
FROM f JOIN staff s ON f.doctor_id = s.id GROUP BY 1, 2, 3
"""

REGISTRATION_VOLUME_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT id, reg_date, department_id FROM outpatient_registrations),
c AS (SELECT department_id, reg_date, count(*) AS c FROM r WHERE department_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT min(reg_date) AS lo, max(reg_date) AS hi FROM outpatient_registrations),
g AS (SELECT d.department_id, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS reg_date
      FROM (SELECT DISTINCT department_id FROM c) d, b),
x AS (SELECT g.department_id, g.reg_date, coalesce(c.c, 0) AS registrations
      FROM g LEFT JOIN c ON g.department_id = c.department_id AND g.reg_date = c.reg_date),
w AS (SELECT *, count(*) OVER p AS n, avg(registrations) OVER p AS baseline_mean,
             stddev_pop(registrations) OVER p AS baseline_sd
      FROM x WINDOW p AS (PARTITION BY department_id ORDER BY reg_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT department_id, reg_date, registrations, baseline_mean, baseline_sd,
       (registrations - baseline_mean) / baseline_sd AS z
FROM w WHERE n = 28 AND baseline_sd > 0 AND abs(registrations - baseline_mean) > 3 * baseline_sd
"""

FORECAST_DAILY_REGISTRATIONS_SQL = """
WITH r AS (SELECT DISTINCT id, reg_date, department_id FROM outpatient_registrations),
c AS (SELECT department_id, reg_date, count(*) AS c FROM r WHERE department_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT min(reg_date) AS lo, max(reg_date) AS hi FROM outpatient_registrations),
g AS (SELECT d.department_id, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS reg_date
      FROM (SELECT DISTINCT department_id FROM c) d, b),
x AS (SELECT g.department_id, g.reg_date, coalesce(c.c, 0) AS n
      FROM g LEFT JOIN c ON g.department_id = c.department_id AND g.reg_date = c.reg_date),
p AS (SELECT department_id, dayofweek(reg_date) AS dow, avg(n) AS mean, coalesce(stddev_samp(n), 0) AS sd,
             count(*) AS history_days
      FROM x, b WHERE x.reg_date > b.hi - 56 GROUP BY 1, 2),
f AS (SELECT d.department_id, CAST(unnest(generate_series(b.hi + 1, b.hi + 28, INTERVAL 1 DAY)) AS DATE) AS forecast_date
      FROM (SELECT DISTINCT department_id FROM c) d, b)
SELECT f.department_id, f.forecast_date, p.mean AS registrations_forecast, greatest(p.mean - 1.96 * p.sd, 0) AS lower,
       p.mean + 1.96 * p.sd AS upper, p.history_days
FROM f JOIN p ON f.department_id = p.department_id AND dayofweek(f.forecast_date) = p.dow
"""
