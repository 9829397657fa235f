"""Hot keys: one department with a third of the registrations, one patient with a third of the admissions.

The rows are made up for the test.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wardlens.plans import inpatient, outpatient
from wardlens.sources import Tables


def build(spark, folder):
    n = 30000
    ids = spark.range(n)
    regs = ids.select(
        F.col("id"),
        (F.col("id") % 997).alias("patient_id"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 60).cast("int")).alias("reg_date"),
        F.when(F.col("id") % 3 == 0, F.lit(13)).otherwise(F.col("id") % 40).cast("long").alias("department_id"),
        (F.col("id") % 50).alias("doctor_id"),
        F.when(F.col("id") % 2 == 0, F.lit("普通")).otherwise(F.lit("专家")).alias("reg_type"),
        F.lit(D("10.00")).cast("decimal(14,2)").alias("reg_fee"),
        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("created_at"),
    )
    regs.unionAll(regs.where(F.col("id") % 50 == 0)).repartition(16).write.parquet(f"{folder}/outpatient_registrations.parquet")
    spark.range(40).select(F.col("id"), F.concat(F.lit("科"), F.col("id").cast("string")).alias("dept_name"),
                           F.lit(None).cast("string").alias("dept_code")).write.parquet(f"{folder}/departments.parquet")
    spark.range(50).select(F.col("id"), F.concat(F.lit("医"), (F.col("id") % 20).cast("string")).alias("name")).write.parquet(
        f"{folder}/staff.parquet")
    adm = spark.range(3000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).cast("long").alias("patient_id"),
        (F.col("id") % 40).alias("department_id"),
        (F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz") + F.make_interval(hours=F.col("id").cast("int") * 5)).alias("admitted_at"),
        F.lit("已出院").alias("status"),
    )
    adm.write.parquet(f"{folder}/inpatient_admissions.parquet")
    adm.select(F.col("id").alias("admission_id"), (F.col("admitted_at") + F.make_interval(hours=F.lit(30))).alias("discharged_at"),
               F.lit(D("100.00")).cast("decimal(14,2)").alias("total_cost")).write.parquet(f"{folder}/discharges.parquet")


def test_hot_keys_give_exact_results(spark):
    folder = tempfile.mkdtemp(prefix="wardlens-skew-")
    build(spark, folder)
    t = Tables(spark, folder)
    con = duck(folder)
    assert_same(outpatient.opd_reg(t.outpatient_registrations, t.departments, t.staff), con, outpatient.OPD_REG_SQL)
    assert_same(inpatient.readmission_30d(t.inpatient_admissions, t.discharges, t.departments), con,
                inpatient.READMISSION_30D_SQL)
    plan = outpatient.opd_monthly_volume(t.outpatient_registrations)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_two_stage_top_k_equals_direct_ranking(spark):
    from wardlens.plans.pharmacy import top_drugs_per_department

    # Made-up lines: department 1 holds most medicines; amounts tie often.
    regs = spark.createDataFrame([(r, 1 if r < 80 else 2) for r in range(100)], "id long, department_id long")
    lines = spark.createDataFrame(
        [(i, i % 100, (i * 7) % 300, D(str((i * 13) % 17))) for i in range(5000)],
        "id long, registration_id long, medicine_id long, amount decimal(14,2)",
    )
    got = [tuple(r) for r in top_drugs_per_department(lines, regs, top=10, buckets=4).collect()]
    totals = {}
    for i in range(5000):
        dept = 1 if (i % 100) < 80 else 2
        key = (dept, (i * 7) % 300)
        amt, n = totals.get(key, (D(0), 0))
        totals[key] = (amt + D(str((i * 13) % 17)), n + 1)
    want = []
    for dept in (1, 2):
        ranked = sorted(((-a, m, a, n) for (d, m), (a, n) in totals.items() if d == dept))[:10]
        want += [(dept, k + 1, m, a, n) for k, (_, m, a, n) in enumerate(ranked)]
    assert sorted(got) == sorted(want)
