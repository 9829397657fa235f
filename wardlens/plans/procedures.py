"""Surgery, examination and equipment reports and analyses."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardlens.functions import percent, strip_white_space
from wardlens.operators import one_per_id, report_order
from wardlens.plans.common import department_names, staff_names
from wardlens.sources import Tables
from wardlens.vocabulary import ELECTIVE, EMERGENCY, FINDING_SEPARATOR, SURGERY_SUCCESS

SUM = DecimalType(24, 2)

SURG_RECORD_ORDER = (("surgery_cost", "desc"),)
EXAM_STAT_ORDER = (("exams", "desc"),)
EQUIP_STAT_ORDER = (("total_uses", "desc"),)


def surg_record(surgeries: DataFrame, departments: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per operation with department, surgeon and an emergency or elective label."""
    ops = one_per_id(
        surgeries.select(
            "id", "surgery_name", "surgery_type", "department_id", "surgeon_id", "anesthesia_type", "outcome",
            "surgery_cost", "is_emergency",
        )
    )
    rows = ops.join(department_names(departments), "department_id").join(
        staff_names(staff, "surgeon_id", "surgeon"), "surgeon_id"
    )
    urgency = F.when(F.col("is_emergency") == 1, F.lit(EMERGENCY)).otherwise(F.lit(ELECTIVE))
    out = rows.select(
        F.col("surgery_name").alias("surgery"), F.col("surgery_type").alias("surgery_grade"), "department",
        "surgeon", "anesthesia_type", "outcome", "surgery_cost", urgency.alias("urgency"),
    )
    return report_order(out, *SURG_RECORD_ORDER)


def exam_stat(examinations: DataFrame, departments: DataFrame, staff: DataFrame) -> DataFrame:
    """Examinations per type, department and ordering doctor: count, abnormal count and rate, cost."""
    ex = one_per_id(examinations.select("id", "exam_type", "department_id", "order_doctor_id", "is_abnormal", "exam_cost"))
    per_key = ex.groupBy("exam_type", "department_id", "order_doctor_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_abnormal") == 1).alias("ab"), F.sum("exam_cost").alias("c")
    )
    g = (
        per_key.join(department_names(departments), "department_id")
        .join(staff_names(staff, "order_doctor_id", "doctor"), "order_doctor_id")
        .groupBy("exam_type", "department", "doctor")
        .agg(F.sum("n").cast("bigint").alias("exams"), F.sum("ab").cast("bigint").alias("abnormal"),
             F.sum("c").cast(SUM).alias("total_cost"))
    )
    out = g.select("exam_type", "department", "doctor", "exams", "abnormal",
                   percent("abnormal", "exams", 1).alias("abnormal_pct"), "total_cost")
    return report_order(out, *EXAM_STAT_ORDER)


def equip_stat(usage: DataFrame, departments: DataFrame) -> DataFrame:
    """Equipment use per device, type and department: usage rows, hours, uses and breakdowns."""
    per_key = usage.groupBy("equipment_name", "equipment_type", "department_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("usage_hours").alias("h"), F.sum("usage_count").alias("u"),
        F.count_if(F.col("is_breakdown") == 1).alias("b"),
    )
    out = (
        per_key.join(department_names(departments), "department_id")
        .groupBy(F.col("equipment_name").alias("equipment"), "equipment_type", "department")
        .agg(F.sum("n").cast("bigint").alias("usage_days"), F.sum("h").cast(SUM).alias("total_hours"),
             F.sum("u").cast("bigint").alias("total_uses"), F.sum("b").cast("bigint").alias("breakdowns"))
    )
    return report_order(out, *EQUIP_STAT_ORDER)


def surgery_success_rate(surgeries: DataFrame, departments: DataFrame, success: str = SURGERY_SUCCESS) -> DataFrame:
    """Share of operations with a successful outcome per department name."""
    ops = one_per_id(surgeries.select("id", "department_id", "outcome"))
    per = ops.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == success).alias("s")
    )
    g = per.join(department_names(departments), "department_id").groupBy("department").agg(
        F.sum("n").cast("bigint").alias("operations"), F.sum("s").cast("bigint").alias("successes")
    )
    return g.withColumn("success_pct", percent("successes", "operations", 1))


def equipment_failure_rate(usage: DataFrame) -> DataFrame:
    """Breakdown share of usage rows per device."""
    g = usage.groupBy(F.col("equipment_name").alias("equipment")).agg(
        F.count(F.lit(1)).alias("usage_rows"), F.count_if(F.col("is_breakdown") == 1).alias("breakdowns")
    )
    return g.withColumn("failure_pct", percent("breakdowns", "usage_rows", 1))


def exam_abnormal_by_age(examinations: DataFrame) -> DataFrame:
    """Abnormal share per examination type and ten-year age band."""
    ex = one_per_id(examinations.select("id", "exam_type", "patient_age", "is_abnormal")).where(
        F.col("is_abnormal").isNotNull()
    )
    band = (F.floor(F.col("patient_age") / 10) * 10).cast("int")
    g = ex.groupBy("exam_type", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("exams"), F.count_if(F.col("is_abnormal") == 1).alias("abnormal")
    )
    return g.withColumn("abnormal_pct", percent("abnormal", "exams", 1))


def exam_finding_frequency(examinations: DataFrame, separator: str = FINDING_SEPARATOR) -> DataFrame:
    """How often each finding phrase appears in report texts, per examination type.

    Texts are split JVM-side on the separator over their whole length and
    only the short (id, type, finding) triples are shuffled: their
    ``distinct`` both removes repeated examination rows and counts a
    finding once per examination however often it repeats, so the long
    texts themselves never cross a shuffle.
    """
    ex = examinations.select("id", "exam_type", "result_text").where(F.col("result_text").isNotNull())
    totals = ex.groupBy("exam_type").agg(F.count_distinct("id").alias("texts"))
    pieces = ex.select("id", "exam_type", F.explode(F.split("result_text", separator, -1)).alias("p"))
    findings = pieces.select("id", "exam_type", strip_white_space("p").alias("finding")).where(F.col("finding") != "")
    per = findings.distinct().groupBy("exam_type", "finding").agg(F.count(F.lit(1)).alias("exams"))
    out = per.join(totals, per["exam_type"].eqNullSafe(totals["exam_type"])).drop(totals["exam_type"])
    return out.select("exam_type", "finding", "exams", percent("exams", "texts", 2).alias("share_pct"))


def predict_exam_abnormal(examinations: DataFrame, train_year: int = 2023, score_year: int = 2024) -> DataFrame:
    """Train on one year's examinations, return ``(id, p_abnormal)`` for the next year's.

    A Spark ML pipeline: exam type and ten-year age band one-hot
    encoded, log cost and a missing-age flag, then logistic regression,
    whose probabilities stay calibrated to the training share.  The
    verdict and the report text (which restates it) are not features.
    """
    ex = one_per_id(
        examinations.select("id", "exam_type", "department_id", "patient_age", "is_abnormal", "exam_cost", "exam_time")
    )
    feats = ex.select(
        "id", "is_abnormal", F.year("exam_time").alias("year"),
        F.coalesce("exam_type", F.lit("?")).alias("exam_type"),
        F.coalesce((F.floor(F.col("patient_age") / 10) * 10).cast("string"), F.lit("?")).alias("age_band"),
        F.coalesce(F.col("department_id").cast("string"), F.lit("?")).alias("dept"),
        F.log1p(F.greatest(F.coalesce(F.col("exam_cost").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_cost"),
        F.when(F.col("patient_age").isNull(), 1.0).otherwise(0.0).alias("age_missing"),
    )
    train = feats.where((F.col("year") == train_year) & F.col("is_abnormal").isNotNull()).withColumn(
        "label", (F.col("is_abnormal") == 1).cast("double")
    )
    cats = ["exam_type", "age_band", "dept"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["log_cost", "age_missing"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(feats.where(F.col("year") == score_year))
    return scored.select("id", vector_to_array("probability")[1].cast("double").alias("p_abnormal"))


def surgery_monthly_volume(surgeries: DataFrame, departments: DataFrame, success: str = SURGERY_SUCCESS) -> DataFrame:
    """Operations per department name and month: count, emergency and success shares, cost."""
    ops = one_per_id(surgeries.select("id", "department_id", "surgery_date", "is_emergency", "outcome", "surgery_cost"))
    per = ops.groupBy("department_id", F.trunc("surgery_date", "month").alias("surgery_month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_emergency") == 1).alias("e"),
        F.count_if(F.col("outcome") == success).alias("s"), F.sum("surgery_cost").alias("c"),
    )
    g = per.join(department_names(departments), "department_id").groupBy("department", "surgery_month").agg(
        F.sum("n").cast("bigint").alias("operations"), F.sum("e").cast("bigint").alias("emergencies"),
        F.sum("s").cast("bigint").alias("successes"), F.sum("c").cast(SUM).alias("total_cost"),
    )
    return g.select(
        "department", "surgery_month", "operations", "emergencies",
        percent("emergencies", "operations", 1).alias("emergency_pct"), "successes",
        percent("successes", "operations", 1).alias("success_pct"), "total_cost",
    )


# Jobs over the tables under ``root``.

def surgery_monthly_volume_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return surgery_monthly_volume(t.surgeries, t.departments)


def surg_record_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return surg_record(t.surgeries, t.departments, t.staff)


def exam_stat_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exam_stat(t.examinations, t.departments, t.staff)


def surgery_success_rate_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return surgery_success_rate(t.surgeries, t.departments)


def exam_abnormal_by_age_job(spark: SparkSession, root: str) -> DataFrame:
    return exam_abnormal_by_age(Tables(spark, root).examinations)


def exam_finding_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return exam_finding_frequency(Tables(spark, root).examinations)


def predict_exam_abnormal_job(spark: SparkSession, root: str) -> DataFrame:
    return predict_exam_abnormal(Tables(spark, root).examinations)


# Reference SQL (DuckDB dialect) used as independent checks.

SURG_RECORD_SQL = """
SELECT s.surgery_name AS surgery, s.surgery_type AS surgery_grade, d.dept_name AS department, st.name AS surgeon,
       s.anesthesia_type, s.outcome, s.surgery_cost,
       CASE WHEN s.is_emergency = 1 THEN '急诊' ELSE '择期' END AS urgency
FROM (SELECT DISTINCT * FROM surgeries) s JOIN departments d ON s.department_id = d.id
JOIN staff st ON s.surgeon_id = st.id
"""

EXAM_STAT_SQL = """
WITH e AS (SELECT DISTINCT id, exam_type, department_id, order_doctor_id, is_abnormal, exam_cost FROM examinations),
g AS (SELECT e.exam_type, d.dept_name AS department, s.name AS doctor, count(*) AS exams,
             count(*) FILTER (WHERE is_abnormal = 1) AS abnormal, CAST(sum(exam_cost) AS DECIMAL(24,2)) AS total_cost
      FROM e JOIN departments d ON e.department_id = d.id JOIN staff s ON e.order_doctor_id = s.id GROUP BY 1, 2, 3)
SELECT exam_type, department, doctor, exams, abnormal,
       CAST(((2 * abnormal * 1000 + exams) // (2 * exams)) / 10 AS DECIMAL(18,1)) AS abnormal_pct, total_cost
FROM g
"""

SURGERY_SUCCESS_RATE_SQL = """
WITH s AS (SELECT DISTINCT id, department_id, outcome FROM surgeries),
g AS (SELECT d.dept_name AS department, count(*) AS operations, count(*) FILTER (WHERE outcome = '成功') AS successes
      FROM s JOIN departments d ON s.department_id = d.id GROUP BY 1)
SELECT department, operations, successes,
       CAST(((2 * successes * 1000 + operations) // (2 * operations)) / 10 AS DECIMAL(18,1)) AS success_pct
FROM g
"""

EXAM_ABNORMAL_BY_AGE_SQL = """
WITH e AS (SELECT DISTINCT id, exam_type, patient_age, is_abnormal FROM examinations WHERE is_abnormal IS NOT NULL),
g AS (SELECT exam_type, CAST(floor(patient_age / 10) * 10 AS INTEGER) AS age_band, count(*) AS exams,
             count(*) FILTER (WHERE is_abnormal = 1) AS abnormal FROM e GROUP BY 1, 2)
SELECT exam_type, age_band, exams, abnormal,
       CAST(((2 * abnormal * 1000 + exams) // (2 * exams)) / 10 AS DECIMAL(18,1)) AS abnormal_pct
FROM g
"""

EXAM_FINDING_FREQUENCY_SQL = """
WITH e AS (SELECT DISTINCT id, exam_type, result_text FROM examinations WHERE result_text IS NOT NULL),
t AS (SELECT exam_type, count(*) AS texts FROM e GROUP BY 1),
p AS (SELECT DISTINCT id, exam_type,
             regexp_replace(unnest(string_split(result_text, '；')), '^[\\s\\x{3000}\\x{a0}]+|[\\s\\x{3000}\\x{a0}]+$', '', 'g')
               AS finding FROM e),
g AS (SELECT exam_type, finding, count(*) AS exams FROM p WHERE finding <> '' GROUP BY 1, 2)
SELECT g.exam_type, finding, exams,
       CAST(((2 * exams * 10000 + texts) // (2 * texts)) / 100 AS DECIMAL(18,2)) AS share_pct
FROM g JOIN t ON g.exam_type IS NOT DISTINCT FROM t.exam_type
"""

SURGERY_MONTHLY_VOLUME_SQL = """
WITH s AS (SELECT DISTINCT id, department_id, surgery_date, is_emergency, outcome, surgery_cost FROM surgeries),
g AS (SELECT d.dept_name AS department, CAST(date_trunc('month', surgery_date) AS DATE) AS surgery_month,
             count(*) AS operations, count(*) FILTER (WHERE is_emergency = 1) AS emergencies,
             count(*) FILTER (WHERE outcome = '成功') AS successes, CAST(sum(surgery_cost) AS DECIMAL(24,2)) AS total_cost
      FROM s JOIN departments d ON s.department_id = d.id GROUP BY 1, 2)
SELECT department, surgery_month, operations, emergencies,
       CAST(((2 * emergencies * 1000 + operations) // (2 * operations)) / 10 AS DECIMAL(18,1)) AS emergency_pct,
       successes, CAST(((2 * successes * 1000 + operations) // (2 * operations)) / 10 AS DECIMAL(18,1)) AS success_pct,
       total_cost
FROM g
"""
