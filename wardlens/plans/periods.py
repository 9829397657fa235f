"""Distinct patients for any span of days, from stored daily summaries.

A patient who comes on several days counts once, so daily numbers cannot be
added.  Each day and department therefore keeps a sketch of its patients, and
the sketches of a span are merged.  With 2**14 registers the standard error
is 0.8 percent; small sets are counted almost exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources import Tables, work_dir
from wardlens.sources.sinks import write_table

REGISTERS_LOG2 = 14
SPANS = (("2023-01-01", "2024-12-31"), ("2023-02-27", "2023-03-05"), ("2024-06-15", "2024-06-15"))


def daily_patient_sketches(registrations: DataFrame) -> DataFrame:
    """One row per date and department and one per date for the whole hospital: a sketch of the patients who came.

    Repeated rows change nothing.  ``hospital_wide`` tells the hospital's row from one without a department.
    """
    days = registrations.where("reg_date IS NOT NULL")
    sketch = F.hll_sketch_agg("patient_id", F.lit(REGISTERS_LOG2)).alias("patients")
    return (
        days.rollup("reg_date", "department_id")
        .agg(sketch, F.grouping_id().alias("level"))
        .where("level = 1 OR (level = 0 AND department_id IS NOT NULL)")
        .select("reg_date", "department_id", (F.col("level") == 1).alias("hospital_wide"), "patients")
    )


def distinct_patients_any_period(sketches: DataFrame, spans: Sequence[tuple[str, str]]) -> DataFrame:
    """Estimated distinct patients per span (first and last day, both included) and department, NULL for the hospital."""
    asked = sketches.sparkSession.createDataFrame(list(spans), "first string, last string").distinct()
    asked = asked.select(F.to_date("first").alias("first_date"), F.to_date("last").alias("last_date"))
    inside = (F.col("reg_date") >= F.col("first_date")) & (F.col("reg_date") <= F.col("last_date"))
    merged = (
        sketches.join(F.broadcast(asked), inside)
        .groupBy("first_date", "last_date", "hospital_wide", "department_id")
        .agg(F.hll_union_agg("patients").alias("patients"))
    )
    return merged.select("first_date", "last_date", "department_id", F.hll_sketch_estimate("patients").alias("patients_est"))


def distinct_patients_any_period_job(
    spark: SparkSession, root: str, spans: Sequence[tuple[str, str]] = SPANS
) -> DataFrame:
    """Store the daily summaries, then answer ``spans`` from them."""
    sketches = daily_patient_sketches(Tables(spark, root).outpatient_registrations)
    return distinct_patients_any_period(write_table(sketches, work_dir(spark, "patient_sketches")), spans)
