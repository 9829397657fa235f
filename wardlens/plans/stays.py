"""How patients stay: beds booked twice, and the chance to be still in hospital after some days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.operators import one_per_id
from wardlens.sources import Tables

#: Days in which stays of one bed meet; a bed with very many stays is spread over its blocks.
BLOCK_DAYS = 14


def bed_double_bookings(bed_stays: DataFrame) -> DataFrame:
    """Bed stays that began while other admissions held the same bed, with their number and the smallest of their ids.

    A stay holds its bed from start to end, the end not included, or for good if it has none.  It meets only stays that
    begin in a block of days it reaches into, and each beginning lies in one block, so every overlap is seen once.
    """
    rows = one_per_id(bed_stays.select("id", "admission_id", "ward_id", "bed_no", "start_time", "end_time"))
    rows = rows.where("ward_id IS NOT NULL AND bed_no IS NOT NULL AND (end_time IS NULL OR end_time > start_time)")
    block = lambda c: F.floor(F.unix_date(F.to_date(c)) / BLOCK_DAYS)
    last = bed_stays.select(F.max("start_time")).scalar()
    until = F.least(F.coalesce("end_time", last), last)
    held = rows.withColumn("block", F.explode(F.sequence(block("start_time"), block(until)))).alias("h")
    begun = rows.withColumn("block", block("start_time")).alias("b")
    same = [F.col(f"h.{c}") == F.col(f"b.{c}") for c in ("ward_id", "bed_no", "block")]
    holds = (F.col("h.start_time") <= F.col("b.start_time")) & (
        F.isnull("h.end_time") | (F.col("h.end_time") > F.col("b.start_time"))
    )
    met = begun.join(held, same[0] & same[1] & same[2] & holds & (F.col("h.admission_id") != F.col("b.admission_id")))
    columns = ["id", "admission_id", "ward_id", "bed_no", "start_time"]
    others = met.select(*[f"b.{c}" for c in columns], F.col("h.admission_id").alias("other")).distinct()
    return others.groupBy(*columns).agg(F.count("*").alias("held_by"), F.min("other").alias("other_admission_id"))


def length_of_stay_survival(admissions: DataFrame, discharges: DataFrame, as_of: str) -> DataFrame:
    """Kaplan–Meier estimate per department: the chance to be still in hospital after ``days`` days.

    Patients who have not left by ``as_of`` count among those at risk up to their present length of stay.  The estimate
    runs over counts per department and length, never over stays.
    """
    today = F.lit(as_of).cast("date")
    stays = one_per_id(admissions.select("id", "department_id", "admitted_at"))
    stays = stays.withColumn("begun", F.col("admitted_at").cast("date")).where(F.col("begun") <= today)
    left = discharges.groupBy(F.col("admission_id").alias("id")).agg(F.min("discharged_at").cast("date").alias("left_on"))
    ended = F.col("left_on") <= today
    days = F.date_diff(F.when(ended, F.col("left_on")).otherwise(today), "begun")
    counts = (
        stays.join(left, "id", "left")
        .groupBy("department_id", days.alias("days"))
        .agg(F.count("*").alias("stays"), F.count_if(ended).alias("discharged"))
        .where("days >= 0")
    )
    longest_first = Window.partitionBy("department_id").orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("stays").over(longest_first)).where("discharged > 0")
    so_far = Window.partitionBy("department_id").orderBy("days")
    still_in = F.product(1 - F.col("discharged") / F.col("at_risk")).over(so_far)
    return at_risk.select("department_id", "days", "at_risk", "discharged", still_in.alias("still_in"))


def bed_double_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    return bed_double_bookings(Tables(spark, root).bed_stays)


def length_of_stay_survival_job(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    t = Tables(spark, root)
    return length_of_stay_survival(t.inpatient_admissions, t.discharges, as_of)
