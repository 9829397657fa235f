"""What happens to patients over time: episodes of care, repeated examinations, pathways through departments."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions import strip_white_space
from wardlens.operators import latest_version, one_per_id
from wardlens.plans.patients import patient_master_index
from wardlens.sources import Tables, work_dir
from wardlens.sources.sinks import write_table
from wardlens.vocabulary import BILL_PAID

#: Stands for the end of a stay that has none.
NEVER = dt.date(9999, 12, 31)


def visit_contacts(registrations: DataFrame, billing: DataFrame) -> DataFrame:
    """Outpatient visits as contacts (patient_id, start, end, visits, stays, cost), with what was paid for them."""
    paid = latest_version(billing.select("id", "updated_at", "registration_id", "total_amount", "status"))
    paid = paid.where(F.col("status") == BILL_PAID).groupBy("registration_id").agg(F.sum("total_amount").alias("cost"))
    visits = one_per_id(registrations.select("id", "patient_id", "reg_date")).where("patient_id IS NOT NULL")
    return visits.join(paid, visits.id == paid.registration_id, "left").select(
        "patient_id", F.col("reg_date").alias("start"), F.col("reg_date").alias("end"),
        F.lit(1).alias("visits"), F.lit(0).alias("stays"), "cost",
    )


def stay_contacts(admissions: DataFrame, discharges: DataFrame, charges: DataFrame) -> DataFrame:
    """Hospital stays as contacts like those of ``visit_contacts``, from admission to first discharge."""
    left = discharges.groupBy(F.col("admission_id").alias("id")).agg(F.min("discharged_at").cast("date").alias("left_on"))
    lines = one_per_id(charges.select("id", "admission_id", "amount"))
    charged = lines.groupBy(F.col("admission_id").alias("id")).agg(F.sum("amount").alias("cost"))
    stays = one_per_id(admissions.select("id", "patient_id", "admitted_at")).where("patient_id IS NOT NULL")
    start = F.col("admitted_at").cast("date")
    return stays.join(left, "id", "left").join(charged, "id", "left").select(
        "patient_id", start.alias("start"), F.greatest(F.coalesce("left_on", F.lit(NEVER)), start).alias("end"),
        F.lit(0).alias("visits"), F.lit(1).alias("stays"), "cost",
    )


def care_episodes(contacts: DataFrame, persons: DataFrame, gap_days: int = 30) -> DataFrame:
    """Episodes of care: contacts of one person, each at most ``gap_days`` days after the latest end of those before.

    ``persons`` (patient_id, person_id) names the person behind a patient record; a record that it lacks is a person of
    its own.  Contacts are first summed per person and day, so the windows run over days, however often someone comes.
    """
    known = contacts.join(persons.select("patient_id", "person_id"), "patient_id", "left")
    sums = [F.sum(c).alias(c) for c in ("visits", "stays", "cost")]
    days = known.groupBy(F.coalesce("person_id", "patient_id").alias("person_id"), "start").agg(F.max("end").alias("end"), *sums)
    so_far = Window.partitionBy("person_id").orderBy("start")
    before = F.max("end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.date_diff("start", before) > gap_days, F.lit(True)).cast("int")
    numbered = days.withColumn("opens", opens).withColumn("episode", F.sum("opens").over(so_far))
    episodes = numbered.groupBy("person_id", "episode").agg(F.min("start").alias("start_date"), F.max("end").alias("end"), *sums)
    return episodes.select(
        "person_id", "start_date", F.when(F.col("end") != NEVER, F.col("end")).alias("end_date"),
        "visits", "stays", F.coalesce("cost", F.lit(0)).cast("decimal(25,2)").alias("cost"),
    )


def repeat_examinations(examinations: DataFrame, registrations: DataFrame, days: int = 14) -> DataFrame:
    """Examinations made at most ``days`` times 24 hours after the patient's last one of the same type.

    Types are equal when they differ only in case or in white space at their ends.  The previous examination lies in the
    same block of ``days`` days or is the last of the block before, so a patient with very many examinations is spread
    over the blocks and one row per block is handed on.
    """
    patients = one_per_id(registrations.select("id", "patient_id")).where("patient_id IS NOT NULL")
    exams = one_per_id(examinations.select("id", "registration_id", "exam_type", "department_id", "is_abnormal", "exam_cost", "exam_time"))
    block = F.floor(F.unix_date(F.to_date("exam_time")) / days)
    rows = exams.join(patients.withColumnRenamed("id", "registration_id"), "registration_id").select(
        "patient_id", F.lower(strip_white_space("exam_type")).alias("type"), block.alias("block"),
        F.struct("exam_time", "id", "is_abnormal", "department_id").alias("exam"), "exam_cost", F.lit(False).alias("handed_on"),
    )
    last = rows.groupBy("patient_id", "type", "block").agg(F.max("exam").alias("exam"))
    last = last.withColumn("block", F.col("block") + 1).withColumn("handed_on", F.lit(True))
    order = Window.partitionBy("patient_id", "type", "block").orderBy("exam.exam_time", "exam.id")
    both = rows.unionByName(last, allowMissingColumns=True).withColumn("previous", F.lag("exam").over(order))
    soon = F.col("exam.exam_time") <= F.col("previous.exam_time") + F.make_dt_interval(F.lit(days))
    return both.where(~F.col("handed_on") & soon).select(
        "exam.id", "patient_id", F.col("previous.id").alias("previous_id"), F.col("previous.is_abnormal").alias("previous_abnormal"),
        (F.col("exam.department_id") == F.col("previous.department_id")).alias("same_department"), "exam_cost",
    )


def department_pathways(registrations: DataFrame, min_share: float | str = 0.01) -> DataFrame:
    """Orders of departments that at least ``min_share`` of the patients visited on dates each later than the one before.

    Other visits may lie between.  Visits of one date have no order: they form one set of the patient's sequence, and
    patterns that need two departments of one set are left out.
    """
    visits = registrations.where("patient_id IS NOT NULL AND department_id IS NOT NULL AND reg_date IS NOT NULL")
    dates = visits.groupBy("patient_id", "reg_date").agg(F.sort_array(F.collect_set("department_id")).alias("departments"))
    dated = F.sort_array(F.collect_list(F.struct("reg_date", "departments")))
    sequences = write_table(
        dates.groupBy("patient_id").agg(dated.alias("dated")).select(F.col("dated.departments").alias("sequence")),
        work_dir(registrations.sparkSession, "department_sequences"),
    )
    patients = sequences.count()
    least = max(1, math.ceil(Fraction(str(min_share)) * patients))
    # Half a patient less than the exact bound, so that rounding cannot move it.
    share = (least - 0.5) / max(patients, 1)
    found = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sequences)
    return found.where(F.forall("sequence", lambda s: F.size(s) == 1)).select(
        F.flatten("sequence").alias("pathway"), F.size("sequence").alias("length"),
        F.col("freq").alias("patients"), (F.col("freq") / F.lit(patients)).alias("support"),
    )


def care_episodes_job(spark: SparkSession, root: str, gap_days: int = 30) -> DataFrame:
    """Write the episodes table and return it."""
    t = Tables(spark, root)
    contacts = visit_contacts(t.outpatient_registrations, t.outpatient_billing).unionByName(
        stay_contacts(t.inpatient_admissions, t.discharges, t.inpatient_billing)
    )
    return write_table(care_episodes(contacts, patient_master_index(t.patients), gap_days), work_dir(spark, "care_episodes"))


def repeat_examinations_job(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    t = Tables(spark, root)
    return repeat_examinations(t.examinations, t.outpatient_registrations, days)


def department_pathways_job(spark: SparkSession, root: str, min_share: float | str = 0.01) -> DataFrame:
    return department_pathways(Tables(spark, root).outpatient_registrations, min_share)
