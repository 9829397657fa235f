"""Hospital stays for research, without names and with groups large enough to hide in.

Codes and date shifts are keyed digests (HMAC-SHA256) of the person's id: without the secret nobody can compute them,
and the same secret gives the same ones again.  The secret stays inside a function shipped to the tasks, so it shows in no
query plan.
"""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import one_per_id
from wardlens.plans.patients import patient_master_index
from wardlens.sources import Tables, work_dir
from wardlens.sources.sinks import write_table

MAX_SHIFT_DAYS = 180
SECRET_SETTING = "spark.wardlens.release.secret"


def person_code(secret: str) -> Callable[[str], Column]:
    """A function from a column of person ids to structs (code, shift_days); the shift is never 0."""

    def coded(ids: pd.Series) -> pd.DataFrame:
        digest = lambda kind, i: hmac.new(secret.encode(), f"{kind}:{i}".encode(), "sha256")
        steps = [int.from_bytes(digest("shift", i).digest()[:8]) % (2 * MAX_SHIFT_DAYS) - MAX_SHIFT_DAYS for i in ids]
        return pd.DataFrame({
            "code": [digest("code", i).hexdigest() for i in ids],
            "shift_days": [s if s < 0 else s + 1 for s in steps],
        })

    return F.pandas_udf(coded, "code string, shift_days int")


def large_groups(stays: DataFrame, columns: list[str], k: int) -> DataFrame:
    """The values of ``columns`` that the stays of at least ``k`` persons share; NULLs equal each other."""
    return stays.select(*columns, "person_id").distinct().groupBy(*columns).count().where(F.col("count") >= k).drop("count")


def marked_in(stays: DataFrame, groups: DataFrame, mark: str) -> DataFrame:
    """``stays`` with a column ``mark``: whether their values are among ``groups``."""
    g = groups.withColumn(mark, F.lit(True)).alias("g")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"g.{c}")) for c in groups.columns]
    found = stays.alias("s").join(g, same, "left")
    return found.select("s.*", F.coalesce(f"g.{mark}", F.lit(False)).alias(mark))


def stays_to_release(patients: DataFrame, persons: DataFrame, admissions: DataFrame, discharges: DataFrame, k: int = 5) -> DataFrame:
    """Every stay of a known patient, with ``released`` and ``lost_department``.

    A department is removed where fewer than ``k`` persons share it with gender and age band.  Stays that even then look
    like those of fewer than ``k`` persons are not released.
    """
    stays = one_per_id(admissions.select("id", "patient_id", "department_id", "patient_condition", "admitted_at"))
    left = discharges.groupBy(F.col("admission_id").alias("id")).agg(F.min("discharged_at").cast("date").alias("left_on"))
    known = patients.select(F.col("id").alias("patient_id"), "gender", "birth_date").join(persons, "patient_id")
    day = F.col("admitted_at").cast("date")
    month_day = lambda c: F.month(c) * 100 + F.dayofmonth(c)
    age = F.year(day) - F.year("birth_date") - (month_day(day) < month_day("birth_date")).cast("int")
    stays = stays.join(known, "patient_id").join(left, "id", "left").select(
        "person_id", "gender", F.when(age >= 0, F.floor(age / 10) * 10).cast("int").alias("age_band"), "department_id",
        "patient_condition", day.alias("admitted_on"), F.date_diff("left_on", day).alias("los_days"),
    )
    looks = ["gender", "age_band", "department_id"]
    stays = marked_in(stays, large_groups(stays, looks, k), "common")
    lost = ~F.col("common") & F.col("department_id").isNotNull()
    stays = stays.withColumn("lost_department", lost).withColumn("department_id", F.when(F.col("common"), F.col("department_id")))
    return marked_in(stays.drop("common"), large_groups(stays, looks, k), "released")


def research_release(stays: DataFrame, secret: str, path: str) -> DataFrame:
    """Write what ``stays_to_release`` gave under ``path``: the release in ``stays``, the number of stays left out and of
    released stays without their department in ``report``.  Returns the release."""
    seen = Observation()
    counts = [
        F.count("*").alias("stays"),
        F.count_if(~F.col("released")).alias("left_out"),
        F.count_if(F.col("released") & F.col("lost_department")).alias("lost_department"),
    ]
    coded = stays.observe(seen, *counts).where("released").withColumn("person", person_code(secret)("person_id"))
    release = coded.select(
        F.col("person.code").alias("person_code"), "gender", "age_band", "department_id", "patient_condition",
        F.date_add("admitted_on", F.col("person.shift_days")).alias("admitted_on"), "los_days",
    )
    written = write_table(release, f"{path}/stays")
    report = stays.sparkSession.createDataFrame([seen.get], "stays long, left_out long, lost_department long")
    report.write.json(f"{path}/report")
    return written


def research_release_job(spark: SparkSession, root: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Release the stays under ``root``.

    Without ``secret`` the session's ``spark.wardlens.release.secret`` counts; without that, a random one is drawn, and
    the codes match no other release.
    """
    t = Tables(spark, root)
    persons = write_table(patient_master_index(t.patients).select("patient_id", "person_id"), work_dir(spark, "persons"))
    stays = stays_to_release(t.patients, persons, t.inpatient_admissions, t.discharges, k)
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return research_release(stays, secret, work_dir(spark, "research_release"))
