"""Running totals from streams: registrations per visit day and department, charges per stay.

Repeated ids are dropped by a streaming de-duplication whose state
remembers every id seen, so a repeat counts once even when it arrives
in a later batch.  Totals are a streaming aggregation in update mode:
each batch emits the groups it changed with their new totals, stored as
batch ``<batch id>`` of a keyed table; the reader keeps, per group, the
row of the latest batch.  Late entries simply update their group.

At cluster scale the de-duplication state grows with the number of
ids; run these jobs with the RocksDB state store provider so the state
lives on local disk and in the checkpoint rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wardlens.sources import work_dir
from wardlens.sources.sinks import compact_upserted, read_upserted, upsert_log
from wardlens.streaming.common import read_change_stream, run_available, table_stream_source

SUM = DecimalType(24, 2)


def _start_keyed(totals: DataFrame, table: str, checkpoint: str, keys: list[str], compact_every: int = 50):
    def store(batch: DataFrame, batch_id: int) -> None:
        upsert_log(batch.withColumn("_batch", F.lit(batch_id)), table, f"b{batch_id:012d}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_upserted(batch.sparkSession, table, keys, ["_batch"])

    return (
        totals.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def start_registration_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    files: str = "*.parquet",
    compact_every: int = 50,
):
    regs = read_change_stream(spark, source, "outpatient_registrations", max_files_per_trigger, files)
    totals = (
        regs.select("id", "reg_date", "department_id", "reg_fee").dropDuplicates(["id"])
        .groupBy("reg_date", "department_id")
        .agg(F.count(F.lit(1)).alias("registrations"), F.sum("reg_fee").cast(SUM).alias("fee_total"))
    )
    return _start_keyed(totals, table, checkpoint, ["reg_date", "department_id"], compact_every)


def registration_counts(spark: SparkSession, table: str) -> DataFrame:
    rows = read_upserted(spark, table, ["reg_date", "department_id"], ["_batch"], ["registrations", "fee_total"])
    return rows.select("reg_date", "department_id", "registrations", "fee_total")


def start_inpatient_charges(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    files: str = "*.parquet",
    compact_every: int = 50,
):
    lines = read_change_stream(spark, source, "inpatient_billing", max_files_per_trigger, files)
    totals = (
        lines.select("id", "admission_id", "amount", "charged_at").dropDuplicates(["id"])
        .groupBy("admission_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(SUM).alias("total_amount"),
             F.max("charged_at").alias("last_charged_at"))
    )
    return _start_keyed(totals, table, checkpoint, ["admission_id"], compact_every)


def inpatient_charges(spark: SparkSession, table: str) -> DataFrame:
    rows = read_upserted(spark, table, "admission_id", ["_batch"], ["lines", "total_amount", "last_charged_at"])
    return rows.select("admission_id", "lines", "total_amount", "last_charged_at")


def stream_registration_counts_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Take in what is new since the last run with the same ``state`` folder (all, with a fresh one) and return the result."""
    base = state or work_dir(spark, "stream_registration_counts")
    source, files = table_stream_source(spark, root, "outpatient_registrations")
    run_available(start_registration_counts(spark, source, f"{base}/table", f"{base}/checkpoint", files=files))
    return registration_counts(spark, f"{base}/table")


def stream_inpatient_charges_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Take in what is new since the last run with the same ``state`` folder (all, with a fresh one) and return the result."""
    base = state or work_dir(spark, "stream_inpatient_charges")
    source, files = table_stream_source(spark, root, "inpatient_billing")
    run_available(start_inpatient_charges(spark, source, f"{base}/table", f"{base}/checkpoint", files=files))
    return inpatient_charges(spark, f"{base}/table")


REGISTRATION_COUNTS_SQL = """
SELECT reg_date, department_id, count(*) AS registrations, CAST(sum(reg_fee) AS DECIMAL(24,2)) AS fee_total
FROM (SELECT DISTINCT id, reg_date, department_id, reg_fee FROM outpatient_registrations) GROUP BY 1, 2
"""

INPATIENT_CHARGES_SQL = """
SELECT admission_id, count(*) AS lines, CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount,
       max(charged_at) AS last_charged_at
FROM (SELECT DISTINCT id, admission_id, amount, charged_at FROM inpatient_billing) GROUP BY 1
"""
