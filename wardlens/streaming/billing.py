"""Current state of every outpatient bill from the change log read as a stream.

Each micro-batch is reduced to the latest version per bill and stored as
batch ``<batch id>`` of a keyed table; the table's reader takes, per
bill, the version with the greatest ``updated_at`` across batches.  A
version arriving late or twice therefore never replaces a newer one, and
a batch replayed after a restart overwrites its own earlier copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import latest_version
from wardlens.sources import work_dir
from wardlens.sources.sinks import compact_upserted, read_upserted, upsert_log
from wardlens.streaming.common import read_change_stream, run_available, table_stream_source

BILL_COLUMNS = ["registration_id", "pay_method", "total_amount", "insurance_pay", "self_pay", "status"]


def start_billing_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    files: str = "*.parquet",
    compact_every: int = 50,
):
    """Start the stream from ``source`` into the keyed table at ``table``; runs until the input is drained.

    Every ``compact_every`` batches the table is folded into a snapshot.
    """
    changes = read_change_stream(spark, source, "outpatient_billing", max_files_per_trigger, files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_log(latest_version(batch, "id", "updated_at"), table, f"b{batch_id:012d}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_upserted(batch.sparkSession, table, "id", ["updated_at"], BILL_COLUMNS)

    return (
        changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def current_bills(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table: one row per bill, its latest version."""
    cols = ["id", *BILL_COLUMNS, "updated_at"]
    return read_upserted(spark, table, "id", ["updated_at"], BILL_COLUMNS).select(*cols)


def stream_billing_upsert_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Take in what is new since the last run with the same ``state`` folder (all, with a fresh one) and return the result."""
    base = state or work_dir(spark, "stream_billing_upsert")
    source, files = table_stream_source(spark, root, "outpatient_billing")
    run_available(start_billing_upsert(spark, source, f"{base}/table", f"{base}/checkpoint", files=files))
    return current_bills(spark, f"{base}/table")





CURRENT_BILLS_SQL = """
SELECT id, registration_id, pay_method, total_amount, insurance_pay, self_pay, status, updated_at
FROM (SELECT DISTINCT * FROM outpatient_billing)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""
