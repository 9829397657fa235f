"""Alerts for quality readings stored as breach or warning.

Readings are filtered on the stored status first (so the
de-duplication state only holds alerting ids), de-duplicated by id
across batches, and appended to Parquet through Spark's file sink,
whose commit log makes each alert appear exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources import work_dir
from wardlens.streaming.common import read_change_stream, run_available, table_stream_source
from wardlens.vocabulary import STATUS_BREACH, STATUS_WARNING

ALERT_COLUMNS = ["id", "department_id", "metric_name", "metric_value", "status", "stat_date", "recorded_at", "lateness_days"]


def quality_alerts(readings: DataFrame, statuses=(STATUS_BREACH, STATUS_WARNING)) -> DataFrame:
    """Alert rows (batch or stream): one per reading id with an alerting stored status."""
    alerting = readings.where(F.col("status").isin(*statuses)).dropDuplicates(["id"])
    lateness = F.datediff(F.to_date("recorded_at"), "stat_date").cast("int")
    return alerting.select(*ALERT_COLUMNS[:-1], lateness.alias("lateness_days"))


def start_quality_alerts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None, files: str = "*.parquet"
):
    readings = read_change_stream(spark, source, "quality_metrics", max_files_per_trigger, files)
    return (
        quality_alerts(readings).writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
    )


def stream_quality_alerts_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Take in what is new since the last run with the same ``state`` folder (all, with a fresh one) and return the result."""
    base = state or work_dir(spark, "stream_quality_alerts")
    source, files = table_stream_source(spark, root, "quality_metrics")
    run_available(start_quality_alerts(spark, source, f"{base}/alerts", f"{base}/checkpoint", files=files))
    return spark.read.parquet(f"{base}/alerts")


QUALITY_ALERTS_SQL = """
SELECT DISTINCT id, department_id, metric_name, metric_value, status, stat_date, recorded_at,
       CAST(CAST(recorded_at AS DATE) - stat_date AS INTEGER) AS lateness_days
FROM quality_metrics WHERE status IN ('超标', '预警')
"""
