"""JSON export of reports, with a manifest of columns and row totals.

Each report is written by the executors as JSON records, one folder per
report, with NULL fields written as ``null`` rather than dropped.  The
row total is counted from the written files, so the report is computed
once.  The manifest (report id, column list, total) is written beside
the reports and returned as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

MANIFEST_SCHEMA = StructType(
    [
        StructField("report_id", StringType(), False),
        StructField("columns", ArrayType(StringType(), False), False),
        StructField("total", LongType(), False),
    ]
)


def export_report(df: DataFrame, path: str) -> int:
    """Write ``df`` as JSON records under ``path``; return the number of records written."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.text(path).count()


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame | Callable[[], DataFrame]], out_dir: str
) -> DataFrame:
    """Write every report under ``out_dir/<report_id>`` and a manifest under ``out_dir/_manifest``.

    ``reports`` maps report ids to DataFrames or to functions building them.
    """
    base = out_dir.rstrip("/")

    def export(item) -> tuple[str, list[str], int]:
        report_id, given = item
        df = given() if callable(given) else given
        return report_id, list(df.columns), export_report(df, f"{base}/{report_id}")

    # The reports are independent, so they are built and written side by
    # side; Spark runs jobs from several threads at once.
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(reports)))) as pool:
        rows = list(pool.map(export, reports.items()))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{base}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{base}/_manifest")
