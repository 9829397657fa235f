"""Writing result tables.

``write_table`` writes Parquet and hands back a DataFrame over the
written files, so later steps read the stored result instead of
recomputing its lineage.

A keyed upsert table lives in one folder.  ``upsert_log`` stores each
batch of changes under ``log/batch=<name>``; batch names sort in arrival
order (the streams use zero-padded batch ids).  Writing a batch with a
name already used replaces that batch alone, so replaying a batch
(after a restart, or running a job twice) changes nothing.
``read_upserted`` merges: per key, the row with the greatest version
wins (a table with no version is a set of keys).  The merge is idempotent and
order-free.  ``compact_upserted`` writes the merged table as a snapshot
``snapshots/upto=<last batch>``; readers then take the newest snapshot
plus only the log batches after it (partition pruning skips the rest),
so reading cost stays bounded as a stream runs on.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def upsert_log(df: DataFrame, path: str, batch: str) -> None:
    """Store ``df`` as batch ``batch`` of the keyed table at ``path`` (replacing that batch only)."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/log/batch={batch}")


def _partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Sorted values of partition ``column`` under ``folder``, from its file listing."""
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException:
        return []
    found = {unquote(m.group(1)) for f in files if (m := re.search(rf"/{column}=([^/]+)/", f))}
    return sorted(found)


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row the keyed table at ``path`` holds: the newest snapshot and the batches after it."""
    base = path.rstrip("/")
    log = spark.read.parquet(f"{base}/log")
    snapshots = _partition_values(spark, f"{base}/snapshots", "upto")
    if not snapshots:
        return log.drop("batch")
    upto = snapshots[-1]
    later = log.where(F.col("batch").cast("string") > F.lit(upto)).drop("batch")
    return spark.read.parquet(f"{base}/snapshots/upto={upto}").unionByName(later)


def read_upserted(
    spark: SparkSession,
    path: str,
    key: str | Sequence[str],
    version: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The current table: per key, the stored row with the greatest ``version`` columns.

    With no version and no other columns the table is a set of keys, and
    reading it is a ``distinct``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    stored = stored_rows(spark, path)
    cols = [c for c in (columns or stored.columns) if c not in keys and c not in version]
    if not version and not cols:
        return stored.select(*keys).distinct()
    best = F.max(F.struct(*[F.col(v) for v in version], *[F.col(c) for c in cols])).alias("_v")
    merged = stored.groupBy(*keys).agg(best)
    return merged.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [*version, *cols]])


def compact_upserted(
    spark: SparkSession,
    path: str,
    key: str | Sequence[str],
    version: Sequence[str],
    columns: Sequence[str] | None = None,
) -> str | None:
    """Write the merged table as a snapshot covering every batch so far; return its batch name."""
    base = path.rstrip("/")
    batches = _partition_values(spark, f"{base}/log", "batch")
    if not batches:
        return None
    upto = batches[-1]
    snapshots = _partition_values(spark, f"{base}/snapshots", "upto")
    if snapshots and snapshots[-1] >= upto:
        return snapshots[-1]
    merged = read_upserted(spark, base, key, version, columns)
    merged.write.mode("overwrite").parquet(f"{base}/snapshots/upto={upto}")
    return upto
