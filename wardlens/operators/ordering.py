"""Report order and row positions.

Every report has a fixed order.  Sort keys often tie, so ``report_order``
breaks ties on the remaining output columns, ascending, in their listed
order; that makes the first rows of a report (and so its bar charts)
deterministic.  Spark puts NULL first ascending and last descending.

``number_rows`` gives each row its 1-based position in that order
without a single-partition window.  The sorted rows are written once,
each tagged with its partition and its index inside the partition, to a
folder under the session's ``spark.checkpoint.dir``; that fixes the
range partitioning (its bounds are sampled) and cuts the lineage.
Per-partition row counts, one small row per partition, are turned into
offsets and broadcast back.  The broadcast holds one row per partition,
so its size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.sources.workspace import work_dir
from wardlens.vocabulary import REPORT_HEADINGS, SEVERITY_ORDER

OrderKey = str | Column | tuple[str, str]


def _key(k: OrderKey) -> Column:
    if isinstance(k, tuple):
        name, direction = k
        return F.col(name).desc_nulls_last() if direction == "desc" else F.col(name).asc_nulls_first()
    if isinstance(k, str):
        return F.col(k).asc_nulls_first()
    return k


def order_keys(df: DataFrame, primary: Sequence[OrderKey]) -> list[Column]:
    """``primary`` keys followed by every other column of ``df`` ascending, NULL first."""
    named = {k[0] if isinstance(k, tuple) else k for k in primary if isinstance(k, (str, tuple))}
    keys = [_key(k) for k in primary]
    keys += [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    return keys


def report_order(df: DataFrame, *primary: OrderKey) -> DataFrame:
    """Sort by ``primary`` keys, ties broken by the remaining columns ascending.

    Keys are column names (ascending), ``(name, "desc")`` or Columns.
    """
    return df.orderBy(*order_keys(df, primary))


def severity_rank(status: Column, order: Sequence[str] = SEVERITY_ORDER) -> Column:
    """Position of a status in ``order`` from 1; NULL and unlisted codes give 0."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in order]), status), F.lit(0)).cast("int")


def number_rows(df: DataFrame, keys: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based position ``name`` (bigint) following the sort ``keys``.

    Distributed: no step holds more than one partition of rows, and the
    only broadcast is one row per partition.  Runs one job that writes
    the sorted rows, tagged with their partition and index, to a fresh
    folder under ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = work_dir(spark, "positions")
    pid = F.spark_partition_id()
    tagged = df.orderBy(*keys).select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_idx"),
    )
    tagged.write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        stored.join(F.broadcast(offsets), "_pid")
        .select(*df.columns, (F.coalesce("_off", F.lit(0)) + F.col("_idx") + 1).alias(name))
    )


def latest_rows(df: DataFrame, date_col: str) -> DataFrame:
    """All rows on the greatest value of ``date_col`` (an uncorrelated scalar subquery)."""
    return df.where(F.col(date_col) == df.select(F.max(date_col)).scalar())


def with_headings(report: DataFrame, report_id: str) -> DataFrame:
    """The report with its display headings as column names (unlisted columns keep theirs).

    Spark SQL needs backticks around such names when it refers to them.
    """
    names = REPORT_HEADINGS.get(report_id, {})
    return report.select(*[F.col(c).alias(names.get(c, c)) for c in report.columns])
