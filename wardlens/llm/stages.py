"""Storing the result of a step that shuffled much.

Spark keeps shuffle files until its driver happens to collect garbage, so a
job of several steps would hold the files of all of them.  Once a step's
result is stored nobody reads them again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wardlens.sources.sinks import write_table

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unused(name: str, columns: Iterable[str]) -> str:
    """``name``, with as many underscores behind it as no column of ``columns`` has."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, remove its shuffle files, and return a DataFrame reading it back.

    The session's own setting for the removal is put back afterwards.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return write_table(df, path)
    finally:
        conf.set(CLEANUP, before)
