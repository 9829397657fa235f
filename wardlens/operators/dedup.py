"""De-duplication of exported rows.

The operational exports repeat rows: a registration, charge line or
reading may appear twice, and rows that share an id are whole copies.
``one_per_id`` therefore keeps one row per key with a whole-row
``distinct`` over the columns the caller selected: a hash aggregate
keyed on those columns, with a map-side partial step, so repeats that
sit in the same file collapse before the shuffle.  (Picking one row per
key with ``dropDuplicates`` would need ``first()`` buffers, which Spark
can only run as a sort-based aggregate.)  Pass ``copies=False`` for
inputs whose rows with one key may differ.

The outpatient bill export is a change log: every version of a bill is a
row.  ``latest_version`` keeps, per bill, the version with the greatest
``updated_at``.  It is one ``max(struct(updated_at, ...))`` aggregate:
partial maxima are taken map-side, so only one row per bill and map task
crosses the shuffle, and the arrival order of the rows never matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_id(df: DataFrame, key: str | Sequence[str] = "id", copies: bool = True) -> DataFrame:
    """Keep one row per key value.

    With ``copies`` (rows sharing a key are identical, as the exports
    promise) this is a whole-row ``distinct``; otherwise an arbitrary row
    per key is kept.
    """
    if copies:
        return df.distinct()
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def latest_version(
    df: DataFrame, key: str = "id", version: str = "updated_at", columns: Sequence[str] | None = None
) -> DataFrame:
    """Per ``key``, the row with the greatest ``version``; ties are identical copies.

    Returns ``key`` plus ``columns`` (default: every other column).
    """
    cols = [c for c in (columns or df.columns) if c not in (key, version)]
    latest = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in cols]))
    return (
        df.groupBy(key)
        .agg(latest.alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in [version, *cols]])
    )
