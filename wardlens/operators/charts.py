"""Chart series: report rows as ``(pos, label, value)`` points.

No series aggregates: each report row becomes one point, in report
order.  Pies keep every row with its full label; bars keep the first
rows (15 by default) with labels cut to 10 characters; lines keep every
row with cut labels.  A NULL label becomes the text 'None' and a NULL
value becomes 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions import label_text
from wardlens.operators.ordering import OrderKey, number_rows, order_keys

LABEL_WIDTH = 10
BAR_POINTS = 15


def _point(label: str, value: str, width: int | None):
    return [
        label_text(label, width).alias("label"),
        F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("value"),
    ]


def pie_series(report: DataFrame, order: Sequence[OrderKey], label: str, value: str) -> DataFrame:
    """Every row as a point with its full label; ``pos`` (int) in report order."""
    numbered = number_rows(report, order_keys(report, order))
    return numbered.select(F.col("pos").cast("int").alias("pos"), *_point(label, value, None))


def line_series(report: DataFrame, order: Sequence[OrderKey], label: str, value: str) -> DataFrame:
    """Every row as a point, label cut to 10 characters; ``pos`` (bigint) in report order."""
    numbered = number_rows(report, order_keys(report, order))
    return numbered.select(F.col("pos").cast("bigint").alias("pos"), *_point(label, value, LABEL_WIDTH))


def bar_series(report: DataFrame, order: Sequence[OrderKey], label: str, value: str, n: int = BAR_POINTS) -> DataFrame:
    """The first ``n`` rows in report order, label cut to 10 characters.

    Planned as Spark's top-k (``TakeOrderedAndProject``): each partition
    keeps its ``n`` best rows, so only ``n`` rows per partition move.
    """
    keys = order_keys(report, order)
    top = report.orderBy(*keys).limit(n)
    pos = F.row_number().over(Window.orderBy(*keys)).cast("int")
    return top.select(pos.alias("pos"), *_point(label, value, LABEL_WIDTH))
