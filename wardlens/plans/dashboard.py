"""Dashboard cards and the board that shows all eight.

Each card is a one-row DataFrame with a column ``value``.  The board
unions the eight into one plan, run by one action.  A card whose input
table is missing does not take the board down: it shows '-' and a NULL
value, and the other cards still appear.  Counts are shown with
thousands separators; the other cards show their exact value as plain
text; a NULL result shows '0'.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions import percent
from wardlens.sources import Tables
from wardlens.vocabulary import BED_OCCUPIED, KPI_CARDS, KPI_GROUPED_DISPLAY


def kpi_patients(patients: DataFrame) -> DataFrame:
    """Card: patient rows."""
    return patients.agg(F.count(F.lit(1)).cast("bigint").alias("value"))


def kpi_active_staff(staff: DataFrame) -> DataFrame:
    """Card: staff rows with is_active = 1."""
    return staff.agg(F.count_if(F.col("is_active") == 1).cast("bigint").alias("value"))


def kpi_bed_occupancy(beds: DataFrame, occupied: str = BED_OCCUPIED) -> DataFrame:
    """Card: occupied beds over all bed rows (%, 1 place); NULL with no beds."""
    return beds.agg(percent(F.count_if(F.col("status") == occupied), F.count(F.lit(1)), 1).alias("value"))


def kpi_board(cards: Mapping[str, Callable[[], DataFrame]], spark: SparkSession) -> DataFrame:
    """The eight cards in order as ``(pos, kpi, title, value, display)``.

    ``cards`` maps each card name to a function building its one-row
    DataFrame; a build that fails because a table or column is missing
    yields the '-' card.
    """
    rows = []
    for pos, (name, title) in enumerate(KPI_CARDS, start=1):
        head = [F.lit(pos).cast("int").alias("pos"), F.lit(name).alias("kpi"), F.lit(title).alias("title")]
        try:
            card = cards[name]()
        except (AnalysisException, KeyError):
            card = None
        if card is None:
            rows.append(
                spark.range(1).select(*head, F.lit(None).cast("double").alias("value"), F.lit("-").alias("display"))
            )
            continue
        v = F.col("value")
        if name in KPI_GROUPED_DISPLAY:
            display = F.format_number(F.coalesce(v, F.lit(0)).cast("long"), 0)
        else:
            display = F.coalesce(v.cast("string"), F.lit("0"))
        rows.append(card.select(*head, F.coalesce(v.cast("double"), F.lit(0.0)).alias("value"), display.alias("display")))
    board = rows[0]
    for r in rows[1:]:
        board = board.unionByName(r)
    return board


# Jobs over the tables under ``root``.

def kpi_active_staff_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi_active_staff(Tables(spark, root).staff)


KPI_ACTIVE_STAFF_SQL = "SELECT count(*) FILTER (WHERE is_active = 1) AS value FROM staff"
