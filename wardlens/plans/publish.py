"""Publishing the whole dashboard: reports under their display headings, chart series and cards.

Every report is computed and put in order once.  Row counts, filled cells and
sums are gathered while its JSON records are written, not read back.  Reports
and cards are published one by one, so one that fails leaves the others
intact; it is listed with its error under ``failures``.

Layout under the output folder: ``reports/<report_id>`` (JSON records under
display headings), ``charts`` (one record per point), ``cards``, ``failures``
and ``summary``, the table that is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, NumericType

from wardlens.operators import number_rows
from wardlens.operators.ordering import with_headings
from wardlens.plans.charts import CHART_BINDINGS, report_keys, report_points
from wardlens.sources.sinks import write_table
from wardlens.vocabulary import KPI_CARDS

Build = Callable[[], DataFrame]
SUMMARY = "report_id string, pos int, heading string, report_rows bigint, filled bigint, total double"


def format_value(value: Column, kind: DataType) -> Column:
    """A number as dashboard text, by its type.

    Whole numbers get thousands separators; floating-point ones too, with one decimal below 10,000 and none from there
    on; decimals and everything else stand as they are.  NULL is 0.
    """
    if isinstance(kind, IntegralType):
        return F.format_number(F.coalesce(value, F.lit(0)), 0)
    if isinstance(kind, (FloatType, DoubleType)):
        small = value < 10_000
        return F.when(value.isNull(), "0").when(small, F.format_number(value, 1)).otherwise(F.format_number(value, 0))
    return F.coalesce(value.cast("string"), F.lit("0"))


def publish_report(report_id: str, numbered: DataFrame, path: str) -> list[tuple]:
    """Write a numbered report as JSON records in its order and return its rows of the summary."""
    headed = with_headings(numbered.orderBy("pos").drop("pos"), report_id)
    measures = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(headed.schema):
        column = F.col(f"`{field.name}`")
        measures.append(F.count(column).alias(f"filled_{i}"))
        if isinstance(field.dataType, NumericType):
            measures.append(F.sum(column).cast("double").alias(f"total_{i}"))
    seen = Observation()
    headed.observe(seen, *measures).write.option("ignoreNullFields", "false").json(path)
    found = seen.get
    return [
        (report_id, i + 1, name, found["rows"], found[f"filled_{i}"], found.get(f"total_{i}"))
        for i, name in enumerate(headed.columns)
    ]


def publish_card(pos: int, name: str, title: str, build: Build) -> tuple[int, str, str, float, str]:
    """A card's position, name, title, value and text."""
    card = build()
    value = F.col("value")
    row = card.select(F.coalesce(value.cast("double"), F.lit(0.0)), format_value(value, card.schema["value"].dataType)).first()
    return pos, name, title, *row


def dashboard_publish(
    spark: SparkSession, reports: Mapping[str, Build], cards: Mapping[str, Build], out: str, combine: bool = False
) -> DataFrame:
    """Publish ``reports`` and ``cards`` under ``out``; returns one row per report column and per card.

    ``combine`` adds up the values of points that share a label.
    """
    base, failures = out.rstrip("/"), []

    def attempt(name: str, step: Callable):
        try:
            return step()
        except (PySparkException, KeyError) as error:
            failures.append((name, str(error)[:1000]))
            return None

    def publish(item: tuple[str, Build]) -> tuple[list[tuple], DataFrame | None]:
        report_id, build = item

        def steps() -> tuple[list[tuple], DataFrame | None]:
            report = build()
            numbered = number_rows(report, report_keys(report_id, report))
            rows = publish_report(report_id, numbered, f"{base}/reports/{report_id}")
            charted = any(b[0] == report_id for b in CHART_BINDINGS)
            return rows, report_points(report_id, numbered, combine) if charted else None

        return attempt(report_id, steps) or ([], None)

    with ThreadPoolExecutor(max_workers=min(8, max(1, len(reports)))) as pool:
        published = list(pool.map(publish, reports.items()))
        wanted = [(pos, name, title) for pos, (name, title) in enumerate(KPI_CARDS, start=1) if name in cards]
        shown = list(pool.map(lambda card: attempt(card[1], lambda: publish_card(*card, cards[card[1]])), wanted))
    points = [p for _, p in published if p is not None]
    if points:
        reduce(DataFrame.unionByName, points).write.json(f"{base}/charts")
    # A card that failed is shown as a dash.
    shown = [card or (*head, None, "-") for head, card in zip(wanted, shown, strict=True)]
    columns = "pos int, kpi string, title string, value double, display string"
    spark.createDataFrame(shown, columns).coalesce(1).write.option("ignoreNullFields", "false").json(f"{base}/cards")
    spark.createDataFrame(failures, "name string, error string").coalesce(1).write.json(f"{base}/failures")
    rows = [row for rows, _ in published for row in rows]
    rows += [("kpi_board", pos, title, 1, int(value is not None), value) for pos, _, title, value, _ in shown]
    return write_table(spark.createDataFrame(rows, SUMMARY).coalesce(1), f"{base}/summary")

