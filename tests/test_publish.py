"""Publishing the dashboard: headings, counts gathered while writing, summed labels, and failures kept apart."""

import json
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

from wardlens.plans import publish

BILLS = "pay_method string, bills long, total_amount decimal(24,2), insurance_pay decimal(24,2), self_pay decimal(24,2), amount_pct decimal(18,2)"


def records(folder):
    return [json.loads(line) for part in sorted(Path(folder).glob("part-*")) for line in part.read_text().splitlines()]


def test_one_broken_report_leaves_the_others(spark, tmp_path):
    """Bills made up for the test: one label appears twice, one row lacks an amount."""
    rows = [("医保", 2, Decimal(30), None, Decimal(5), None), ("现金", 1, Decimal(20), None, None, None), ("医保", 4, Decimal(10), None, None, None)]
    reports = {
        "opd_bill": lambda: spark.createDataFrame(rows, BILLS),
        "inp_bill": lambda: spark.read.parquet("/nonexistent/charges.parquet"),
        "qual_sat": lambda: spark.range(3).select(F.raise_error(F.lit("broken")).cast("string").alias("department")),
        "surg_record": lambda: spark.createDataFrame([], "surgery_name string"),
    }
    cards = {"kpi_patients": lambda: spark.range(1).select(F.lit(1234).alias("value")), "kpi_medicines": reports["inp_bill"]}
    out = f"{tmp_path}/out"
    summary = publish.dashboard_publish(spark, {k: reports[k] for k in ("opd_bill", "inp_bill", "qual_sat")}, cards, out, combine=True)
    got = {(r.report_id, r.pos): tuple(r)[2:] for r in summary.collect()}
    assert got["opd_bill", 1] == ("支付方式", 3, 3, None) and got["opd_bill", 2] == ("笔数", 3, 3, 7.0)
    assert got["opd_bill", 3][1:] == (3, 3, 60.0) and got["opd_bill", 4][1:] == (3, 0, None)
    assert got["kpi_board", 1] == ("患者总数", 1, 1, 1234.0) and got["kpi_board", 8] == ("药品种类", 1, 0, None)
    assert len(got) == 8
    assert [(r["支付方式"], r["笔数"]) for r in records(f"{out}/reports/opd_bill")] == [("医保", 2), ("现金", 1), ("医保", 4)]
    assert {r["name"] for r in records(f"{out}/failures")} == {"inp_bill", "qual_sat", "kpi_medicines"}
    assert [c["display"] for c in records(f"{out}/cards")] == ["1,234", "-"]
    pie = {(p["label"], p["pos"], p["value"]) for p in records(f"{out}/charts") if p["kind"] == "pie"}
    assert pie == {("医保", 1, 40.0), ("现金", 2, 20.0)}


def test_empty_report_has_its_columns(spark, tmp_path):
    rows = publish.publish_report("opd_bill", spark.createDataFrame([], f"{BILLS}, pos long"), f"{tmp_path}/empty")
    assert [r[3:] for r in rows] == [(0, 0, None)] * 6


def test_numbers_are_formatted_by_type(spark):
    text = lambda value, kind: publish.format_value(F.lit(value).cast(kind), kind)
    cases = [(1234567, LongType()), (9999.96, DoubleType()), (12345.6, DoubleType()), (Decimal("1234.5"), DecimalType(10, 1)), (None, LongType()), (None, DoubleType())]
    assert list(spark.range(1).select(*[text(*c) for c in cases]).first()) == ["1,234,567", "10,000.0", "12,346", "1234.5", "0", "0"]
