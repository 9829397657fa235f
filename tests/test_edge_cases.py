"""Small hand-made inputs that pin NULLs, ties, zero denominators and labels.

All rows here are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wardlens.operators.charts import bar_series, line_series, pie_series
from wardlens.plans import dashboard, finance, inpatient, outpatient, patients, pharmacy, procedures, quality
from wardlens.schemas import HOSPITAL_SCHEMAS
from wardlens.sources.export import export_reports
from wardlens.sources.tables import conform

TS = dt.datetime(2024, 1, 1, 8, 0)


def frame(spark, table, rows):
    """Rows given as dicts, completed with NULLs, under a hospital table's declared schema."""
    schema = HOSPITAL_SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_doctors_sharing_a_name_share_a_row(spark):
    regs = frame(spark, "outpatient_registrations", [
        {"id": 1, "reg_date": dt.date(2024, 1, 2), "department_id": 1, "doctor_id": 10, "reg_type": "普通", "reg_fee": D("10"), "created_at": TS},
        {"id": 2, "reg_date": dt.date(2024, 1, 2), "department_id": 1, "doctor_id": 11, "reg_type": "普通", "reg_fee": D("10"), "created_at": TS},
        {"id": 2, "reg_date": dt.date(2024, 1, 2), "department_id": 1, "doctor_id": 11, "reg_type": "普通", "reg_fee": D("10"), "created_at": TS},
    ])
    deps = frame(spark, "departments", [{"id": 1, "dept_name": "内科"}])
    staff = frame(spark, "staff", [{"id": 10, "name": "王医生"}, {"id": 11, "name": "王医生"}])
    rows = outpatient.opd_reg(regs, deps, staff).collect()
    assert len(rows) == 1 and rows[0].registrations == 2 and rows[0].fee_total == D("20.00")


def test_paid_share_uses_latest_version_only(spark):
    bills = frame(spark, "outpatient_billing", [
        {"id": 1, "pay_method": "现金", "total_amount": D("100"), "self_pay": D("100"), "status": "已收费", "updated_at": TS},
        {"id": 2, "pay_method": "银行卡", "total_amount": D("300"), "self_pay": D("300"), "status": "待收费", "updated_at": TS},
        {"id": 2, "pay_method": "银行卡", "total_amount": D("300"), "self_pay": D("300"), "status": "已收费", "updated_at": TS + dt.timedelta(hours=1)},
        {"id": 3, "pay_method": "现金", "total_amount": D("600"), "self_pay": D("600"), "status": "待收费", "updated_at": TS},
    ])
    rows = outpatient.opd_bill(bills).collect()
    assert [(r.pay_method, r.amount_pct) for r in rows] == [("银行卡", D("75.00")), ("现金", D("25.00"))]


def test_bed_occupancy_against_capacity(spark):
    wards = spark.createDataFrame(
        [(1, "病区1", "普通", 80), (2, "病区2", "重症", 0), (3, "病区3", "特需", 5)],
        "id long, ward_name string, ward_type string, bed_count int",
    )
    beds = spark.createDataFrame(
        [(1, "占用")] * 23 + [(1, "空闲"), (1, "维修"), (2, "占用")], "ward_id long, status string"
    )
    rows = inpatient.inp_bed(wards, beds).collect()
    assert [(r.ward, r.occupied, r.free, r.occupancy_pct) for r in rows] == [
        ("病区1", 23, 1, D("28.8")), ("病区2", 1, 0, None)
    ]


def test_near_expiry_uses_calendar_months(spark):
    batches = spark.createDataFrame(
        [(1, None, 1, D("1"), d, f"B{i}") for i, d in enumerate([None, dt.date(2023, 1, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 1)])],
        "medicine_id long, supplier_id long, stock_qty int, retail_price decimal(14,2), expiry_date date, batch_no string",
    )
    meds = spark.createDataFrame([(1, "药", "类", "1mg")], "id long, generic_name string, category string, specification string")
    sups = spark.createDataFrame([], "id long, supplier_name string")
    rows = pharmacy.drug_stock(batches, meds, sups, as_of="2023-11-30").collect()
    assert [r.expiry_status for r in rows] == ["正常", "近效期", "近效期", "正常"]


def test_prescription_mean_is_per_line(spark):
    items = frame(spark, "prescription_items", [
        {"id": 1, "prescription_id": 7, "medicine_id": 1, "quantity": 1, "amount": D("10"), "prescribed_at": TS},
        {"id": 2, "prescription_id": 7, "medicine_id": 1, "quantity": 2, "amount": D("20"), "prescribed_at": TS},
    ])
    meds = frame(spark, "medicines", [{"id": 1, "generic_name": "阿司匹林", "unit_price": D("1")}])
    r = pharmacy.drug_rx(items, meds).collect()[0]
    assert (r.prescriptions, r.total_amount, r.avg_amount) == (1, D("30.00"), D("15.00"))


def test_consumable_with_unknown_supplier_and_null_flag(spark):
    cons = spark.createDataFrame(
        [("纱布", "敷料", 3, D("1.25"), 999, None)],
        "item_name string, category string, stock_qty int, unit_price decimal(14,2), supplier_id long, is_medical_ins int",
    )
    r = pharmacy.drug_cons(cons, spark.createDataFrame([], "id long, supplier_name string")).collect()[0]
    assert (r.supplier, r.coverage, r.stock_value) == (None, "自费", D("3.75"))


def test_abnormal_rate_counts_null_flags_in_the_total(spark):
    ex = frame(spark, "examinations", [
        {"id": i, "registration_id": 1, "exam_type": "CT", "department_id": 1, "order_doctor_id": 1, "is_abnormal": f,
         "exam_cost": D("1"), "exam_time": TS}
        for i, f in enumerate([1, 0, None])
    ])
    r = procedures.exam_stat(ex, frame(spark, "departments", [{"id": 1, "dept_name": "放射科"}]),
                             frame(spark, "staff", [{"id": 1, "name": "李"}])).collect()[0]
    assert (r.exams, r.abnormal, r.abnormal_pct) == (3, 1, D("33.3"))


def test_margin_is_null_on_zero_revenue(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 1), None, 1, 0, 0, 0, D("0"), D("10"), D("-10"), D("60"), D("80")),
         (dt.date(2024, 1, 2), None, 1, 0, 0, 0, D("20000"), D("20201"), D("-201"), D("60"), D("80"))],
        "stat_date date, department_id long, outpatient_count int, admission_count int, discharge_count int, "
        "surgery_count int, total_revenue decimal(24,2), total_cost decimal(24,2), net_profit decimal(24,2), "
        "bed_occupancy_rate decimal(14,2), patient_satisfaction decimal(14,2)",
    )
    assert [r.margin_pct for r in finance.fin_daily(daily).collect()] == [None, D("-1.01")]


def test_severity_order_puts_unlisted_first(spark):
    readings = frame(spark, "quality_metrics", [
        {"id": 1, "metric_name": "m", "status": "正常", "stat_date": dt.date(2024, 1, 1)},
        {"id": 2, "metric_name": "m", "status": "超标", "stat_date": dt.date(2024, 1, 1)},
        {"id": 3, "metric_name": "m", "status": "正常 ", "stat_date": dt.date(2024, 1, 1)},
    ])
    rows = quality.qual_metric(readings, frame(spark, "departments", [])).collect()
    assert [r.status for r in rows] == ["正常 ", "超标", "正常"]


def test_satisfaction_mean_ignores_nulls_and_drops_unknown_departments(spark):
    readings = frame(spark, "quality_metrics", [
        {"id": 1, "department_id": 1, "metric_name": "患者满意度", "metric_value": D("90"), "stat_date": dt.date(2024, 1, 1)},
        {"id": 2, "department_id": 1, "metric_name": "患者满意度", "metric_value": None, "stat_date": dt.date(2024, 1, 1)},
        {"id": 3, "department_id": None, "metric_name": "患者满意度", "metric_value": D("50"), "stat_date": dt.date(2024, 1, 1)},
    ])
    rows = quality.qual_sat(readings, frame(spark, "departments", [{"id": 1, "dept_name": "内科"}])).collect()
    assert [(r.avg_satisfaction, r.readings) for r in rows] == [(D("90.000000"), 2)]


def test_latest_day_card_sums_both_grains_unless_asked(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 1, 1), None, 99), (dt.date(2024, 1, 2), None, 30), (dt.date(2024, 1, 2), 1, 10), (dt.date(2024, 1, 2), 2, 20)],
        "stat_date date, department_id long, outpatient_count int",
    )
    assert finance.kpi_latest_outpatients(daily).first().value == 60
    assert finance.kpi_latest_outpatients(daily, hospital_only=True).first().value == 30
    empty = daily.limit(0)
    assert finance.kpi_latest_outpatients(empty).first().value == 0


def test_board_survives_a_missing_table_and_formats_counts(spark):
    patients = spark.range(1234)
    empty = spark.createDataFrame([], "stat_date date, department_id long, outpatient_count int, surgery_count int, total_revenue decimal(24,2)")

    def missing():
        return dashboard.kpi_bed_occupancy(spark.read.parquet("/nonexistent/beds.parquet"))

    cards = {
        "kpi_patients": lambda: dashboard.kpi_patients(patients),
        "kpi_latest_outpatients": lambda: finance.kpi_latest_outpatients(empty),
        "kpi_inpatients": lambda: inpatient.kpi_inpatients(frame(spark, "inpatient_admissions", [])),
        "kpi_latest_surgeries": lambda: finance.kpi_latest_surgeries(empty),
        "kpi_revenue_10k": lambda: finance.kpi_revenue_10k(empty, null_if_empty=True),
        "kpi_bed_occupancy": missing,
        "kpi_active_staff": lambda: dashboard.kpi_active_staff(frame(spark, "staff", [])),
        "kpi_medicines": lambda: pharmacy.kpi_medicines(frame(spark, "medicines", [])),
    }
    rows = dashboard.kpi_board(cards, spark).orderBy("pos").collect()
    assert [r.display for r in rows] == ["1,234", "0", "0", "0", "0", "-", "0", "0"]
    assert rows[5].value is None and rows[0].value == 1234.0


def test_chart_labels_values_and_bar_cut(spark):
    report = spark.createDataFrame(
        [("长长长长长长长长长长长长", None)] + [(f"L{i:02d}", float(i)) for i in range(15)] + [(None, 3.0)],
        "name string, v double",
    )
    pie = pie_series(report, [("v", "desc")], "name", "v").orderBy("pos").collect()
    assert len(pie) == 17 and any(p.label == "None" for p in pie)
    bar = bar_series(report, [("v", "desc")], "name", "v").orderBy("pos").collect()
    assert len(bar) == 15 and [b.pos for b in bar] == list(range(1, 16))
    line = line_series(report, [("v", "desc")], "name", "v").orderBy("pos").collect()
    cut = [p for p in line if p.label.startswith("长")][0]
    assert cut.label == "长" * 10 and cut.value == 0.0


def test_positions_match_a_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id")).repartition(13)
    from wardlens.operators.ordering import number_rows

    got = [(r.pos, r.id) for r in number_rows(df, [F.col("k").desc(), F.col("id")]).collect()]
    want = sorted(((k, i) for k, i in ((r.k, r.id) for r in df.collect())), key=lambda t: (-t[0], t[1]))
    assert sorted(got) == [(p + 1, i) for p, (_, i) in enumerate(want)]


def test_export_keeps_columns_and_nulls(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="wardlens-export-"), "reports")
    empty = spark.createDataFrame([], "a string, b int")
    with_null = spark.createDataFrame([("x", None)], "a string, b int")
    manifest = {r.report_id: r for r in export_reports(spark, {"empty": empty, "one": with_null}, out).collect()}
    assert manifest["empty"].total == 0 and manifest["empty"].columns == ["a", "b"]
    line = spark.read.text(f"{out}/one").first().value
    assert json.loads(line) == {"a": "x", "b": None}


def test_name_conflicts_ignore_width_and_edge_spaces(spark):
    meds = frame(spark, "medicines", [
        {"id": 1, "generic_name": "阿莫西林", "unit_price": D("1")},
        {"id": 2, "generic_name": "阿莫西林 ", "unit_price": D("1")},
        {"id": 3, "generic_name": "　阿莫西林", "unit_price": D("1")},
        {"id": 4, "generic_name": "ＡＢＣ", "unit_price": D("1")},
        {"id": 5, "generic_name": "ABC", "unit_price": D("1")},
        {"id": 6, "generic_name": "abc", "unit_price": D("1")},
    ])
    rows = {r.name: r for r in pharmacy.medicine_name_conflicts(meds).collect()}
    assert set(rows) == {"阿莫西林", "ABC"}
    assert rows["阿莫西林"].ids == [1, 2, 3] and rows["阿莫西林"].spellings == 3
    assert rows["ABC"].ids == [4, 5]


def test_findings_are_split_and_trimmed(spark):
    ex = frame(spark, "examinations", [
        {"id": 1, "registration_id": 1, "exam_type": "CT", "exam_cost": D("1"), "exam_time": TS,
         "result_text": "未见异常；　未见异常 ；；肺结节"},
        {"id": 2, "registration_id": 1, "exam_type": "CT", "exam_cost": D("1"), "exam_time": TS, "result_text": "肺结节"},
    ])
    rows = {r.finding: r for r in procedures.exam_finding_frequency(ex).collect()}
    assert set(rows) == {"未见异常", "肺结节"}
    assert (rows["未见异常"].exams, rows["未见异常"].share_pct) == (1, D("50.00"))
    assert (rows["肺结节"].exams, rows["肺结节"].share_pct) == (2, D("100.00"))


def test_declared_schema_adds_missing_columns(spark):
    raw = spark.createDataFrame([(1, "内科")], "ID int, Dept_Name string")
    df = conform(raw, HOSPITAL_SCHEMAS["departments"])
    assert df.columns == ["id", "dept_name", "dept_code"] and df.schema["id"].dataType.typeName() == "long"
    assert df.first().dept_code is None


@pytest.mark.parametrize("parts", [1, 7])
def test_repartitioning_changes_no_result(spark, sf001, parts):
    from wardlens.sources import Tables

    t = Tables(spark, sf001)
    base = outpatient.opd_bill(t.outpatient_billing).collect()
    again = outpatient.opd_bill(t.outpatient_billing.repartition(parts)).collect()
    assert base == again


def test_headings_and_latest_rows(spark):
    from wardlens.operators import latest_rows, with_headings

    df = spark.createDataFrame([("现金", 2, dt.date(2024, 1, 1)), ("医保", 3, dt.date(2024, 1, 2)), ("现金", 4, dt.date(2024, 1, 2))],
                               "pay_method string, bills int, d date")
    assert with_headings(df, "opd_bill").columns == ["支付方式", "笔数", "d"]
    assert sorted(r.bills for r in latest_rows(df, "d").collect()) == [3, 4]


def test_readmission_window_is_inclusive_at_720_hours(spark):
    end = dt.datetime(2024, 1, 30, 23, 0)
    adm = frame(spark, "inpatient_admissions", [
        {"id": 1, "patient_id": 5, "department_id": 1, "status": "已出院", "admitted_at": dt.datetime(2024, 1, 20)},
        {"id": 2, "patient_id": 5, "department_id": 1, "status": "在院", "admitted_at": end + dt.timedelta(hours=720)},
        {"id": 3, "patient_id": 6, "department_id": 1, "status": "已出院", "admitted_at": dt.datetime(2024, 1, 20)},
        {"id": 4, "patient_id": 6, "department_id": 1, "status": "在院",
         "admitted_at": end + dt.timedelta(hours=720, seconds=1)},
    ])
    dis = frame(spark, "discharges", [
        {"admission_id": 1, "total_cost": D("1"), "discharged_at": end},
        {"admission_id": 3, "total_cost": D("1"), "discharged_at": end},
    ])
    r = inpatient.readmission_30d(adm, dis, frame(spark, "departments", [{"id": 1, "dept_name": "内科"}])).first()
    assert (r.discharged_stays, r.readmitted, r.readmit_pct) == (2, 1, D("50.0"))


def test_only_white_space_is_ignored_in_document_numbers(spark):
    """The documents are made up; the second differs from the first by white space, the third by a zero-width character."""
    documents = ["AB12", "ab\u3000 12", "ab\u200b12", "\u200b", "\u200b"]
    rows = [(i, "x", None, d, None) for i, d in enumerate(documents)]
    records = spark.createDataFrame(rows, "id long, name string, birth_date date, document_no string, phone string")
    found = {r.patient_id: r.person_id for r in patients.patient_master_index(records).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4}
