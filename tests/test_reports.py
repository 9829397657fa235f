"""Reports and cards over a folder that holds the tables they read, exactness at rounding limits, and resumed jobs."""

from decimal import Decimal

import pytest

from tests.oracle import assert_same, duck
from wardlens.jobs import JOBS
from wardlens.operators.baskets import frequent_sets
from wardlens.plans import audits, inpatient, outpatient, patients, reports
from wardlens.schemas import HOSPITAL_SCHEMAS, REPORT_SCHEMAS
from wardlens.sources import work_dir
from wardlens.streaming import alerts, billing, totals


@pytest.fixture(scope="module")
def full_root(spark):
    """A folder with one row of ones and a fixed date for every declared table (made up for this test)."""
    root = work_dir(spark, "test_tables")
    for name, schema in (HOSPITAL_SCHEMAS | REPORT_SCHEMAS).items():
        columns = []
        for f in schema:
            kind = f.dataType.simpleString()
            value = "DATE'2024-01-01'" if "date" in kind or "timestamp" in kind else "1"
            value = "NULL" if (name, f.name) == ("daily_operations", "department_id") else value  # the hospital-wide row
            columns.append(f"CAST({value} AS {kind}) AS {f.name}")
        spark.sql(f"SELECT {', '.join(columns)}").write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("name", sorted(reports.REPORT_JOBS))
def test_every_report_and_card_runs_on_its_tables(spark, full_root, name):
    assert JOBS[name](spark, full_root).count() == 1


def test_board_has_no_missing_card(spark, full_root):
    assert "-" not in {r.display for r in JOBS["kpi_board"](spark, full_root).collect()}


def test_mean_cost_is_rounded_once(spark):
    cents = "CAST(CASE WHEN id < 10000 THEN 0.01 ELSE 0 END AS DECIMAL(14,2))"
    rows = spark.range(20001)
    left = rows.selectExpr(
        "id AS admission_id", "'x' AS discharge_condition", "1 AS los_days", f"{cents} AS total_cost",
        "CAST(0 AS DECIMAL(14,2)) AS insurance_pay_amount", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS discharged_at",
    )
    came = rows.selectExpr("id", "1L AS department_id")
    found = inpatient.inp_discharge(left, came, spark.sql("SELECT 1L AS id, 'd' AS dept_name")).collect()
    assert [r.avg_cost for r in found] == [Decimal("0.00")]


def test_sets_exactly_at_the_share_are_kept(spark):
    items = spark.range(100).selectExpr("id AS prescription_id", "CASE WHEN id < 7 THEN 1L ELSE id + 10 END AS medicine_id")
    assert [(r["items"], r.baskets) for r in frequent_sets(items, 0.07).collect()] == [([1], 7)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_records_of_one_person(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(patients.patient_master_index_job(spark, root), duck(root), patients.PATIENT_MASTER_INDEX_SQL)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (billing.stream_billing_upsert_job, "outpatient_billing", billing.CURRENT_BILLS_SQL),
        (totals.stream_registration_counts_job, "outpatient_registrations", totals.REGISTRATION_COUNTS_SQL),
        (totals.stream_inpatient_charges_job, "inpatient_billing", totals.INPATIENT_CHARGES_SQL),
        (alerts.stream_quality_alerts_job, "quality_metrics", alerts.QUALITY_ALERTS_SQL),
        (audits.billing_current_job, "outpatient_billing", outpatient.BILLING_CURRENT_SQL),
    ],
)
def test_job_goes_on_from_its_state(spark, sf001, job, table, sql):
    """Half of the files, then the others with some rows again, then nothing new."""
    root, state = work_dir(spark, "test_root"), work_dir(spark, "test_state")
    rows = spark.read.parquet(f"{sf001}/{table}.parquet")
    part = "pmod(xxhash64(*), 4)"
    rows.where(f"{part} < 2").repartition(3).write.parquet(f"{root}/{table}.parquet")
    job(spark, root, state=state)
    rows.where(f"{part} > 0").repartition(3).write.mode("append").parquet(f"{root}/{table}.parquet")
    job(spark, root, state=state)
    assert_same(job(spark, root, state=state), duck(sf001), sql)
