from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wardlens.plans import inpatient as ip
from wardlens.sources import Tables

from tests.oracle import assert_same, duck


@pytest.mark.parametrize(
    "name, build",
    [
        ("INP_ADMIT_SQL", lambda t: ip.inp_admit(t.inpatient_admissions, t.departments)),
        ("INP_DISCHARGE_SQL", lambda t: ip.inp_discharge(t.discharges, t.inpatient_admissions, t.departments)),
        ("INP_BILL_SQL", lambda t: ip.inp_bill(t.inpatient_billing)),
        ("KPI_INPATIENTS_SQL", lambda t: ip.kpi_inpatients(t.inpatient_admissions)),
        ("READMISSION_30D_SQL", lambda t: ip.readmission_30d(t.inpatient_admissions, t.discharges, t.departments)),
        ("DAILY_INPATIENT_CENSUS_SQL", lambda t: ip.daily_inpatient_census(t.inpatient_admissions, t.discharges)),
        ("INPATIENT_COST_RECONCILIATION_SQL", lambda t: ip.inpatient_cost_reconciliation(t.inpatient_billing, t.discharges)),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inpatient_matches_sql(spark, name, build, folder):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(build(Tables(spark, root)), duck(root), getattr(ip, name))


def test_discharge_mean_ignores_null_stays(spark):
    # Made-up rows: stays of 1, 2 and NULL days in one department.
    dis = spark.createDataFrame(
        [(1, "治愈", 1, D("10"), None), (2, "治愈", 2, D("20"), None), (3, "治愈", None, D("30"), None)],
        "admission_id long, discharge_condition string, los_days int, total_cost decimal(14,2), "
        "insurance_pay_amount decimal(14,2)",
    ).withColumn("discharged_at", F.lit(None).cast("timestamp_ntz"))
    adm = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "id long, department_id long")
    dep = spark.createDataFrame([(7, "内科")], "id long, dept_name string")
    row = ip.inp_discharge(dis, adm, dep).collect()[0]
    assert row.discharges == 3 and float(row.avg_los_days) == 1.5 and float(row.avg_cost) == 20.0


def test_los_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.department: r for r in ip.los_quantiles_approx(t.discharges, t.inpatient_admissions, t.departments).collect()}
    con = duck(sf001)
    rows = con.execute(
        """
        WITH x AS (SELECT DISTINCT * FROM discharges WHERE los_days IS NOT NULL),
        a AS (SELECT DISTINCT id, department_id FROM inpatient_admissions)
        SELECT d.dept_name, list(x.los_days ORDER BY x.los_days)
        FROM x JOIN a ON x.admission_id = a.id JOIN departments d ON a.department_id = d.id GROUP BY 1
        """
    ).fetchall()
    assert len(rows) == len(got)
    for dept, values in rows:
        r = got[dept]
        assert r.stays == len(values)
        for q, est in ((0.5, r.median_los), (0.9, r.p90_los)):
            import math

            exact_rank = max(1, math.ceil(q * len(values)))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            tol = max(1, int(0.01 * len(values)))
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= tol
