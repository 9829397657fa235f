"""Results do not depend on the session time zone: every timestamp is zone-free."""

import pytest

from tests.oracle import assert_same, duck
from wardlens.plans import analytics, inpatient, outpatient

JOBS = [
    (inpatient.readmission_30d_job, inpatient.READMISSION_30D_SQL),
    (inpatient.daily_inpatient_census_job, inpatient.DAILY_INPATIENT_CENSUS_SQL),
    (outpatient.late_registration_audit_job, outpatient.LATE_REGISTRATION_AUDIT_SQL),
    (outpatient.payer_mix_monthly_job, outpatient.PAYER_MIX_MONTHLY_SQL),
    (analytics.doctor_monthly_workload_job, analytics.DOCTOR_MONTHLY_WORKLOAD_SQL),
]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Shanghai"])
def test_results_hold_in_other_zones(spark, sf001, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for job, sql in JOBS:
            assert_same(job(spark, sf001), duck(sf001), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
