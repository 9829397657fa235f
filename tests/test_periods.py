"""Distinct patients of any span: estimates against exact counts over the given tables."""

import os

import pytest

from wardlens.plans import periods

from tests.oracle import duck

SPANS = [*periods.SPANS, ("2023-05-03", "2024-02-11"), ("2030-01-01", "2030-01-02")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_stay_close_to_exact_counts(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = {}
    for first, last in SPANS:
        for by in "department_id", "NULL":
            rows = duck(root).execute(
                f"SELECT {by}, count(DISTINCT patient_id), count(*) FROM outpatient_registrations "
                f"WHERE reg_date BETWEEN '{first}' AND '{last}' AND ({by} IS NOT NULL OR '{by}' = 'NULL') GROUP BY 1"
            )
            expected |= {(first, last, department): n for department, n, _ in rows.fetchall()}
    found = periods.distinct_patients_any_period_job(spark, root, SPANS).collect()
    got = {(str(r.first_date), str(r.last_date), r.department_id): r.patients_est for r in found}
    assert got.keys() == expected.keys() and len(got) == len(found)
    assert all(abs(got[k] - n) <= max(0.05 * n, 2) for k, n in expected.items())
