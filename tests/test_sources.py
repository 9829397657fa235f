"""Round trips through the sources and sinks, and name normalisation by brute force."""

import os
import tempfile
import unicodedata
import uuid
from collections import defaultdict

import pytest

from tests.oracle import rows_of_spark
from wardlens.plans import inpatient, outpatient, pharmacy
from wardlens.sources import Tables
from wardlens.sources.export import export_reports

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_json_export_round_trip(spark, sf001):
    t = Tables(spark, sf001)
    reports = {
        "opd_bill": outpatient.opd_bill(t.outpatient_billing),
        "inp_discharge": inpatient.inp_discharge(t.discharges, t.inpatient_admissions, t.departments),
    }
    out = os.path.join(tempfile.mkdtemp(prefix="wardlens-export-"), "r")
    manifest = {r.report_id: r for r in export_reports(spark, reports, out).collect()}
    for rid, df in reports.items():
        back = spark.read.schema(df.schema).json(f"{out}/{rid}")
        assert rows_of_spark(back) == rows_of_spark(df)
        assert manifest[rid].total == df.count() and manifest[rid].columns == df.columns


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_conflicts_match_brute_force(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    meds = Tables(spark, root).medicines
    groups = defaultdict(set)
    spellings = defaultdict(set)
    for r in meds.select("id", "generic_name").collect():
        if r.generic_name is None:
            continue
        name = unicodedata.normalize("NFKC", r.generic_name).strip()
        groups[name].add(r.id)
        spellings[name].add(r.generic_name)
    want = {n: (sorted(ids), len(spellings[n])) for n, ids in groups.items() if len(ids) >= 2}
    got = {r.name: (r.ids, r.spellings) for r in pharmacy.medicine_name_conflicts(meds).collect()}
    assert got == want
