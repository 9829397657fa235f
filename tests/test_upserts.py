"""The keyed table of current bills: replays and split inputs give the same table."""

import tempfile

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from wardlens.plans.audits import compact_current_bills, read_current_bills, upsert_current_bills
from wardlens.plans.outpatient import billing_current
from wardlens.sources import Tables


def test_replay_and_split_merges_agree(spark, sf001):
    log = Tables(spark, sf001).outpatient_billing
    whole = rows_of_spark(billing_current(log))

    once = tempfile.mkdtemp(prefix="wardlens-upsert-") + "/t"
    upsert_current_bills(log, once, "a")
    assert rows_of_spark(read_current_bills(spark, once)) == whole
    upsert_current_bills(log, once, "a")
    upsert_current_bills(log, once, "b")
    assert rows_of_spark(read_current_bills(spark, once)) == whole

    split = tempfile.mkdtemp(prefix="wardlens-upsert-") + "/t"
    cut = log.select(F.percentile_approx("updated_at", 0.5)).first()[0]
    upsert_current_bills(log.where(F.col("updated_at") > cut), split, "late-first")
    upsert_current_bills(log.where(F.col("updated_at") <= cut), split, "early-second")
    assert rows_of_spark(read_current_bills(spark, split)) == whole


def test_compaction_keeps_the_table(spark, sf001):
    log = Tables(spark, sf001).outpatient_billing
    whole = rows_of_spark(billing_current(log))
    path = tempfile.mkdtemp(prefix="wardlens-upsert-") + "/t"
    parts = log.randomSplit([1.0, 1.0, 1.0], seed=7)
    upsert_current_bills(parts[0], path, "b001")
    upsert_current_bills(parts[1], path, "b002")
    assert compact_current_bills(spark, path) == "b002"
    assert compact_current_bills(spark, path) == "b002"
    upsert_current_bills(parts[2], path, "b003")
    upsert_current_bills(parts[0], path, "b001")
    assert rows_of_spark(read_current_bills(spark, path)) == whole
    assert compact_current_bills(spark, path) == "b003"
    assert rows_of_spark(read_current_bills(spark, path)) == whole
