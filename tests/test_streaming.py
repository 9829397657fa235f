"""Streaming jobs: batches in any number, restarts and replays."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from wardlens.plans import outpatient
from wardlens.sources import Tables
from wardlens.streaming import alerts, totals


def split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files named in arrival order: part 0 first."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/p{i:03d}")


def staged(folder, upto):
    """Paths of the first ``upto`` staged files."""
    out = []
    for i in range(upto):
        d = f"{folder}/p{i:03d}"
        out += [os.path.join(d, f) for f in sorted(os.listdir(d)) if f.endswith(".parquet")]
    return out


def test_bill_table_ignores_arrival_order(spark, sf001):
    bills = Tables(spark, sf001).outpatient_billing
    a = outpatient.billing_current(bills).collect()
    b = outpatient.billing_current(bills.orderBy(F.col("updated_at").desc()).repartition(5)).collect()
    assert sorted(a) == sorted(b)


def test_jobs_read_tables_stored_as_folders(spark, sf001):
    root = tempfile.mkdtemp(prefix="wardlens-folders-")
    Tables(spark, sf001).quality_metrics.repartition(3).write.parquet(f"{root}/quality_metrics.parquet")
    assert_same(alerts.stream_quality_alerts_job(spark, root), duck(sf001), alerts.QUALITY_ALERTS_SQL)
