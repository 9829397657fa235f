"""Data-quality jobs: validated ingest, orphan references, cleaned and reviewed tables.

Jobs here write their results (loaded tables, quarantine folders, review
tables) under an output folder and return DataFrames over what they
wrote, so counts come from the stored rows and nothing is computed twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import latest_version
from wardlens.plans.outpatient import registrations_clean, unbalanced_bills
from wardlens.schemas import HOSPITAL_SCHEMAS
from wardlens.sources import Tables, work_dir
from wardlens.sources.sinks import compact_upserted, read_upserted, upsert_log, write_table
from wardlens.sources.tables import conform, read_table

# Checked references: (table, column, target table).  Every target is
# matched on its ``id``.
REFERENCES = (
    ("outpatient_registrations", "department_id", "departments"),
    ("inpatient_admissions", "department_id", "departments"),
    ("surgeries", "department_id", "departments"),
    ("examinations", "department_id", "departments"),
    ("quality_metrics", "department_id", "departments"),
    ("staff", "department_id", "departments"),
    ("outpatient_registrations", "doctor_id", "staff"),
    ("surgeries", "surgeon_id", "staff"),
    ("examinations", "order_doctor_id", "staff"),
    ("prescription_items", "medicine_id", "medicines"),
    ("outpatient_billing", "registration_id", "outpatient_registrations"),
    ("prescription_items", "registration_id", "outpatient_registrations"),
    ("examinations", "registration_id", "outpatient_registrations"),
    ("discharges", "admission_id", "inpatient_admissions"),
    ("inpatient_billing", "admission_id", "inpatient_admissions"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_validate(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Load every hospital table under its declared schema and account for what was read.

    Writes ``out_dir/tables/<name>`` (the rows with a key) and
    ``out_dir/quarantine/<name>`` (rows whose key, the first declared
    column, is NULL).  Returns one row per table: rows read, distinct
    rows and NULL-key rows, counted from both.
    """
    base = out_dir.rstrip("/")

    def load(name: str) -> DataFrame:
        schema = HOSPITAL_SCHEMAS[name]
        read, key = conform(read_table(spark, root, name), schema), F.col(schema.fields[0].name)
        keyed = write_table(read.where(key.isNotNull()), f"{base}/tables/{name}")
        return keyed.unionByName(write_table(read.where(key.isNull()), f"{base}/quarantine/{name}"))

    names = list(HOSPITAL_SCHEMAS)
    with ThreadPoolExecutor(max_workers=8) as pool:
        loaded = dict(zip(names, pool.map(load, names)))
    parts = []
    for name in names:
        df = loaded[name]
        key = HOSPITAL_SCHEMAS[name].fields[0].name
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows_read"),
                F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
                F.count_if(F.col(key).isNull()).alias("null_key_rows"),
            )
        )
    return _union(parts)


def orphan_rows(table: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Distinct rows of ``table`` whose non-NULL ``column`` matches no ``target.id``."""
    ids = target.select(F.col("id").alias(column)).distinct()
    return table.where(F.col(column).isNotNull()).join(ids, column, "left_anti").distinct()


def orphan_reference_audit(t: Tables, out_dir: str) -> DataFrame:
    """Count dangling references, writing the orphan rows to ``out_dir/<table>.<column>``.

    Each check is an anti join against the target's ids, so only keys
    cross the shuffle from the target side.
    """
    base = out_dir.rstrip("/")

    def check(ref):
        table, column, target = ref
        path = f"{base}/{table}.{column}"
        stored = write_table(orphan_rows(t[table], column, t[target]), path)
        return stored.agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(column).alias("orphan_values"),
        )

    with ThreadPoolExecutor(max_workers=8) as pool:
        parts = list(pool.map(check, REFERENCES))
    return _union(parts)


# Upsert table of current bills.  It keeps two keyed logs: the latest
# version of each bill (``current``) and the set of (bill, version time)
# pairs seen (``versions``), from which the version count and first
# appearance are read.  Merging a batch twice, or batches in any order,
# gives the same table, and no bill's history is ever gathered into one
# row.

BILL_COLUMNS = ["registration_id", "pay_method", "total_amount", "insurance_pay", "self_pay", "status"]


def upsert_current_bills(billing: DataFrame, path: str, batch: str) -> None:
    """Merge a slice of the bill change log into the keyed table at ``path``."""
    base = path.rstrip("/")
    writes = [
        (latest_version(billing, "id", "updated_at", BILL_COLUMNS), f"{base}/current"),
        (billing.select("id", "updated_at").distinct(), f"{base}/versions"),
    ]
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda w: upsert_log(w[0], w[1], batch), writes))


def read_current_bills(spark: SparkSession, path: str) -> DataFrame:
    """The current-bill table: latest version per id, with version count and first appearance."""
    base = path.rstrip("/")
    rows = read_upserted(spark, f"{base}/current", "id", ["updated_at"], BILL_COLUMNS)
    seen = read_upserted(spark, f"{base}/versions", ["id", "updated_at"], []).groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("updated_at").alias("first_seen")
    )
    return rows.join(seen, "id").select("id", *BILL_COLUMNS, "updated_at", "versions", "first_seen")


def compact_current_bills(spark: SparkSession, path: str) -> str | None:
    """Fold the stored batches of the current-bill table into snapshots."""
    base = path.rstrip("/")
    compact_upserted(spark, f"{base}/versions", ["id", "updated_at"], [])
    return compact_upserted(spark, f"{base}/current", "id", ["updated_at"], BILL_COLUMNS)


# Jobs over the tables under ``root``; outputs go to a fresh folder.

def ingest_validate_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_validate(spark, root, work_dir(spark, "ingest_validate"))


def orphan_reference_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_reference_audit(Tables(spark, root), work_dir(spark, "orphan_reference_audit"))


def registrations_clean_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cleaned = registrations_clean(t.outpatient_registrations, t.departments, t.staff)
    return write_table(cleaned, work_dir(spark, "registrations_clean"))


def unbalanced_bills_job(spark: SparkSession, root: str) -> DataFrame:
    return write_table(unbalanced_bills(Tables(spark, root).outpatient_billing), work_dir(spark, "unbalanced_bills"))


def billing_current_job(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Upsert the whole change log into the keyed table at ``state`` (a fresh one by default) and return the table.

    Merging the same input again, as a replay or under another batch
    name, leaves the same table.
    """
    path = state or work_dir(spark, "billing_current")
    upsert_current_bills(Tables(spark, root).outpatient_billing, path, "changes")
    return read_current_bills(spark, path)


ORPHAN_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS orphan_rows,
       count(DISTINCT {column}) AS orphan_values
FROM (SELECT DISTINCT * FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {target}))"""
    for table, column, target in REFERENCES
)

INGEST_VALIDATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       (SELECT count(*) FROM {name} WHERE {schema.fields[0].name} IS NULL) AS null_key_rows"""
    for name, schema in HOSPITAL_SCHEMAS.items()
)
