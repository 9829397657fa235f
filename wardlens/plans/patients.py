"""Which patient records belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.components import connected_components
from wardlens.sources import Tables


def patient_master_index(patients: DataFrame) -> DataFrame:
    """One row per record: patient_id, person_id (the smallest id of the person's records) and their number.

    Records belong together when their document numbers agree, ignoring case and white space, or when name, birth date
    and phone all do; this carries over along chains of any length.  NULLs and blank document numbers agree with nothing.
    Each record is linked with the first one of its document or contact, so common values form no pairs.
    """
    document = F.regexp_replace(F.lower("document_no"), r"(?U)\s+", "")
    visible = document.rlike(r"[^\p{Z}\p{C}]")
    contact = F.when(
        F.col("name").isNotNull() & F.col("birth_date").isNotNull() & F.col("phone").isNotNull(),
        F.struct("name", "birth_date", "phone"),
    )

    def links(key) -> DataFrame:
        keyed = patients.select("id", key.alias("key")).where("id IS NOT NULL AND key IS NOT NULL")
        return keyed.join(keyed.groupBy("key").agg(F.min("id").alias("first_id")), "key").select("id", "first_id")

    linked = links(F.when(visible, document)).unionByName(links(contact))
    found = connected_components(linked).withColumnRenamed("node", "id")
    person = F.coalesce("component", "id")
    records = patients.select("id").where("id IS NOT NULL").distinct().join(found, "id", "left")
    records = records.select(F.col("id").alias("patient_id"), person.alias("person_id"))
    return records.join(records.groupBy("person_id").agg(F.count("*").alias("records")), "person_id").select(
        "patient_id", "person_id", "records"
    )


def patient_master_index_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_master_index(Tables(spark, root).patients)


PATIENT_MASTER_INDEX_SQL = r"""
WITH RECURSIVE p AS (
    SELECT DISTINCT id, CASE WHEN regexp_matches(document_no, '[^\s\p{Z}\p{C}]')
           THEN regexp_replace(lower(document_no), '[\s\x0B\x{85}\p{Z}]+', '', 'g') END AS doc, name, birth_date, phone
    FROM patients WHERE id IS NOT NULL
),
e AS (
    SELECT a.id AS x, b.id AS y FROM p a JOIN p b ON a.doc = b.doc
    UNION
    SELECT a.id, b.id FROM p a JOIN p b ON a.name = b.name AND a.birth_date = b.birth_date AND a.phone = b.phone
),
r AS (SELECT id, id AS other FROM p UNION SELECT r.id, e.y FROM r JOIN e ON r.other = e.x),
g AS (SELECT id AS patient_id, min(other) AS person_id FROM r GROUP BY 1)
SELECT patient_id, person_id, count(*) OVER (PARTITION BY person_id) AS records FROM g
"""
