"""Pharmacy reports and analyses: stock, prescriptions, consumables, purchasing."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from wardlens.functions import exact_mean, percent, round_half_up, strip_white_space
from wardlens.operators import one_per_id, report_order
from wardlens.operators.baskets import basket_items, frequent_sets, pair_support
from wardlens.sources import Tables, work_dir
from wardlens.sources.sinks import write_table
from wardlens.vocabulary import EXPIRY_NORMAL, INSURED, NEAR_EXPIRY, SELF_PAID

SUM = DecimalType(24, 2)

DRUG_STOCK_ORDER = ("expiry_date",)
DRUG_RX_ORDER = (("total_amount", "desc"),)
DRUG_CONS_ORDER = (("stock_value", "desc"),)


def expires_within(expiry: Column, as_of: Column, months: int = 3) -> Column:
    """True when ``expiry`` is on or before ``as_of`` plus ``months`` calendar months.

    ``add_months`` clamps to the month end: 1998-11-30 plus three months
    is 1999-02-28.  Expired batches are included.
    """
    return expiry <= F.add_months(as_of, months)


def drug_stock(batches: DataFrame, medicines: DataFrame, suppliers: DataFrame, as_of=None, months: int = 3) -> DataFrame:
    """One row per stock batch with medicine details, supplier and a near-expiry label.

    ``as_of`` is a date or 'YYYY-MM-DD' text; the default is today.
    """
    cutoff_base = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    med = medicines.select(
        F.col("id").alias("medicine_id"), F.col("generic_name").alias("medicine"), "category", "specification"
    )
    sup = suppliers.select(F.col("id").alias("supplier_id"), F.col("supplier_name").alias("supplier"))
    rows = batches.join(med, "medicine_id").join(sup, "supplier_id", "left")
    label = F.when(expires_within(F.col("expiry_date"), cutoff_base, months), F.lit(NEAR_EXPIRY)).otherwise(
        F.lit(EXPIRY_NORMAL)
    )
    out = rows.select(
        "medicine", "category", "specification", F.col("stock_qty").cast("int").alias("stock_qty"),
        F.col("retail_price").cast(DecimalType(14, 2)).alias("retail_price"), "expiry_date", "batch_no",
        "supplier", label.alias("expiry_status"),
    )
    return report_order(out, *DRUG_STOCK_ORDER)


def drug_rx(items: DataFrame, medicines: DataFrame) -> DataFrame:
    """Prescribed use per generic name and category: prescriptions, quantity, total and mean amount.

    Lines meet the catalogue (a master list Spark broadcasts when its
    statistics show it small) and are grouped by name, so two ids with
    one name share a row and a prescription counts once per name.
    """
    lines = one_per_id(items.select("id", "prescription_id", "medicine_id", "quantity", "amount"))
    med = medicines.select(F.col("id").alias("medicine_id"), F.col("generic_name").alias("medicine"), "category")
    out = lines.join(med, "medicine_id").groupBy("medicine", "category").agg(
        F.count_distinct("prescription_id").alias("prescriptions"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("amount").cast(SUM).alias("total_amount"),
        exact_mean("amount", 2).alias("avg_amount"),
    )
    return report_order(out, *DRUG_RX_ORDER)


def drug_cons(consumables: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per consumable: stock value, supplier (kept when unknown) and coverage label."""
    sup = suppliers.select(F.col("id").alias("supplier_id"), F.col("supplier_name").alias("supplier"))
    rows = consumables.join(sup, "supplier_id", "left")
    value = round_half_up(F.col("stock_qty") * F.col("unit_price"), 2)
    coverage = F.when(F.col("is_medical_ins") == 1, F.lit(INSURED)).otherwise(F.lit(SELF_PAID))
    out = rows.select(
        F.col("item_name").alias("item"), "category", F.col("stock_qty").cast("int").alias("stock_qty"),
        F.col("unit_price").cast(DecimalType(14, 2)).alias("unit_price"), value.alias("stock_value"), "supplier",
        coverage.alias("coverage"),
    )
    return report_order(out, *DRUG_CONS_ORDER)


def kpi_medicines(medicines: DataFrame) -> DataFrame:
    """Card: catalogue rows (not distinct names)."""
    return medicines.agg(F.count(F.lit(1)).cast("bigint").alias("value"))


@F.pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (full-width letters and digits become half-width)."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


def medicine_name_conflicts(medicines: DataFrame) -> DataFrame:
    """Generic names held by two or more ids once width and edge spacing are ignored.

    Runs over the catalogue (a master list); the per-name id arrays hold
    the ids that share one name.
    """
    named = medicines.select("id", "generic_name", strip_white_space(nfkc("generic_name")).alias("name"))
    g = named.groupBy("name").agg(
        F.array_sort(F.collect_set("id")).alias("ids"),
        F.count_distinct("id").alias("id_count"),
        F.count_distinct("generic_name").alias("spellings"),
    )
    return g.where(F.col("id_count") >= 2)


def top_drugs_per_department(items: DataFrame, registrations: DataFrame, top: int = 10, buckets: int = 32) -> DataFrame:
    """The ``top`` medicines by prescribed amount in each department of the registration.

    Lines are summed per (registration, medicine) before meeting the
    registrations, then per (department, medicine).  Ranking runs in two
    stages so no task holds a whole department: first the ``top`` rows of
    each (department, medicine-hash bucket), then the ``top`` of those at
    most ``buckets`` × ``top`` rows per department.  The order (amount
    descending, smaller medicine id first) is total, so both stages agree
    with a single ranking.
    """
    lines = one_per_id(items.select("id", "registration_id", "medicine_id", "amount")).where(
        F.col("medicine_id").isNotNull() & F.col("amount").isNotNull()
    )
    per_reg = lines.groupBy("registration_id", "medicine_id").agg(
        F.sum("amount").alias("a"), F.count(F.lit(1)).alias("n")
    )
    regs = one_per_id(registrations.select(F.col("id").alias("registration_id"), "department_id"), "registration_id")
    per = per_reg.join(regs.where(F.col("department_id").isNotNull()), "registration_id").groupBy(
        "department_id", "medicine_id"
    ).agg(F.sum("a").cast(SUM).alias("total_amount"), F.sum("n").cast("bigint").alias("lines"))
    order = [F.col("total_amount").desc(), F.col("medicine_id").asc()]
    bucket = F.pmod(F.xxhash64("medicine_id"), F.lit(buckets))
    first = per.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("department_id", "_bucket").orderBy(*order))
    ).where(F.col("_r") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("department_id").orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= top).select("department_id", "rank", "medicine_id", "total_amount", "lines")


def co_prescribed_pairs(items: DataFrame, min_count: int = 20) -> DataFrame:
    """Medicine pairs on at least ``min_count`` prescriptions, with support."""
    lines = one_per_id(items.select("id", "prescription_id", "medicine_id"))
    pairs = pair_support(basket_items(lines), min_count)
    return pairs.select(
        F.col("item_a").alias("medicine_a"), F.col("item_b").alias("medicine_b"),
        F.col("baskets").alias("prescriptions"), "support",
    )


def frequent_drug_sets(items: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Medicine sets of any size on at least ``min_share`` of the prescriptions."""
    lines = one_per_id(items.select("id", "prescription_id", "medicine_id"))
    sets = frequent_sets(basket_items(lines), min_share)
    return sets.select(F.col("items").alias("medicines"), "size", "baskets", "support")


def approx_top_medicines(items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` medicines by number of lines.

    Counts are exact, which is within any error bound: one aggregation
    with map-side partial counts, so only one row per medicine and map
    task crosses the shuffle, then Spark's top-k (``TakeOrderedAndProject``)
    keeps ``top`` rows per partition before merging.
    """
    lines = one_per_id(items.select("id", "medicine_id")).where(F.col("medicine_id").isNotNull())
    counts = lines.groupBy("medicine_id").agg(F.count(F.lit(1)).alias("lines_est"))
    return counts.orderBy(F.col("lines_est").desc(), F.col("medicine_id").asc()).limit(top)


def drug_stock_cost(batches: DataFrame, medicines: DataFrame) -> DataFrame:
    """Stock value per drug category, at cost (catalogue unit price) and at batch retail price."""
    med = medicines.select(F.col("id").alias("medicine_id"), "category", "unit_price")
    rows = batches.join(med, "medicine_id")
    out = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_distinct("medicine_id").alias("medicines"),
        F.sum("stock_qty").cast("bigint").alias("stock_qty"),
        F.sum(F.col("stock_qty") * F.col("unit_price")).cast(SUM).alias("cost_value"),
        F.sum("retail_price").cast(SUM).alias("retail_value"),
    )
    return report_order(out, ("cost_value", "desc"))


def purchasing_analysis(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Purchases per supplier: lines, distinct items, quantity, amount and share of all purchases.

    ``purchases`` has ``supplier_id``, ``medicine_id``, ``quantity`` and
    ``amount``.  The per-supplier aggregate is written once under
    ``spark.checkpoint.dir``; the rows and the grand total (a scalar
    subquery) both read the stored aggregate, so the purchase lines are
    scanned once and no single-partition window is needed.
    """
    spark = purchases.sparkSession
    per = purchases.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("medicine_id").alias("items"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast(SUM).alias("amount"),
        exact_mean("amount", 2).alias("avg_line_amount"),
    )
    per = write_table(per, work_dir(spark, "purchasing_analysis"))
    grand = per.select(F.sum("amount")).scalar()
    sup = suppliers.select(F.col("id").alias("supplier_id"), F.col("supplier_name").alias("supplier"))
    out = per.join(sup, "supplier_id", "left").select(
        "supplier_id", "supplier", "lines", "items", "quantity", "amount", "avg_line_amount",
        percent("amount", grand, 2).alias("amount_pct"),
    )
    return report_order(out, ("amount", "desc"))


# Jobs over the tables under ``root``.

def drug_rx_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return drug_rx(t.prescription_items, t.medicines)


def kpi_medicines_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi_medicines(Tables(spark, root).medicines)


def medicine_name_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return medicine_name_conflicts(Tables(spark, root).medicines)


def top_drugs_per_department_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_drugs_per_department(t.prescription_items, t.outpatient_registrations)


def co_prescribed_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return co_prescribed_pairs(Tables(spark, root).prescription_items)


def frequent_drug_sets_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_drug_sets(Tables(spark, root).prescription_items)


def approx_top_medicines_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_medicines(Tables(spark, root).prescription_items)


# Reference SQL (DuckDB dialect) used as independent checks.

KPI_MEDICINES_SQL = "SELECT count(*) AS value FROM medicines"

DRUG_RX_SQL = """
WITH l AS (SELECT DISTINCT id, prescription_id, medicine_id, quantity, amount FROM prescription_items),
g AS (SELECT m.generic_name AS medicine, m.category, count(DISTINCT l.prescription_id) AS prescriptions,
             sum(l.quantity) AS total_quantity, CAST(sum(l.amount) AS DECIMAL(24,2)) AS total_amount,
             CAST(sum(l.amount) * 100 AS HUGEINT) AS s, count(l.amount) AS n
      FROM l JOIN medicines m ON l.medicine_id = m.id GROUP BY 1, 2)
SELECT medicine, category, prescriptions, total_quantity, total_amount,
       CAST(sign(s) * ((2 * abs(s) + n) // nullif(2 * n, 0)) / 100 AS DECIMAL(18,2)) AS avg_amount
FROM g
"""

TOP_DRUGS_PER_DEPARTMENT_SQL = """
WITH l AS (SELECT DISTINCT id, registration_id, medicine_id, amount FROM prescription_items
           WHERE medicine_id IS NOT NULL AND amount IS NOT NULL),
r AS (SELECT DISTINCT id, department_id FROM outpatient_registrations WHERE department_id IS NOT NULL),
g AS (SELECT r.department_id, l.medicine_id, CAST(sum(l.amount) AS DECIMAL(24,2)) AS total_amount, count(*) AS lines
      FROM l JOIN r ON l.registration_id = r.id GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY department_id ORDER BY total_amount DESC, medicine_id) AS INTEGER)
               AS rank FROM g)
SELECT department_id, rank, medicine_id, total_amount, lines FROM k WHERE rank <= 10
"""

BAR_TOP_DRUGS_SQL = """
WITH l AS (SELECT DISTINCT id, prescription_id, medicine_id, quantity, amount FROM prescription_items),
g AS (SELECT m.generic_name AS medicine, m.category, count(DISTINCT l.prescription_id) AS prescriptions,
             sum(l.quantity) AS total_quantity, CAST(sum(l.amount) AS DECIMAL(24,2)) AS total_amount,
             CAST(sum(l.amount) * 100 AS HUGEINT) AS s, count(l.amount) AS n
      FROM l JOIN medicines m ON l.medicine_id = m.id GROUP BY 1, 2),
x AS (SELECT *, CAST(sign(s) * ((2 * abs(s) + n) // nullif(2 * n, 0)) / 100 AS DECIMAL(18,2)) AS avg_amount FROM g),
o AS (SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, medicine NULLS FIRST, category NULLS FIRST,
                                     prescriptions NULLS FIRST, total_quantity NULLS FIRST, avg_amount NULLS FIRST)
                  AS INTEGER) AS pos, medicine, total_amount FROM x)
SELECT pos, coalesce(substr(medicine, 1, 10), 'None') AS label, coalesce(CAST(total_amount AS DOUBLE), 0) AS value
FROM o WHERE pos <= 15
"""

APPROX_TOP_MEDICINES_SQL = """
SELECT medicine_id, count(*) AS lines_est
FROM (SELECT DISTINCT id, medicine_id FROM prescription_items WHERE medicine_id IS NOT NULL)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""
