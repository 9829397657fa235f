"""How medicines are bought, kept and used: stock cover, purchase prices, and lots traced to prescriptions.

A few medicines make up much of all prescriptions.  No step therefore holds
all lines of one medicine: amounts are first added up per medicine and day,
running totals pass over these days, and lines meet only those of their own
day or their own stretch of units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.functions import round_half_up
from wardlens.operators import one_per_id
from wardlens.sources import Tables

USE_DAYS = 90
#: Units of a medicine that are matched in one group.
UNITS_PER_BLOCK = 1000


def units(quantity: str) -> Column:
    """A quantity as a whole number, NULL and negative ones as 0."""
    return F.greatest(F.coalesce(quantity, F.lit(0)), F.lit(0)).cast("bigint")


def drug_stock_cover(medicines: DataFrame, purchases: DataFrame, prescriptions: DataFrame, as_of: str) -> DataFrame:
    """Per medicine its stock, how many days it lasts, and how much of it expires unused.

    Every day after ``as_of`` uses the mean of the last 90, from the batch that expires first.  What expires is the
    largest lead that cumulative stock ever has over cumulative use: for each expiry date, the stock that expires up to
    then less what can be used by then.
    """
    today = F.lit(as_of).cast("date")
    lines = one_per_id(prescriptions.select("id", "medicine_id", "quantity", "prescribed_at"))
    day = F.col("prescribed_at").cast("date")
    used = lines.where((day > F.date_sub(today, USE_DAYS)) & (day <= today))
    used = used.groupBy("medicine_id").agg(F.sum(units("quantity")).alias("used"))
    batches = one_per_id(purchases.where("batch_no IS NOT NULL").select("id", "medicine_id", "stock_qty", "expiry_date"))
    batches = batches.where(F.isnull("expiry_date") | (F.col("expiry_date") > today))
    expiring = batches.groupBy("medicine_id", "expiry_date").agg(F.sum(units("stock_qty")).alias("stock"))
    up_to = Window.partitionBy("medicine_id").orderBy("expiry_date")
    by_date = expiring.join(used, "medicine_id", "left").withColumn(
        "lead",
        F.when(
            F.col("expiry_date").isNotNull(),
            F.sum(F.when(F.col("expiry_date").isNotNull(), F.col("stock"))).over(up_to) * USE_DAYS
            - F.coalesce("used", F.lit(0)) * F.date_diff("expiry_date", today),
        ),
    )
    stock = by_date.groupBy("medicine_id").agg(F.sum("stock").alias("stock"), F.max("lead").alias("lead"))
    known = medicines.select(F.col("id").alias("medicine_id")).join(used, "medicine_id", "left").join(stock, "medicine_id", "left")
    exact = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(24,2)")
    return known.select(
        "medicine_id",
        F.coalesce("used", F.lit(0)).cast("bigint").alias("used_90d"),
        F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"),
        round_half_up(F.try_divide(exact("stock") * USE_DAYS, exact("used")), 1).alias("cover_days"),
        round_half_up(exact(F.greatest("lead", F.lit(0))) / F.lit(USE_DAYS), 2).alias("will_expire"),
    )


def received(purchases: DataFrame, *columns: str) -> DataFrame:
    """Purchases of medicines that arrived, each id once, with a quantity above 0."""
    rows = one_per_id(purchases.select("id", "medicine_id", "received_on", "quantity", *columns))
    return rows.where("medicine_id IS NOT NULL AND received_on IS NOT NULL AND quantity > 0")


def prescription_cost_asof(prescriptions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each prescribed line with the last purchase of its medicine up to that day, its cost and the margin.

    The last purchase is looked up once per medicine and day, so a popular medicine brings its days to one task, and its
    lines are spread by day.
    """
    bought = received(purchases, "amount").where("amount > 0")
    last = F.max(F.struct("id", "quantity", "amount")).alias("purchase")
    prices = bought.groupBy("medicine_id", F.col("received_on").alias("day")).agg(last)
    lines = one_per_id(prescriptions.select("id", "medicine_id", "quantity", "amount", "prescribed_at"))
    lines = lines.withColumn("day", F.col("prescribed_at").cast("date"))
    days = lines.select("medicine_id", "day").where("medicine_id IS NOT NULL").distinct()
    so_far = Window.partitionBy("medicine_id").orderBy("day")
    known = days.join(prices, ["medicine_id", "day"], "full").select(
        "medicine_id", "day", F.last("purchase", ignorenulls=True).over(so_far).alias("purchase")
    )
    paid = F.col("quantity").cast("decimal(10,0)") * F.col("purchase.amount") / F.col("purchase.quantity").cast("decimal(10,0)")
    cost = round_half_up(paid, 2, 24)
    return lines.join(known, ["medicine_id", "day"], "left").select(
        "id", "medicine_id", F.col("purchase.id").alias("purchase_id"), cost.alias("cost"),
        (F.col("amount") - cost).cast("decimal(25,2)").alias("margin"),
    )


def unit_ranges(rows: DataFrame, day: Column, *order: str) -> DataFrame:
    """``rows`` (medicine_id, quantity) with the units before them (``start``) and up to them (``stop``) in their medicine."""
    rows = rows.withColumn("day", day)
    daily = rows.groupBy("medicine_id", "day").agg(F.sum("quantity").alias("in_day"))
    before = F.sum("in_day").over(Window.partitionBy("medicine_id").orderBy("day")) - F.col("in_day")
    within = F.sum("quantity").over(Window.partitionBy("medicine_id", "day").orderBy(*order))
    placed = rows.withColumn("within", within).join(daily.withColumn("before", before), ["medicine_id", "day"])
    stop = F.col("before") + F.col("within")
    return placed.select("id", "medicine_id", (stop - F.col("quantity")).alias("start"), stop.alias("stop"))


def in_blocks(ranges: DataFrame) -> DataFrame:
    """``ranges`` once for every block of units they reach into."""
    block = lambda c: F.floor(c / F.lit(UNITS_PER_BLOCK))
    return ranges.withColumn("block", F.explode(F.sequence(block(F.col("start")), block(F.col("stop") - 1))))


def purchase_lot_usage(purchases: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Which purchase the units of each prescribed line came from, first in first out.

    Purchased and prescribed units of a medicine are numbered in their order, and equal numbers belong together.  The
    ranges meet block by block; a pair counts in the block where its shared units begin.  Units used beyond all purchases
    have no purchase.
    """
    bought = unit_ranges(received(purchases), F.col("received_on"), "id")
    lines = one_per_id(prescriptions.select("id", "medicine_id", "quantity", "prescribed_at"))
    lines = lines.where("medicine_id IS NOT NULL AND quantity > 0")
    used = unit_ranges(lines, F.col("prescribed_at").cast("date"), "prescribed_at", "id")
    u, p = in_blocks(used).alias("u"), in_blocks(bought).alias("p")
    start, stop = F.greatest("u.start", "p.start"), F.least("u.stop", "p.stop")
    same = (F.col("u.medicine_id") == F.col("p.medicine_id")) & (F.col("u.block") == F.col("p.block"))
    met = u.join(p, same & (start < stop) & (F.floor(start / F.lit(UNITS_PER_BLOCK)) == F.col("u.block")))
    traced = met.select(
        F.col("u.id").alias("prescription_item_id"), F.col("p.id").alias("purchase_id"), "u.medicine_id",
        (stop - start).cast("bigint").alias("units"),
    )
    total = bought.groupBy("medicine_id").agg(F.max("stop").alias("bought"))
    open_from = F.greatest("start", F.coalesce("bought", F.lit(0)))
    beyond = used.join(total, "medicine_id", "left").where(F.col("stop") > open_from)
    return traced.unionByName(
        beyond.select(
            F.col("id").alias("prescription_item_id"), F.lit(None).cast("bigint").alias("purchase_id"), "medicine_id",
            (F.col("stop") - open_from).cast("bigint").alias("units"),
        )
    )


def drug_stock_cover_job(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    t = Tables(spark, root)
    return drug_stock_cover(t.medicines, t.purchase_items, t.prescription_items, as_of)


def prescription_cost_asof_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return prescription_cost_asof(t.prescription_items, t.purchase_items)


def purchase_lot_usage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return purchase_lot_usage(t.purchase_items, t.prescription_items)
