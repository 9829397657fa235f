"""Market-basket operators over prescription lines.

A basket is the set of distinct medicines on one prescription.

``pair_support`` counts, for every pair of medicines, the baskets that
hold both.  It prunes first: a pair can reach ``min_count`` baskets only
if each of its medicines does, so lines of rarer medicines are dropped
before any pairing (the Apriori property; exact, not a cap).  Pairs are
then formed by a self-join on the prescription key and counted with a
map-side partial aggregation.

``frequent_sets`` mines sets of every size with Spark ML's FP-growth,
which distributes the search by item groups instead of enumerating the
subsets of each basket.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that the items of a basket are dealt into before pairing.
ITEM_GROUPS = 4


def basket_items(lines: DataFrame, basket: str = "prescription_id", item: str = "medicine_id") -> DataFrame:
    """Distinct ``(basket, item)`` pairs with a non-NULL item."""
    return lines.where(F.col(item).isNotNull()).select(basket, item).distinct()


def pair_support(
    items: DataFrame,
    min_count: int,
    basket: str = "prescription_id",
    item: str = "medicine_id",
) -> DataFrame:
    """Unordered item pairs found together in at least ``min_count`` baskets.

    Returns ``item_a < item_b``, ``baskets`` and ``support`` (baskets / N,
    N the number of non-empty baskets).

    The items of every basket fall into ``ITEM_GROUPS`` groups, and pairs are
    formed for one pair of groups at a time, so a large basket is shared by
    several tasks.
    """
    frequent = items.groupBy(item).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= min_count)
    kept = items.join(frequent.select(item), item, "left_semi")
    n_baskets = items.select(F.count_distinct(basket)).first()[0]
    group = F.pmod(F.xxhash64(item), F.lit(ITEM_GROUPS)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(ITEM_GROUPS - 1)))
    a = kept.select(basket, F.col(item).alias("item_a"), group.alias("_ga"), others.alias("_gb"))
    b = kept.select(basket, F.col(item).alias("item_b"), others.alias("_ga"), group.alias("_gb"))
    pairs = a.join(b, [basket, "_ga", "_gb"]).where("item_a < item_b")
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counted.where(F.col("baskets") >= min_count).select(
        "item_a", "item_b", "baskets", (F.col("baskets") / n_baskets).cast("double").alias("support")
    )


def least_count(share: float, total: int) -> int:
    """The smallest whole number that is at least ``share`` of ``total``, for shares such as 0.07 or 4/202."""
    return max(1, math.ceil(Decimal(str(share)) * total - Decimal("1e-9")))


def frequent_sets(
    items: DataFrame,
    min_share: float,
    basket: str = "prescription_id",
    item: str = "medicine_id",
) -> DataFrame:
    """Every item set held by at least ``min_share`` of the non-empty baskets.

    Returns ``items`` (ascending array), ``size``, ``baskets`` and ``support``.

    Items below the threshold are dropped first (no set holding them can
    qualify).  At most (mean basket size / ``min_share``) items remain, which
    bounds the rows that FP-growth reads, whatever the number of baskets.
    """
    if min_share <= 0:
        raise ValueError("min_share must be positive: every set of every basket would qualify")
    n_baskets = items.select(F.count_distinct(basket)).first()[0]
    need = least_count(min_share, n_baskets)
    frequent = items.groupBy(item).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= need)
    kept = items.join(frequent.select(item), item, "left_semi")
    carts = kept.groupBy(basket).agg(F.collect_set(item).alias("items"))
    n_carts = carts.count()
    if n_carts == 0:
        schema = "items array<bigint>, size int, baskets bigint, support double"
        return items.sparkSession.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / n_carts, minConfidence=1.0).fit(carts)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"), (F.col("freq") / F.lit(n_baskets)).cast("double").alias("support"),
    )
