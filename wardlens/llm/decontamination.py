"""Finding benchmark passages in documents, also where words were replaced.

A mask says which words from a place on count; the others are ignored.  The
words that count are hashed at every word of benchmark and documents, and
equal hashes are joined.  A replaced word spoils only the masks that look at
it.  Each hit says how document and benchmark item lie over each other; there
the words are compared one by one.  A document holds an item where, of some
``WINDOW`` words in a row of the item (of all, if it has fewer), the share
``MIN_SHARE`` agrees.

The masks are chosen for each length of item so that, however the allowed
number of words is replaced, one of them sees only equal words.  Short items
need more masks and masks of fewer words; documents are hashed only with
those that the benchmark's lengths need.

Words are runs of letters and digits in lower case.  The benchmark's
hashes are broadcast only if they are at most ``BROADCAST_ROWS``; beyond
that Spark joins by a shuffle on the hash.

Defined cases: null texts and those without a word hold nothing and are held
by nothing.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most words a mask spans, and the most that count.
SPAN = 8
COUNTED = 5
WINDOW = 13
MIN_SHARE = 0.8
BROADCAST_ROWS = 1_000_000


def choose_masks() -> dict[tuple[int, ...], list[int]]:
    """The places that count in each mask, from 0, and the item lengths it is for; ``WINDOW`` stands for longer ones."""
    chosen: dict[tuple[int, ...], list[int]] = {}
    for length in range(WINDOW, 0, -1):
        replaced = max(k for k in range(length) if (length - k) / length >= MIN_SHARE)
        counted = min(COUNTED, length - replaced)
        masks = [(0, *rest) for rest in combinations(range(1, min(length, SPAN)), counted - 1)]

        def missed(mask: tuple[int, ...], cases: list[tuple[int, ...]], length: int = length) -> list[tuple[int, ...]]:
            starts = range(length - mask[-1])
            return [c for c in cases if all(any(at + i in c for i in mask) for at in starts)]

        cases = list(combinations(range(length), replaced))
        while cases:
            left = {mask: missed(mask, cases) for mask in masks}
            best = min(masks, key=lambda m: (m not in chosen or len(left[m]) == len(cases), len(left[m])))
            chosen.setdefault(best, []).append(length)
            cases = left[best]
    return chosen


MASKS = choose_masks()


def words(text: Column) -> Column:
    """The hash of each word."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    return F.transform(F.filter(F.split(plain, " "), lambda w: w != ""), lambda w: F.xxhash64(w))


def seeds(table: DataFrame, lengths: list[int], own_length: bool) -> DataFrame:
    """One row per mask and word place, with the hash of the words that count.

    ``table`` has the array ``words``; ``at`` is the place of the mask's first word, from 0.  The masks are those for
    items of one of the ``lengths``, with ``own_length`` only those for the row's own length.
    """
    keys = []
    for m, (mask, used) in enumerate(MASKS.items()):
        if set(used) & set(lengths):
            fits = F.col("at") + mask[-1] < F.size("words")
            if own_length:
                fits = fits & F.least(F.size("words"), F.lit(WINDOW)).isin(used)
            keys.append(F.when(fits, F.xxhash64(F.lit(m), *[F.get("words", F.col("at") + i) for i in mask])))
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    seed = F.explode(F.array(*keys) if keys else F.array().cast("array<bigint>"))
    return table.select("*", F.explode(places).alias("at")).select("*", seed.alias("seed")).where("seed IS NOT NULL")


def agreement(item: Column, document: Column) -> Column:
    """The largest share of equal places in ``WINDOW`` neighbouring places of two arrays."""
    width = F.least(F.size(item), F.lit(WINDOW))
    same = F.transform(item, lambda w, i: F.coalesce((w == F.get(document, i)).cast("int"), F.lit(0)))
    sums = F.transform(
        F.sequence(F.lit(1), F.size(item) - width + 1),
        lambda start: F.aggregate(F.slice(same, start, width), F.lit(0), lambda a, b: a + b),
    )
    return F.array_max(sums) / width


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item it holds, as (doc_id, item_id, share).

    The documents' seeds meet the benchmark's inside the scan; a hit takes along only the words beside it.  Hits that
    lay the two texts over each other in the same way become one before words are compared.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(WINDOW))
    lengths = [r.size for r in items.select(size.alias("size")).where("size > 0").distinct().collect()]
    keys = seeds(items, lengths, True).select("seed", "item_id", F.col("at").alias("item_at"), F.size("words").alias("size"))
    keys = keys.distinct()
    if keys.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    hits = seeds(docs.select("doc_id", words(F.col("text")).alias("words")), lengths, False).join(keys, "seed")
    shift = F.col("at") - F.col("item_at")
    beside = F.slice("words", F.greatest(shift, F.lit(0)) + 1, F.col("size") + F.least(shift, F.lit(0)))
    laid = (
        hits.select("doc_id", "item_id", shift.alias("shift"), beside.alias("beside"))
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.first("beside").alias("beside"))
    )
    before = F.when(F.col("shift") < 0, F.array_repeat(F.lit(None).cast("long"), -F.col("shift").cast("int")))
    document = F.concat(F.coalesce(before, F.array().cast("array<bigint>")), "beside")
    return (
        laid.join(items, "item_id")
        .select("doc_id", "item_id", agreement(F.col("words"), document).alias("share"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"))
        .where(F.col("share") >= MIN_SHARE)
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; a null ``doc_id`` stays."""
    held = find_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)
