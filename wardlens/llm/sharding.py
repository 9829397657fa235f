"""Placing documents on shards through a lookup table that changes little when shards come or go.

The table has a prime number of slots.  Every shard walks the slots in an
order of its own, given by a start and a step from its name; the shards
take turns, each claiming the next free slot of its order, until all slots
are taken.  Shares differ by one slot at most, and removing a shard moves
few slots besides its own.  A document's slot is the hash of its key, so a
placement is one look-up in a broadcast table of ``SLOTS`` rows.

Defined cases: a document without a key is placed by its text, so many of
them spread over all shards; repeated keys share a shard; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that owns it; ``slots`` must be prime and exceed the number of shards."""
    if not shards or len(set(shards)) != len(shards) or slots <= len(shards):
        raise ValueError("shard names must be distinct, one at least, and fewer than the slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as (slot, shard)."""
    rows = [(slot, shards[owner]) for slot, owner in enumerate(fill_table(shards, slots))]
    return spark.createDataFrame(rows, "slot bigint, shard string")


def place_documents(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` and ``shard``, which must be new names; no shuffle, the broadcast has ``slots`` rows."""
    if clash := {"slot", "shard"} & {c.lower() for c in docs.columns}:
        raise ValueError(f"the documents already have the columns {sorted(clash)}")
    rest = F.when(F.col(key).isNull(), F.col("text"))
    slot = F.pmod(F.xxhash64(F.col(key).cast("string"), rest), F.lit(slots))
    table = lookup_table(docs.sparkSession, shards, slots)
    return docs.withColumn("slot", slot).join(F.broadcast(table), "slot")


def write_shards(docs: DataFrame, shards: Sequence[str], out: str, key: str = "doc_id") -> DataFrame:
    """Write ``docs`` as Parquet with one folder per shard and return the stored table.

    Rows are dealt out by shard; Spark splits a shard that is too large for one task into several files.
    """
    placed = place_documents(docs, shards, key)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(out)
    schema = placed.schema
    return docs.sparkSession.read.schema(schema).parquet(out)
