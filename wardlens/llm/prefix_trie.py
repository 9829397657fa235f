"""The trie of conversation prefixes: which conversations begin alike, and what that saves.

A node is a distinct sequence of first turns; the root is the empty one.
Nodes are named by their smallest member and their depth.

Every prefix has a digest that is made from the digest of the prefix before
it and the turn.  A count-min sketch counts the digests.  It never counts too
low, so a prefix whose estimate is one belongs to a single conversation, and
so does all that follows it: these tails become nodes where they are read.
Only turns whose preceding prefix may be shared are shuffled and grouped
exactly; where the sketch counted too high, grouping finds one member.  The
sketch grows with the table up to ``MAX_WIDTH`` cells a row and is the only
thing that is broadcast.  Beyond that size it sorts out less, and results
stay the same.

No pass climbs the tree.  Each node is owned by its smallest member, and
whoever owns a node is a member of all nodes above it.  What a subtree holds
is therefore the sum over a node's members of what they own from there on,
which plain aggregation gives, however common a prefix is.

Defined cases: a null role or text counts as empty; null turns come first,
and rows of one turn number stand in order of role and digest; rows with a
null conv_id are left out; other columns are ignored; conversations without
any turn are members of the root alone; without conversations there is no
root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.sources.sinks import write_table
from wardlens.sources.workspace import work_dir

SKETCH_ROWS = 3
MIN_WIDTH, MAX_WIDTH = 1 << 16, 1 << 25
#: Cells that travel together when the sketches of all tasks are added up.
SEGMENT = 1 << 16
ROOT = bytes(16)
PREFIXES = "conv_id bigint, depth bigint, prefix binary, parent binary, words bigint, last boolean"


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, the root included: the digests of the prefix and of the one before it.

    ``words`` counts those of the last turn; ``last`` marks a conversation's full length.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("bigint")
    turn = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), turn.alias("digest"), words.alias("words"))
    start = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    rows = rows.unionByName(start.withColumn("start", F.lit(True)), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("start"), "turn", "role", "digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("conv_id", "digest", "words")), strict=True))
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            before, parent = None, None
            for depth, (_, digest, words) in enumerate(own):
                if before:
                    found.append((*before, False))
                prefix = hashlib.blake2b(parent + digest, digest_size=16).digest() if depth else ROOT
                before, parent = (conv_id, depth, prefix, parent, words or 0), prefix
                if len(found) >= 10_000:
                    yield as_batch(found)
                    found = []
            found.append((*before, True))
        if found:
            yield as_batch(found)

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types, strict=True)], names)

    names = ["conv_id", "depth", "prefix", "parent", "words", "last"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    return rows.mapInArrow(run, PREFIXES)


def cells(digests: pa.Array, width: int) -> np.ndarray:
    """The sketch cell of each 16-byte digest in each row of the sketch."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 2)
    rows = np.arange(1, SKETCH_ROWS + 1, dtype=np.uint64)[:, None]
    return ((halves[:, 0] + rows * (halves[:, 1] | np.uint64(1))) >> np.uint64(20)) % np.uint64(width)


def shared_cells(found: DataFrame, width: int) -> np.ndarray:
    """The count-min sketch of all prefixes, as bits: whether a cell counted more than one.

    Each task counts up to two; the counts of a segment are added up as they stream by.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            for row, at in zip(sketch, cells(batch.column("prefix"), width), strict=True):
                places, counts = np.unique(at, return_counts=True)
                row[places] = np.minimum(row[places] + counts, 2)
        for i, part in enumerate(sketch.reshape(-1, SEGMENT)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int32()), "counts": [part.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b.column("segment").to_pylist(), b.column("counts").to_pylist(), strict=True))
        for segment, own in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(SEGMENT, np.uint8)
            for _, counts in own:
                total = np.minimum(total + np.frombuffer(counts, np.uint8), 2)
            bits = np.packbits(total > 1).tobytes()
            yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [bits]})

    parts = found.select("prefix").mapInArrow(count, "segment int, counts binary")
    sums = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(add, "segment int, bits binary")
    out = np.zeros((SKETCH_ROWS * width // SEGMENT, SEGMENT // 8), np.uint8)
    for row in sums.collect():  # at most SKETCH_ROWS * MAX_WIDTH bits
        out[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(SKETCH_ROWS, -1)


def screened(found: DataFrame) -> DataFrame:
    """``found`` with ``open``: whether the prefix before a turn may be shared by several conversations."""
    width = min(max(1 << (2 * found.count()).bit_length(), MIN_WIDTH), MAX_WIDTH)
    sketch = found.sparkSession.sparkContext.broadcast(shared_cells(found, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = cells(batch.column("parent").fill_null(ROOT), width)
            bits = [(row[a >> np.uint64(3)] >> (7 - (a & np.uint64(7))).astype(np.uint8)) & 1 for row, a in zip(sketch.value, at, strict=True)]
            is_open = np.logical_and.reduce(bits) | (batch.column("depth").to_numpy() < 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(is_open)], [*batch.schema.names, "open"])

    return found.mapInArrow(run, f"{PREFIXES}, open boolean")


def end_digests(ends: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): the SHA-256 of the ascending conv_ids that end at each prefix, joined by commas."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b.column("prefix").to_pylist(), b.column("conv_id").to_pylist(), strict=True))
        for prefix, own in groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256(str(next(own)[1]).encode())
            for _, conv_id in own:
                digest.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_pydict({"prefix": [prefix], "ends_sha256": [digest.hexdigest()]})

    ordered = ends.select("prefix", "conv_id").repartition("prefix").sortWithinPartitions("prefix", "conv_id")
    return ordered.mapInArrow(run, "prefix binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names all conversations where some may have no turn.  Returns conv_id, depth,
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in the subtree), saved_tokens (words that
    need not be read again, over the subtree) and ends_sha256 (a digest of the members that end here).
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "prefix_trie")
    every = turns if conversations is None else conversations
    found = write_table(prefixes(turns, every), f"{folder}/prefixes")
    rows = write_table(screened(found), f"{folder}/screened")
    own_end = F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(F.lit("")), 256)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    tails = rows.where("NOT open").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(F.col("last"), none).otherwise(one).alias("n_children"), one.alias("n_leaves"),
        none.alias("saved_tokens"), own_end.alias("ends_sha256"),
    )

    maybe = rows.where("open").drop("open", "parent")
    nodes = maybe.groupBy("prefix").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.count_if("last").alias("ended")
    )
    shared = write_table(nodes.where("n_convs > 1"), f"{folder}/shared")
    known = maybe.join(shared, "prefix", "left").withColumns(
        {
            "owner": F.coalesce("owner", "conv_id"),
            "n_convs": F.coalesce("n_convs", one),
            "ended": F.coalesce("ended", F.col("last").cast("bigint")),
        }
    )
    known = known.withColumn("owned", F.col("owner") == F.col("conv_id"))
    down, up = Window.partitionBy("conv_id").orderBy("depth"), Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    adjacent = lambda other, by: F.col("depth") + by == other
    below = F.when(adjacent(F.lead("depth").over(down), 1), F.lead("owned").over(down)).otherwise(~F.col("last"))
    above = F.when(adjacent(F.lag("depth").over(down), -1), F.lag("owner").over(down)).otherwise(F.col("conv_id"))
    value = F.when(F.col("owned"), (F.col("n_convs") - 1) * F.col("words")).otherwise(none)
    # The conversation owns its last node and nobody goes on from there; or its tail lies beyond these rows.
    lone_leaf = F.when(F.col("last"), F.col("owned") & (F.col("ended") == F.col("n_convs"))).otherwise(F.lit(True))
    placed = known.select(
        "prefix", "conv_id", "depth", "n_convs", "last",
        below.cast("bigint").alias("child"),
        F.when(F.col("depth") > 0, above).alias("parent_conv_id"),
        F.sum(value).over(up).alias("saved"),
        F.first(lone_leaf).over(up).cast("bigint").alias("leaf"),
    )
    placed = write_table(placed, f"{folder}/placed")
    grouped = placed.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    named = grouped.join(end_digests(placed.where("last")), "prefix", "left")
    return named.select(
        *tails.columns[:-1], F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    ).unionByName(tails)
