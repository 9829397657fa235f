"""Near-duplicate documents by one-permutation MinHash.

A document's set holds its distinct shingles of some words in a row.  One
hash per shingle fills ``BINS`` bins, each keeping its smallest hash.  An
empty bin copies the first filled one in a random order of its own, so two
sets agree in a bin with a probability close to their similarity.  The
bins form bands of ``ROWS``; documents that agree in a whole band share a
bucket.

Equal sets are one class from the start.  The classes of a bucket stand in a
fixed order, those that share most buckets with others first.  The first
``HUBS`` of them are its hubs, and candidate pairs are stars: every class is
compared with the hubs of its buckets only, so the number of pairs grows with
the number of classes, however crowded a bucket is.  In a group of altered
copies a hub is mostly the text they were made from.

Many texts made from one template can share buckets and yet be too different.
Near duplicates among them may then never meet a hub that is close to both.
Each text of a crowded bucket that did not end in one group is therefore
described by its changes: the shingles that none of the bucket's hubs has, and
those that all of them have and it lacks.  The ``OWN_KEYS`` smallest of the
former, and bands of ``OWN_ROWS`` bins over all changes, form new buckets with
hubs of their own.  Every link is confirmed on the full sets.

Hubs of one bucket work as a team: a text is brought to a team once, not once
per hub, and the members of a large team are dealt over several tasks that
read one row at a time.

Defined cases: a text with fewer words than a shingle has its whole word
sequence as its only shingle; a null text or one without words has an empty
set and is linked with nothing; groups are named by their smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.batches import distinct_words, text_slices
from wardlens.operators.components import connected_components
from wardlens.sources.sinks import write_table
from wardlens.sources.workspace import work_dir

BINS = 128
ROWS = 4
MEMBERS_PER_TASK = 500
HUBS = 3
OWN_KEYS = 32
OWN_ROWS = 2
#: Text whose shingles are made at once; their working arrays take many times its room.
SLICE_BYTES = 4 << 20
#: Ids that may be broadcast to pick the documents to compare; beyond it they are joined by a shuffle.
BROADCAST_IDS = 1_000_000
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
#: For each bin the order in which it looks for a filled one.
DONORS = np.array([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])


def mixed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two 64-bit hashes, in their order."""
    z = x * MIX[0] + y
    z = (z ^ (z >> np.uint64(31))) * MIX[1]
    return z ^ (z >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z is lower-cased."""
    words, codes, bounds = distinct_words(pc.ascii_lower(texts))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype=np.uint64)[codes]
    if len(hashes) >= width:
        joined = hashes[: len(hashes) - width + 1]
        for i in range(1, width):
            joined = mixed(joined, hashes[i : len(hashes) - width + 1 + i])
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(joined[a : b - width + 1]))
        else:
            whole = hashes[a : min(a + 1, b)]
            for i in range(a + 1, b):
                whole = mixed(whole, hashes[i : i + 1])
            out.append(whole)
    return out


def band_keys(shingles: np.ndarray, band: int = ROWS) -> np.ndarray:
    """One hash per band of ``band`` bins of a non-empty set."""
    bins = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    place = (mixed(shingles, shingles) >> np.uint64(40)) % np.uint64(BINS)
    np.minimum.at(bins, place.astype(np.int64), shingles)
    filled = np.zeros(BINS, dtype=bool)
    filled[place.astype(np.int64)] = True
    if not filled.all():
        bins = np.where(filled, bins, bins[DONORS[np.arange(BINS), filled[DONORS].argmax(axis=1)]])
    rows = bins.reshape(-1, band)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(band):
        keys = mixed(keys, rows[:, i])
    return keys.view(np.int64)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands): ``set_key`` is a 128-bit hash of the set; both are null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            sets = shingle_sets(part.column("text"), width)
            columns = [
                part.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])

    schema = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_hubs(pairs: DataFrame, docs: DataFrame, width: int, use: Callable, schema: str) -> DataFrame:
    """What ``use(member, its set, {hub: set})`` yields for every member in ``pairs`` (team, hub, member).

    A task holds the sets of one team's hubs and reads one slice of the team's members.
    """
    tasks = F.ceil(F.count("*") / MEMBERS_PER_TASK).cast("int")
    members = pairs.groupBy("team", "member").agg(F.collect_list("hub").alias("hubs"))
    teams = members.groupBy("team").agg(tasks.alias("tasks"))
    own = pairs.select("team", "hub").distinct().join(teams, "team")
    own = own.select(
        F.col("hub").alias("doc_id"),
        "team",
        F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"),
        F.lit(None).cast("array<bigint>").alias("hubs"),
    )
    task = F.pmod(F.xxhash64("member"), "tasks").cast("int").alias("task")
    wanted = members.join(teams, "team").select(F.col("member").alias("doc_id"), "team", task, "hubs").unionByName(own)
    texts, ids = docs.select("doc_id", "text"), wanted.select("doc_id").distinct()
    if ids.count() <= BROADCAST_IDS:
        texts = texts.join(F.broadcast(ids), "doc_id", "left_semi")
    rows = wanted.withColumn("side", F.col("hubs").isNotNull()).join(texts, "doc_id")
    rows = rows.repartition("team", "task").sortWithinPartitions("team", "task", "side")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_sets: dict[int, np.ndarray] = {}
        place = None
        for part in text_slices(batches, limit=SLICE_BYTES):
            found: list[tuple[int, int]] = []
            sets = shingle_sets(part.column("text"), width)
            for team, task, doc_id, hubs, own_set in zip(
                *(part.column(c).to_pylist() for c in ("team", "task", "doc_id", "hubs")), sets, strict=True
            ):
                if place != (team, task):
                    hub_sets, place = {}, (team, task)
                if hubs is None:
                    hub_sets[doc_id] = own_set
                else:
                    found += use(doc_id, own_set, {hub: hub_sets[hub] for hub in hubs})
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names)

    names = [column.split(" ")[0] for column in schema.split(", ")]
    return rows.select("team", "task", "doc_id", "hubs", "text").mapInArrow(run, schema)


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (team, hub, member) whose full sets have a similarity of at least ``percent`` in 100."""

    def similar(member: int, own: np.ndarray, hubs: dict[int, np.ndarray]) -> Iterator[tuple[int, int]]:
        for hub, other in hubs.items():
            at = np.minimum(np.searchsorted(other, own), len(other) - 1)
            both = int(np.count_nonzero(other[at] == own))
            if 100 * both >= percent * (len(other) + len(own) - both):
                yield hub, member

    return with_hubs(pairs, docs, width, similar, "hub bigint, member bigint")


def own_keys(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(id, bucket) from what sets each member of ``pairs`` apart from its hubs."""

    def apart(member: int, own: np.ndarray, hubs: dict[int, np.ndarray]) -> Iterator[tuple[int, int]]:
        shingles, counts = np.unique(np.concatenate(list(hubs.values())), return_counts=True)
        added = np.setdiff1d(own, shingles, assume_unique=True)
        lacking = np.setdiff1d(shingles[counts == len(hubs)], own, assume_unique=True)
        keys = added[:OWN_KEYS].view(np.int64).tolist()
        changes = np.concatenate([added, ~lacking])
        if len(changes):
            keys += band_keys(changes, OWN_ROWS).tolist()
        return ((member, key) for key in keys)

    return with_hubs(pairs, docs, width, apart, "id bigint, bucket bigint")


def crowded(rows: DataFrame) -> DataFrame:
    """``rows`` (id, n_shingles, bucket) of buckets with several classes, with the `size` of the bucket."""
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    rows = rows.join(shared, "bucket")
    reach = rows.groupBy("id").agg(F.sum("size").alias("reach"))
    return rows.join(reach, "id")


def hubs_of(buckets: DataFrame) -> DataFrame:
    """The rows of the first ``HUBS`` classes of every bucket."""
    order = Window.partitionBy("bucket").orderBy(F.desc("reach"), "id")
    return buckets.withColumn("place", F.row_number().over(order)).where(F.col("place") <= HUBS)


def star_pairs(buckets: DataFrame, percent: int) -> DataFrame:
    """(team, hub, member) for every hub and the classes after it in its bucket, each pair once.

    Sets that are too small or too large to be similar are left out.
    """
    h, m = hubs_of(buckets).alias("h"), buckets.alias("m")
    after = (F.col("m.reach") < F.col("h.reach")) | (
        (F.col("m.reach") == F.col("h.reach")) & (F.col("m.id") > F.col("h.id"))
    )
    sizes = F.col("h.n_shingles"), F.col("m.n_shingles")
    near = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    met = h.join(m, (F.col("h.bucket") == F.col("m.bucket")) & after & near)
    return (
        met.select(F.col("h.bucket").alias("team"), F.col("h.id").alias("hub"), F.col("m.id").alias("member"))
        .groupBy("hub", "member")
        .agg(F.min("team").alias("team"))
    )


def unsettled(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(team, hub, member): each class of a crowded bucket that is not one group, with the hubs of its largest such bucket."""
    placed = buckets.where(F.col("size") > HUBS + 1).join(groups, "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    ends = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
    rest = buckets.join(ends.select("bucket"), "bucket", "left_semi")
    largest = rest.groupBy("id").agg(F.max(F.struct("size", "bucket")).alias("at"))
    hubs = hubs_of(rest).select("bucket", F.col("id").alias("hub"))
    members = largest.select(F.col("id").alias("member"), F.col("at.bucket").alias("bucket"))
    return members.join(hubs, "bucket").where("hub <> member").withColumnRenamed("bucket", "team")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text)."""
    folder = work_dir(docs.sparkSession, "near_duplicates")
    signed = write_table(signatures(docs, width), f"{folder}/signatures")
    classes = (
        signed.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.first("bands").alias("bands"),
            F.first("n_shingles").alias("n_shingles"),
        )
    )
    classes = write_table(classes, f"{folder}/classes")
    sizes = classes.select(F.col("first_id").alias("id"), "n_shingles")
    buckets = crowded(classes.select(F.col("first_id").alias("id"), "n_shingles", F.explode("bands").alias("bucket")))
    buckets = write_table(buckets, f"{folder}/buckets")
    pairs = write_table(star_pairs(buckets, percent), f"{folder}/pairs")
    links = write_table(confirmed(pairs, docs, width, percent), f"{folder}/links")
    groups = connected_components(links).withColumnRenamed("node", "id")

    rest = write_table(unsettled(buckets, groups), f"{folder}/unsettled")
    if not rest.isEmpty():
        keys = write_table(own_keys(rest, docs, width), f"{folder}/own_keys")
        more = star_pairs(crowded(keys.join(sizes, "id")), percent).join(pairs, ["hub", "member"], "left_anti")
        more = write_table(more, f"{folder}/more_pairs")
        found = write_table(confirmed(more, docs, width, percent), f"{folder}/more_links")
        if not found.isEmpty():
            groups = connected_components(links.unionByName(found)).withColumnRenamed("node", "id")
    named = classes.select("set_key", F.col("first_id").alias("id")).join(groups, "id", "left")
    named = named.select("set_key", F.coalesce("component", "id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id."""
    groups = near_duplicate_groups(docs, width, percent)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
