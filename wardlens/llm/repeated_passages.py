"""Removing passages that an earlier document already holds, byte for byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in
a document with a smaller doc_id.  This is a suffix array's question: equal
strings are neighbours among the sorted suffixes.  Sorting a suffix for
every byte would multiply the corpus, so suffixes travel in stretches.

Every string of ``LENGTH`` bytes has a lead, the ``LEAD`` bytes in it with
the smallest hash.  Neighbouring strings mostly share their lead, and form a
stretch; equal strings have equal leads wherever they are.

1. The stretches' leads, hashes and places, without text, are
   range-partitioned by sampled splitters and sorted.  A stretch that a
   smaller document holds whole is settled by that, and leads of a single
   document drop out.  Of long repeated passages only the ends remain.
2. The other stretches travel with their bytes, range-partitioned by lead
   and document.  Each partition compares whole stretches first, and sorts
   the suffixes of those that differ by multikey quicksort, eight bytes at
   a time: only suffixes that still tie are sorted by their next bytes.
3. A lead that continues beyond its partition, as very common ones do, is
   settled across the boundary: each side keeps the first document of every
   suffix.  Neighbouring strings are first looked up together, by the bytes
   they have in common; only where another document has those too does an
   aggregation over the strings' hashes find the first of all.

Defined cases: a null text counts as empty; texts shorter than ``LENGTH``
bytes keep everything; strings never cross documents; rows with one doc_id
never remove each other's text, and are expected to be copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import text_slices
from wardlens.llm.stages import store, unused
from wardlens.sources.workspace import work_dir

LENGTH = 50
LEAD = 16
WORD = 8
#: Text that is searched for leads at once; its working arrays, eight times as large, fit a processor's cache.
SLICE_BYTES = 1 << 18
#: Stretches up to this length, which are nearly all, are hashed together.
SHORT = 128
#: Bytes of stretches that one comparison holds, its working arrays taking up to a hundred times as many; a lead with more
#: of them is settled like one that crosses a boundary.
HELD_BYTES = 2 << 20
#: Neighbouring strings that are looked up together by their common bytes; near the square root of the most that share a lead.
TOGETHER = 5
#: Ids that may be broadcast to pick the documents to cut; beyond it they are joined by a shuffle.
BROADCAST_IDS = 1_000_000
FACTOR, TWIST = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``data`` as one number that sorts like them."""
    if len(data) < WORD:
        return np.zeros(0, dtype=np.uint64)
    return np.ndarray((len(data) - WORD + 1,), dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)


def content_hashes(data: np.ndarray, words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each piece of ``data`` that begins at ``first`` and has ``sizes`` bytes, eight or more."""
    out = sizes.astype(np.uint64)
    for at in range(0, min(int(sizes.max(initial=0)), SHORT), WORD):
        mixed = (out ^ words[first + np.minimum(at, sizes - WORD)]) * FACTOR
        out = np.where(at < sizes, mixed ^ (mixed >> np.uint64(32)), out)
    for i in np.flatnonzero(sizes > SHORT):
        out[i] = xxhash.xxh3_64_intdigest(data[first[i] : first[i] + sizes[i]])
    return out.view(np.int64)


def lead_hashes(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of the ``LEAD`` bytes from each place of ``data``; ``words`` are its ``words_at``."""
    mix = lambda z: (z ^ (z >> np.uint64(31))) * TWIST
    hashes = mix(mix(words[: len(data) - LEAD + 1] * FACTOR) + words[LEAD - WORD :])
    return hashes ^ (hashes >> np.uint64(29))


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per stretch its text's index, its lead's hash, its place in the text, its bytes, and their hash."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 5
    words = words_at(data)
    width, span = LENGTH - LEAD + 1, 1
    least = lead_hashes(data, words)
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:count], least[width - span : width - span + count])
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[:count] == owner[LENGTH - 1 :]
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | (owner[1:count] != owner[: count - 1])
    first = np.flatnonzero(new)
    ends = np.append(first[1:], count)
    last_inside = (np.cumsum(sizes) - LENGTH + 1)[owner[first]]
    starts = np.cumsum(sizes) - sizes
    size = np.minimum(ends, last_inside) - first + LENGTH - 1
    whole = content_hashes(data, words, first, size)
    return owner[first], least[first].view(np.int64), first - starts[owner[first]], size, whole


def text_bytes(part: pa.RecordBatch) -> list[bytes]:
    return [t.encode("utf-8") if t else b"" for t in part.column("text").to_pylist()]


def lead_places(docs: DataFrame) -> DataFrame:
    """(lead, whole, doc_id, start, stop) of every stretch; ``whole`` is the hash of its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            owner, lead, start, size, whole = stretches(text_bytes(part))
            doc = part.column("doc_id").take(pa.array(owner))
            columns = [pa.array(lead), pa.array(whole), doc, pa.array(start, pa.int32()), pa.array(start + size, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["lead", "whole", "doc_id", "start", "stop"])

    return docs.select("doc_id", "text").mapInArrow(run, "lead bigint, whole bigint, doc_id bigint, start int, stop int")


def begins(*keys: np.ndarray) -> np.ndarray:
    """True where any of the sorted ``keys`` differs from the row before."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def settle_whole(places: DataFrame) -> DataFrame:
    """(doc_id, start, stop) of the stretches that a smaller document holds whole, and, without stop, of open ones.

    Open are those of the others whose lead occurs in several documents.  A lead that a batch or partition cuts counts as such.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # lead, hash and first document of the stretches that the batch before ended with
        for batch in batches:
            if not batch.num_rows:
                continue
            lead, whole, doc = (batch.column(c).to_numpy() for c in ("lead", "whole", "doc_id"))
            new = begins(lead, whole)
            kind = np.cumsum(new) - 1
            first = doc[new]
            if last and last[:2] == (lead[0], whole[0]):
                first[0] = last[2]
            last = lead[-1], whole[-1], first[-1]
            copied = doc > first[kind]
            rest = np.flatnonzero(~copied)
            keep = copied.copy()
            if len(rest):
                new = begins(lead[rest])
                groups = np.flatnonzero(new)
                several = np.minimum.reduceat(doc[rest], groups) != np.maximum.reduceat(doc[rest], groups)
                keep[rest] = several[np.cumsum(new) - 1] | (lead[rest] == lead[0]) | (lead[rest] == lead[-1])
            stop = pa.array(batch.column("stop").to_numpy(), mask=~copied)
            columns = [batch.column("doc_id"), batch.column("start"), stop]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "stop"]).filter(pa.array(keep))

    order = ["lead", "whole", "doc_id"]
    ordered = places.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(run, "doc_id bigint, start int, stop int")


def stretch_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(lead, doc_id, start, content) of the stretches that ``wanted`` (doc_id, start) lists."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            texts = text_bytes(part)
            owner, lead, start, size, _ = stretches(texts)
            listed = part.column("starts")
            rows = np.repeat(np.arange(part.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False))
            key = lambda text, place: text.astype(np.int64) << 32 | place.astype(np.int64)
            keep = np.isin(key(owner, start), key(rows, listed.flatten().to_numpy()))
            owner, lead, start, size = owner[keep], lead[keep], start[keep], size[keep]
            content = [texts[o][s : s + n] for o, s, n in zip(owner.tolist(), start.tolist(), size.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(lead),
                    part.column("doc_id").take(pa.array(owner)),
                    pa.array(start, pa.int32()),
                    pa.array(content, pa.binary()),
                ],
                ["lead", "doc_id", "start", "content"],
            )

    schema = "lead bigint, doc_id bigint, start int, content binary"
    return docs.select("doc_id", "text").join(lists, "doc_id").mapInArrow(run, schema)


def equal_suffixes(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that are equal in all ``keys``, side by side, and where each group of two or more begins.

    Multikey quicksort: sorts by one key at a time, and only what still ties goes on to the next.
    """
    order, group = np.arange(len(keys[0])), np.zeros(len(keys[0]), dtype=np.int64)
    for key in keys:
        by = np.lexsort((key[order], group))
        order, group = order[by], group[by]
        value = key[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (value[1:] != value[:-1])])[: len(order)]
        group = np.cumsum(new)
        tied = np.bincount(group, minlength=1)[group] > 1
        order, group = order[tied], group[tied]
    return order, np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[: len(order)])


def runs(places: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of neighbours among the sorted ``places`` that have one owner."""
    if not len(places):
        return places, places
    new = begins(places - np.arange(len(places)), owner[places])
    return places[new], places[np.append(np.flatnonzero(new)[1:], len(places)) - 1]


def earlier_strings(
    lead: np.ndarray, doc: np.ndarray, start: np.ndarray, content: list[bytes]
) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Strings that a smaller document among the given stretches holds too, and all others.

    The first are spans (doc, from, to) in their documents, the others parts (stretch, from, to) of the stretches.
    """
    sizes = np.array([len(c) for c in content], dtype=np.int64)
    whole = np.array([xxhash.xxh3_64_intdigest(c) for c in content], dtype=np.uint64)
    order = np.lexsort((doc, whole, lead))
    new = np.concatenate([[True], (lead[order][1:] != lead[order][:-1]) | (whole[order][1:] != whole[order][:-1])])
    first_doc = np.empty(len(doc), dtype=np.int64)
    first_doc[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    copied = doc > first_doc
    spans = [(doc[copied], start[copied].astype(np.int64), start[copied] + sizes[copied])]
    rest = np.flatnonzero(~copied)
    _, kind, members = np.unique(lead[rest], return_inverse=True, return_counts=True)
    alone, rest = rest[members[kind] == 1], rest[members[kind] > 1]
    left = [(alone, np.zeros(len(alone), np.int64), sizes[alone])]
    if len(rest):
        data = np.frombuffer(b"".join(content[i] for i in rest), dtype=np.uint8)
        ends = np.cumsum(sizes[rest])
        counts = sizes[rest] - LENGTH + 1
        owner = np.repeat(np.arange(len(rest)), counts)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (ends - sizes[rest])[owner] + inner
        words = words_at(data)
        tied, groups = equal_suffixes([words[at + i] for i in [*range(0, LENGTH - WORD, WORD), LENGTH - WORD]])
        gone = np.zeros(len(owner), dtype=bool)
        if len(tied):
            docs = doc[rest][owner[tied]]
            least = np.minimum.reduceat(docs, groups)
            gone[tied[docs > np.repeat(least, np.diff(np.append(groups, len(tied))))]] = True
        low, high = runs(np.flatnonzero(gone), owner)
        row = rest[owner[low]]
        spans.append((doc[row], start[row] + inner[low], start[row] + inner[high] + LENGTH))
        low, high = runs(np.flatnonzero(~gone), owner)
        left.append((rest[owner[low]], inner[low], inner[high] + LENGTH))
    return tuple(map(np.concatenate, zip(*spans, strict=True))), tuple(map(np.concatenate, zip(*left, strict=True)))


def compare_stretches(stored: DataFrame) -> DataFrame:
    """Spans (doc_id, start, stop) to remove, and with ``content`` what a boundary leaves open.

    Where a boundary cuts a lead, each side still settles what it can: only the first document of every string stays open.
    """

    def table(doc: np.ndarray, start: np.ndarray, stop: np.ndarray, content: pa.Array | None = None) -> pa.RecordBatch:
        columns = [pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(stop, pa.int32())]
        content = pa.nulls(len(doc), pa.binary()) if content is None else content
        return pa.RecordBatch.from_arrays([*columns, content], ["doc_id", "start", "stop", "content"])

    def compared(rows: pa.Table, cut: bool) -> Iterator[pa.RecordBatch]:
        lead, doc, start = (rows.column(c).to_numpy() for c in ("lead", "doc_id", "start"))
        content = rows.column("content").to_pylist()
        spans, (row, low, high) = earlier_strings(lead, doc, start, content)
        yield table(*spans)
        if cut:
            left = [content[r][i:j] for r, i, j in zip(row.tolist(), low.tolist(), high.tolist(), strict=True)]
            yield table(doc[row], start[row] + low, start[row] + high, pa.array(left, pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        edge = None  # the lead that the last output cut through, or the partition's first
        for part in text_slices(batches, "content", SLICE_BYTES):
            held.append(part)
            if sum(b.column("content").nbytes for b in held) < HELD_BYTES:
                continue
            rows = pa.Table.from_batches(held)
            leads = rows.column("lead").to_numpy()
            edge = leads[0] if edge is None else edge
            low, high = np.searchsorted(leads, edge, side="right"), np.searchsorted(leads, leads[-1])
            if leads[0] != edge:
                low = 0
            if low:
                yield from compared(rows.slice(0, low), cut=True)
            if high > low:
                yield from compared(rows.slice(low, high - low), cut=False)
            left = rows.slice(max(low, high))
            if left.column("content").nbytes >= HELD_BYTES:  # one lead fills it all
                yield from compared(left, cut=True)
                edge, left = leads[-1], left.slice(left.num_rows)
            held = left.to_batches()
        if held:
            rows = pa.Table.from_batches(held)
            leads = rows.column("lead").to_numpy()
            edge = leads[0] if edge is None else edge
            outer = (leads == edge) | (leads == leads[-1])
            yield from compared(rows.filter(pa.array(outer)), cut=True)
            if not outer.all():
                yield from compared(rows.filter(pa.array(~outer)), cut=False)

    ordered = stored.repartitionByRange("lead", "doc_id").sortWithinPartitions("lead", "doc_id")
    return ordered.mapInArrow(run, "doc_id bigint, start int, stop int, content binary")


def neighbour_groups(left_open: DataFrame) -> DataFrame:
    """(key, doc_id, start, content) of up to ``TOGETHER`` neighbouring strings; ``key`` hashes bytes that all of them hold.

    Groups are counted from the lead, so that equal strings come with equal keys whatever surrounds them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "content", SLICE_BYTES):
            content = part.column("content").to_pylist()
            joined, sizes = b"".join(content), np.array([len(c) for c in content], dtype=np.int64)
            data, first = np.frombuffer(joined, dtype=np.uint8), np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(sizes)), sizes)
            hashes = lead_hashes(data, words_at(data))
            least = np.minimum.reduceat(hashes, np.column_stack([first, first + sizes - LEAD + 1]).ravel()[:-1])[::2]
            leads = np.where(hashes == least[owner[: len(hashes)]], np.arange(len(hashes)), len(data))
            next_lead = np.minimum.accumulate(leads[::-1])[::-1]
            at = np.flatnonzero(np.arange(len(data)) + LENGTH <= (first + sizes)[owner])
            lead = next_lead[at]
            group = (lead - at) // TOGETHER
            new = begins(owner[at], lead, group)
            low, high = at[new], at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] + LENGTH
            common = (lead - group * TOGETHER)[new]
            row = owner[low]
            columns = [
                pa.array([xxhash.xxh3_128_digest(joined[c : c + LENGTH - TOGETHER + 1]) for c in common.tolist()], pa.binary()),
                part.column("doc_id").take(pa.array(row)),
                pa.array(part.column("start").to_numpy()[row] + low - first[row], pa.int32()),
                pa.array([joined[i:j] for i, j in zip(low.tolist(), high.tolist(), strict=True)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "start", "content"])

    pieces = left_open.select("doc_id", "start", "content")
    return pieces.mapInArrow(run, "key binary, doc_id bigint, start int, content binary")


def single_strings(groups: DataFrame) -> DataFrame:
    """(key, doc_id, start) of every string in ``groups``; ``key`` is its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "content", SLICE_BYTES):
            content = part.column("content").to_pylist()
            counts = np.array([len(c) - LENGTH + 1 for c in content], dtype=np.int64)
            row = np.repeat(np.arange(len(counts)), counts)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            columns = [
                pa.array([xxhash.xxh3_128_digest(c[i : i + LENGTH]) for c in content for i in range(len(c) - LENGTH + 1)], pa.binary()),
                part.column("doc_id").take(pa.array(row)),
                pa.array(part.column("start").to_numpy()[row] + inner, pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "start"])

    return groups.select("doc_id", "start", "content").mapInArrow(run, "key binary, doc_id bigint, start int")


def in_several_documents(keyed: DataFrame) -> DataFrame:
    """The rows whose ``key`` more than one document has, with the first of these as ``first_id``."""
    ids = keyed.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return keyed.join(ids.where("first_id < last_id"), "key")


def settle_across(left_open: DataFrame) -> DataFrame:
    """Spans (doc_id, start, stop) among stretches that boundaries left open, by the first document of every string."""
    folder = work_dir(left_open.sparkSession, "open_strings")
    groups = store(neighbour_groups(left_open), f"{folder}/groups")
    strings = store(single_strings(in_several_documents(groups)), f"{folder}/strings")
    later = in_several_documents(strings).where("doc_id > first_id")
    return later.select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document with text to remove; the spans (start, stop) count bytes and may overlap."""
    folder = work_dir(docs.sparkSession, "repeated_passages")
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    settled = store(settle_whole(lead_places(known)), f"{folder}/settled")
    still_open = settled.where("stop IS NULL").select("doc_id", "start")
    compared = store(compare_stretches(stretch_texts(known, still_open)), f"{folder}/compared")
    spans = settled.where("stop IS NOT NULL").unionByName(
        compared.where("content IS NULL").select("doc_id", "start", "stop")
    )
    spans = spans.unionByName(settle_across(compared.where("content IS NOT NULL")))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return store(spans, f"{folder}/spans")


def cut(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int, int]:
    """What is left of ``text``, the number of removed bytes, and the number of removed runs."""
    kept, at, runs = [], -1, 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if start > at:
            kept.append(text[max(at, 0) : start])
            runs += 1
        at = max(at, stop)
    left = b"".join(kept) + text[max(at, 0) :]
    return left, len(text) - len(left), runs


def documents_to_cut(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Texts and spans of the documents that lose something; the other texts are not shuffled while ids are few."""
    if spans.count() <= BROADCAST_IDS:
        docs = docs.join(F.broadcast(spans.select("doc_id")), "doc_id", "left_semi")
    return docs.join(spans, "doc_id")


def removal_digests(docs: DataFrame) -> DataFrame:
    """Per document its bytes, removed bytes and runs, and the SHA-256 of the bytes that are left."""
    spans = repeated_spans(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [cut(t, s) for t, s in zip(text_bytes(part), part.column("spans").to_pylist(), strict=True)]
            columns = [
                part.column("doc_id"),
                pa.array([r[1] for r in rows], pa.int64()),
                pa.array([r[2] for r in rows], pa.int64()),
                pa.array([hashlib.sha256(r[0]).hexdigest() for r in rows]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "removed", "runs", "left_sha256"])

    schema = "doc_id bigint, removed bigint, runs bigint, left_sha256 string"
    less = documents_to_cut(docs.select("doc_id", "text"), spans).mapInArrow(run, schema).dropDuplicates(["doc_id"])
    whole = F.coalesce("text", F.lit("")).cast("binary")
    every = docs.select("doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), F.sha2(whole, 256).alias("sha256"))
    return every.join(less, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("runs", F.lit(0)).alias("n_spans"),
        F.coalesce("left_sha256", "sha256").alias("kept_sha256"),
    )


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; a letter that loses one of its bytes goes whole."""
    spans, left_text = repeated_spans(docs), unused("left_text", docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            left = [
                cut(t, s)[0].decode("utf-8", "ignore")
                for t, s in zip(text_bytes(part), part.column("spans").to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(left, pa.string())], ["doc_id", left_text])

    less = documents_to_cut(docs.select("doc_id", "text"), spans).mapInArrow(run, f"doc_id bigint, {left_text} string")
    joined = docs.join(less.dropDuplicates(["doc_id"]), "doc_id", "left")
    return joined.withColumn("text", F.coalesce(left_text, "text")).select(docs.columns)
