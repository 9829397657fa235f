"""Token ids of a corpus in binary files that allow reading single documents.

Layout under the output folder:

``data/*.zst``
    The ids of consecutive documents as little-endian unsigned 32-bit
    integers, cut into independent Zstandard frames.  The file ends with a
    seek table in Zstandard's seekable format (a skippable frame), which
    lists each frame's compressed size, decompressed size and checksum.
``index``
    A Parquet table with one row per document: its file, frame, place in
    the frame, number of ids, and ``start``, the ids of all documents
    before it in ascending ``doc_id`` order.

Each task writes files of its own, named for the task attempt, and the
index names only files of attempts that Spark committed.  A task that is
run again after a lost executor therefore leaves at most an unused file.
The folder must be one that every executor reaches (a shared file system,
or an object store or HDFS address that pyarrow opens).

Defined cases: a null or empty text has only the end id; repeated
``doc_id`` values keep one row each; a null ``doc_id`` sorts first; an
empty table gives an empty index.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlens.llm.batches import distinct_words, spread, text_slices

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")
FRAME_IDS = 1 << 17
CACHED_WORDS = 400_000
#: Text encoded at once; the library's results for new words take many times the room of the words.
SLICE_BYTES = 6 << 20
SEPARATOR = "\x01"


class WordEncoder:
    """The tokenizers library's encoder, asked once per distinct word.

    Holds for tokenizers whose pieces never cross ASCII white space.  Words stay known until there are
    ``CACHED_WORDS``; with the slice that reaches this number the list is closed.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.library = Tokenizer.from_file(path)
        self.separator = self.library.encode(SEPARATOR, add_special_tokens=False).ids
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)  # of the known words, by their number

    def ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, concatenated, and the bounds of each; one call encodes them, with a separator between."""
        together = f" {SEPARATOR} ".join(words)
        ids = np.array(self.library.encode_batch_fast([together], add_special_tokens=False)[0].ids, dtype=np.uint32)
        cuts = np.flatnonzero(ids == self.separator[0])
        if len(self.separator) == 1 and len(cuts) == len(words) - 1:
            ids = np.delete(ids, cuts)
            return ids, np.concatenate([[0], cuts - np.arange(len(cuts)), [len(ids)]])
        each = [e.ids for e in self.library.encode_batch_fast(words, add_special_tokens=False)]  # a word holds it
        return np.array([i for ids in each for i in ids], dtype=np.uint32), np.concatenate([[0], np.cumsum([len(e) for e in each])])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, concatenated, and the bounds of each text."""
        words, codes, text_bounds = distinct_words(texts)
        place = np.array([self.known.get(w, -1) for w in words], dtype=np.int64)
        new, ids, bounds = np.flatnonzero(place < 0), self.ids, self.bounds
        if len(new):
            unknown = [words[i] for i in new]
            more, more_bounds = self.ids_of(unknown)
            place[new] = len(bounds) - 1 + np.arange(len(new))
            ids, bounds = np.concatenate([ids, more]), np.concatenate([bounds, more_bounds[1:] + len(ids)])
            if len(self.known) < CACHED_WORDS:
                self.known.update(zip(unknown, place[new].tolist(), strict=True))
                self.ids, self.bounds = ids, bounds
        out, ends = spread(ids, bounds, place[codes])
        return out, np.concatenate([[0], ends]).astype(np.int64)[text_bounds]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per definition file and Python worker."""
    return WordEncoder(path)


class FrameWriter:
    """Writes one seekable file."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream, self.entries = stream, []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.stream.write(packed)
        self.entries.append(ENTRY.pack(len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        table = b"".join(self.entries) + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Reads single frames of a seekable file and checks their checksums."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, size = file, file.size()
        count, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        table = file.read_at(count * ENTRY.size, size - FOOTER.size - count * ENTRY.size)
        self.entries = np.frombuffer(table, dtype="<u4").reshape(count, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])

    def frame(self, i: int) -> bytes:
        packed, size, checksum = (int(x) for x in self.entries[i])
        data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.starts[i])), size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} does not match its checksum")
        return data


def write_token_files(
    docs: DataFrame, tokenizer: str, out: str, end_id: int = 1, frame_ids: int = FRAME_IDS
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them under ``out``; return the stored index.

    One shuffle brings the texts into ``doc_id`` order; encoding and writing follow in the same tasks.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        store, folder = pafs.FileSystem.from_uri(f"{out}/data")
        store.create_dir(folder, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
        writer, before, frame = None, 0, 0
        held: list[np.ndarray] = []
        in_frame = 0
        for rows in text_slices(batches, limit=SLICE_BYTES):
            writer = writer or FrameWriter(store.open_output_stream(f"{folder}/{name}", compression=None))
            ids, bounds = encoder.encode(rows.column("text"))
            places = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                n = int(b - a) + 1
                places.append((part, name, frame, in_frame, n, before))
                held += [ids[a:b], np.array([end_id], dtype=np.uint32)]
                in_frame, before = in_frame + n, before + n
                if in_frame >= frame_ids:
                    writer.add(np.concatenate(held).astype("<u4").tobytes())
                    held, in_frame, frame = [], 0, frame + 1
            held = [np.concatenate(held)] if held else []  # lets go of the slice's arrays
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(x) for x in zip(*places, strict=True))], INDEX_COLUMNS
            )
        if writer:
            if held:
                writer.add(np.concatenate(held).astype("<u4").tobytes())
            writer.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{out}/places")
    places = spark.read.parquet(f"{out}/places")
    # One row per writing task, so this window holds no more rows than there were partitions.
    sizes = places.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    earlier = F.sum("in_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("offset"))
    index = places.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("before"))
    index.drop("part", "offset", "before").write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


INDEX_COLUMNS = ["doc_id", "part", "file", "frame", "place", "n_tokens", "before"]
INDEX_SCHEMA = "doc_id bigint, part bigint, file string, frame bigint, place bigint, n_tokens bigint, before bigint"


def _documents(
    batches: Iterator[pa.RecordBatch], out: str
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Index rows in pieces, with the ids of each; a frame is decompressed once for neighbouring rows."""
    store, folder = pafs.FileSystem.from_uri(f"{out}/data")
    name, reader, at, data = None, None, None, np.empty(0, np.uint32)
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows, found = batch.slice(start, 1000), []
            for file, frame, place, n in zip(
                *(rows.column(c).to_pylist() for c in ("file", "frame", "place", "n_tokens")), strict=True
            ):
                if file != name:
                    name, reader, at = file, FrameReader(store.open_input_file(f"{folder}/{file}")), None
                if frame != at:
                    at, data = frame, np.frombuffer(reader.frame(frame), dtype="<u4")
                found.append(data[place : place + n])
            yield rows, found


def _by_frame(index: DataFrame) -> DataFrame:
    """Index rows dealt out by frame, so that every frame is read by one task; the rows are small."""
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return index.repartition(tasks, "file", "frame").sortWithinPartitions("file", "frame", "place")


def read_token_files(spark: SparkSession, out: str, wanted: DataFrame | None = None) -> DataFrame:
    """Documents stored under ``out`` as (doc_id, start, ids); only frames with ``wanted`` doc_ids are read."""
    index = spark.read.parquet(f"{out}/index")
    if wanted is not None:
        index = index.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in _documents(batches, out):
            lists = pa.array([x.tolist() for x in ids], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("start"), lists], ["doc_id", "start", "ids"]
            )

    return _by_frame(index).mapInArrow(run, "doc_id bigint, start bigint, ids array<bigint>")


def stored_checksums(spark: SparkSession, out: str) -> DataFrame:
    """Read every document stored under ``out`` back: doc_id, start, n_tokens and the CRC-32 of its stored bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids in _documents(batches, out):
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("start"),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return _by_frame(spark.read.parquet(f"{out}/index")).mapInArrow(run, schema)
