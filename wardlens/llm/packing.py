"""Packing documents into as few training sequences of a fixed length as possible.

Documents longer than a sequence are cut into whole sequences, with the
remainder as their first piece; nothing else is cut.

Packing is bulk-synchronous best fit.  Pieces of one length are
interchangeable, and so are sequences with one gap, so both are kept in
classes with a count, ordered by size.  Each step takes the longest pieces
that are left.  All of them look up the smallest gap that holds them; where
there are more pieces than gaps, their rank decides who gets one.  The gaps
shrink, and the step repeats with the next larger gap, then with new
sequences, until the class is placed.  The outcome is that of best-fit
decreasing over single pieces.  There are at most as many classes as tokens
in a sequence, whatever the size of the corpus, so the steps exchange
counts only; pieces stay where they are and take their places by rank in
one distributed pass.

Defined cases: a null text counts as empty and has only the end id; repeated
``doc_id`` values are packed one by one; an empty table gives no pieces;
other columns of the documents are ignored.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlens.llm.batches import spread, text_slices
from wardlens.llm.bpe import BYTE_LETTERS
from wardlens.sources.sinks import write_table
from wardlens.sources.workspace import work_dir

CAPACITY = 1024
END_ID = 2
CACHED_WORDS = 400_000
SLICE_BYTES = 4 << 20
#: Pieces of one length are ranked in this many groups, so that a length shared by many is no single task's work.
RANK_GROUPS = 256
#: How byte-level definitions cut a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """The ids that the tokenizers library gives for a byte-level definition, found once per distinct word.

    A word keeps the white space before it, as byte-level tokens do.  Texts with longer runs of white space or with
    special tokens are encoded whole, by that library.  New words go through tiktoken, which merges the same pairs from
    the same vocabulary several times faster; it needs ids that follow the order of the merges.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        vocab = self.library.get_vocab(with_added_tokens=False)
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.line = self.whole("\n")
        self.known: dict[str, int] = {}
        self.ids, self.bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)  # of the known words, by their number

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def learn(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """``words`` in a new order, their ids one after the other, and the end of each word's ids.

        Words without inner white space are encoded in two calls: each begins with its line break, or gets one that is
        taken away again.
        """
        plain = [w for w in words if len(w) > 1 and not w[1].isspace() and not w[-1].isspace() and len(w.split()) == 1]
        order, ids, sizes = [], [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for first in " ", "\n":
            own = [w for w in plain if w[0] == first]
            text = "".join(own) if first == "\n" else "".join([f"\n{w}" for w in own])
            together = np.array(self.words.encode_ordinary(text), dtype=np.uint32)
            breaks = np.flatnonzero(together == self.line[0])
            if len(breaks) == len(own):
                order += own
                ids.append(together if first == "\n" else np.delete(together, breaks))
                sizes.append(np.diff(np.append(breaks, len(together))) - (first == " "))
        for word in set(words).difference(order):
            order.append(word)
            ids.append(self.whole(word))
            sizes.append(np.array([len(ids[-1])]))
        return order, np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text."""
        # Every line break begins a word, and so does the break put before each text; its id is taken away again.
        marked = pc.replace_substring(pc.binary_join_element_wise("", pc.fill_null(texts, ""), "\n"), "\n", " \n")
        lists = pc.split_pattern(marked, " ")
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        words = [w if w[:1] == "\n" else f" {w}" for w in encoded.dictionary.to_pylist()]
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        text_ends = np.cumsum(sizes)
        # White space before a word belongs to it alone only if the word before ends in something else.
        open_end = np.array([w[-1].isspace() for w in words])[codes]
        thin = np.array([not w[1:2].strip() for w in words])[codes]
        special = np.array([False] * len(words))
        for token in self.special:
            special |= pc.match_substring(encoded.dictionary, token).to_numpy(zero_copy_only=False)
        loose = np.append(False, open_end[:-1] & thin[1:])
        loose[text_ends - sizes] = False
        loose[text_ends - sizes + 1] = np.array([w[1:2].isspace() for w in words])[codes[text_ends - sizes + 1]]
        odd = special[codes] | loose
        whole = np.logical_or.reduceat(odd, text_ends - sizes)

        ids, bounds, known = self.ids, self.bounds, self.known
        new = [w for w in words if w not in known]
        if new:
            order, more, ends = self.learn(new)
            numbers = dict(zip(order, range(len(bounds) - 1, len(bounds) - 1 + len(order)), strict=True))
            ids, bounds = np.concatenate([ids, more]), np.concatenate([bounds, bounds[-1] + ends])
            if len(known) < CACHED_WORDS:
                known.update(numbers)
                self.ids, self.bounds = ids, bounds
            else:
                known = {w: known[w] if w in known else numbers[w] for w in words}
        place = np.array([known[w] for w in words], dtype=np.int64)
        out, ends = spread(ids, bounds, place[codes])
        stops = ends[text_ends - 1]
        starts = ends[text_ends - sizes] + 1  # after the empty word and the break
        return [
            self.whole(texts[i].as_py()) if whole[i] else out[starts[i] : stops[i]] for i in range(len(texts))
        ]


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder per definition file and Python worker."""
    return ByteLevelEncoder(path)


def cut_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: (doc_id, piece, start, length, ids_crc32, ids).

    ``start`` counts the document's ids before the piece; ``ids`` is null unless ``with_ids``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        for part in text_slices(batches, limit=SLICE_BYTES):
            rows: list[tuple] = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text")), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for i, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(stop - capacity, 0) if i else 0
                    own = ids[start:stop]
                    rows.append((doc_id, i, start, len(own), zlib.crc32(own.tobytes()), own if with_ids else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names
            )

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as (length, first_rank, pieces, sequence_id, each, offset).

    A row places pieces by rank from ``first_rank`` on: ``each`` of them side by side from ``offset`` in ``sequence_id``,
    as many in the next sequence, and so on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first id, number)
    sizes: list[int] = []
    placed, opened = [], 0

    def shrink(gap: int, start: int, number: int) -> None:
        if gap and number > 0:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((start, number))

    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                start, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, start, number = capacity, opened, -(-(count - rank) // (capacity // length))
                opened += number
            each = gap // length
            taken = min(count - rank, number * each)
            placed.append((length, rank, taken, start, each, capacity - gap))
            full, rest = divmod(taken, each)
            shrink(gap - each * length, start, full)
            shrink(gap - rest * length, start + full, min(number - full, 1))
            shrink(gap, start + full + 1, number - full - 1)
            rank += taken
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with ``sequence_id`` and ``offset``.

    ``pieces`` should be stored: it is read once for the counts and once for the places.
    """
    spark = pieces.sparkSession
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).alias("rank_group")
    sizes = pieces.groupBy("length", group).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("rank_group")) - F.col("n")
    sizes = write_table(sizes.withColumn("before", before), f"{work_dir(spark, 'packing')}/sizes")
    # At most one row per length, so at most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        best_fit(counts, capacity),
        "length bigint, first_rank bigint, pieces bigint, first_sequence bigint, each bigint, first_offset bigint",
    )
    within = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("rank_group", group).withColumn("within", within).join(sizes.drop("n"), ["length", "rank_group"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("within"))
    here = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("pieces"))
    # The places are bounded by the lengths and gaps that a sequence can have.
    found = ranked.join(F.broadcast(places.withColumnRenamed("length", "size")), (F.col("length") == F.col("size")) & here)
    turn = F.col("rank") - F.col("first_rank")
    return found.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(turn / F.col("each"))).cast("bigint").alias("sequence_id"),
        (F.col("first_offset") + turn % F.col("each") * F.col("length")).alias("offset"),
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences of packed pieces with their ids: (sequence_id, ids)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p.ids)).alias("ids"))


def packed_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = cut_documents(docs, tokenizer, capacity, with_ids=False).drop("ids")
    return pack(write_table(pieces, f"{work_dir(docs.sparkSession, 'pieces')}/pieces"), capacity)
