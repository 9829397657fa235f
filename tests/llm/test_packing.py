"""Packing against the tokenizers library and a best-fit loop over single pieces, on texts made up for these tests."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wardlens.llm import packing

RNG = np.random.default_rng(3)
WHITE = [" ", "\n", "\t", "\xa0", "\r"]
TEXTS = [None, "", " ", "\n", "a  b\n\n c", "x  <|endoftext|> y", "日本語 ñandú", "word " * 1023, "word " * 1024, "word " * 5000] + [
    "".join(RNG.choice([*WHITE, "a", "the", "don't", "é", ".", "12"], 30)) for _ in range(300)
] + ["same text"] * 40


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected_ids(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in TEXTS]


def best_fit_decreasing(lengths, capacity):
    """Number of sequences that a loop over single pieces needs."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting) if fitting else capacity
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def test_encoder_equals_the_library(tokenizer):
    encoder = packing.ByteLevelEncoder(tokenizer)
    for _ in range(2):  # the second time all words are known
        got = encoder.encode(pa.array(TEXTS, pa.string()))
        assert [[*g.tolist(), 2] for g in got] == expected_ids(tokenizer)


@pytest.mark.parametrize("capacity", [1, 7, 100])
def test_classes_pack_like_single_pieces(capacity):
    for _ in range(50):
        lengths = RNG.integers(1, capacity + 1, RNG.integers(1, 200)).tolist()
        counts = {n: lengths.count(n) for n in lengths}
        used, ranks = defaultdict(list), defaultdict(list)
        for length, rank, pieces, sequence, each, offset in packing.best_fit(counts, capacity):
            for i in range(pieces):
                used[sequence + i // each].append((offset + i % each * length, length))
                ranks[length].append(rank + i)
        assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for spans in used.values():
            ends = np.cumsum([n for _, n in sorted(spans)])
            assert [s for s, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= capacity
        assert len(used) == best_fit_decreasing(lengths, capacity)


def test_every_piece_is_packed_whole(spark, tokenizer):
    rows = [(i, t, 0, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, ids string").repartition(5)
    pieces = packing.cut_documents(docs, tokenizer).cache()
    packed = packing.pack(pieces).cache()
    parts, places = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) <= 1024
        parts[r.doc_id].append((r.piece, r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.ids))
    for i, ids in enumerate(expected_ids(tokenizer)):
        own = sorted(parts[i])
        assert [p for p, _, _ in own] == list(range(-(-len(ids) // 1024)))
        assert sum((p for _, _, p in own), []) == ids
        assert all(len(p) == 1024 for _, _, p in own[1:])
    joined = {s: sum((p for _, p in sorted(ps)), []) for s, ps in places.items()}
    assert {r.sequence_id: r.ids for r in packing.packed_sequences(packed).collect()} == joined
    assert all(o == sum(len(p) for _, p in sorted(ps)[:i]) for ps in places.values() for i, (o, _) in enumerate(sorted(ps)))
    lengths = [r.length for r in pieces.collect()]
    assert len(places) == best_fit_decreasing(lengths, 1024)


def test_repeated_ids_and_no_documents(spark, tokenizer):
    twice = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two")], "doc_id long, text string")
    packed = packing.packed_pieces(twice, tokenizer).collect()
    assert len(packed) == 3 and len({(r.sequence_id, r.offset) for r in packed}) == 3
    assert packing.packed_pieces(twice.where("false"), tokenizer).count() == 0
