"""Byte-pair encoding and decoding of whole texts, with merges done for many words at once.

``PairMerges`` reads a tokenizer definition in the JSON format of the
``tokenizers`` library (BPE model with a word-end suffix).  That library's
own normaliser and pre-tokeniser cut a text into pieces; the merging is
numpy.  The symbols of all distinct pieces lie in one flat array.  Each
round finds the rank of every adjacent pair by binary search over the
sorted pair keys, takes the lowest rank of each piece, and merges all
places of that pair.  Pieces without a known pair leave the array.

A few vocabularies hold a merge whose product takes part in an earlier
merge.  For such a merge only the leftmost place is merged in a round, so
the order of merges stays the one of the definition.

Defined cases: a null text counts as empty and has no ids; special tokens
written in a text are encoded as such; rows keep their other columns.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardlens.llm.batches import distinct_words, spread, text_slices

NONE = np.iinfo(np.int32).max
#: Words of these letters, digits and signs are cut by the definition's pattern; for all others the library is asked.
LATIN = re.compile("[!-~\u00c0-\u024f]+")
#: The byte alphabet: printable bytes stand for themselves, the others for the characters from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: chr(b) for b in PRINTABLE} | {
    b: chr(0x100 + i) for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))
}


class PairMerges:
    """Encoder and decoder over one tokenizer definition file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            definition = json.load(f)
        model, added = definition["model"], definition["added_tokens"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.special = {a["content"]: a["id"] for a in added}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if added else None
        self.tokens = [""] * (1 + max([*self.vocab.values(), *self.special.values()]))
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, made = (
            np.array([self.vocab[x] for x in column], dtype=np.int64)
            for column in (*zip(*pairs), [a + b for a, b in pairs])
        )
        self.base = len(self.tokens)
        keys = left * self.base + right
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        first_use = np.full(self.base, NONE, dtype=np.int64)
        for side in (left, right):
            np.minimum.at(first_use, side, np.arange(len(keys)))
        self.one_by_one = first_use[made] < np.arange(len(keys))
        library = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.pattern = regex.compile(definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; ``NONE`` where the pair is not in the definition."""
        key = a.astype(np.int64) * self.base + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every piece, concatenated, and the bounds of each piece."""
        symbols, sizes, get = [], [], self.vocab.get
        for piece in pieces:
            ids = [get(c) for c in piece[:-1]] + [get(piece[-1] + self.suffix)]
            ids = [i for i in ids if i is not None]
            symbols += ids
            sizes.append(len(ids))
        sym = np.array(symbols, dtype=np.int32)
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        rank = np.full(len(sym), NONE, dtype=np.int32)  # of the pair that starts here
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside] = self.pair_ranks(sym[inside], sym[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(sym):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            spans = np.diff(np.append(starts, len(sym)))
            least = np.minimum.reduceat(rank, starts)
            if (least == NONE).any():
                settled = np.repeat(least == NONE, spans)
                done.append((owner[settled], sym[settled]))
                sym, owner, rank = sym[~settled], owner[~settled], rank[~settled]
                spans, least = spans[least != NONE], least[least != NONE]
                if not len(sym):
                    break
            hit = np.flatnonzero(rank == np.repeat(least, spans))
            hit = hit[self._apart(hit, owner[hit], rank[hit])]
            sym[hit] = self.made[rank[hit]]
            keep = np.ones(len(sym), dtype=bool)
            keep[hit + 1] = False
            moved = np.cumsum(keep) - 1
            sym, owner, rank = sym[keep], owner[keep], rank[keep]
            changed = np.concatenate([moved[hit], np.maximum(moved[hit] - 1, 0)])
            rank[changed] = NONE
            changed = changed[changed + 1 < len(sym)]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self.pair_ranks(sym[changed], sym[changed + 1])
        owners = np.concatenate([d[0] for d in done]) if done else np.empty(0, np.int32)
        ids = np.concatenate([d[1] for d in done]) if done else np.empty(0, np.int32)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(pieces)))]).astype(np.int64)
        return ids[np.argsort(owners, kind="stable")], bounds

    def _apart(self, hit: np.ndarray, owner: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Which hits to merge now: from the left, none that overlaps one taken before it."""
        place = np.arange(len(hit))
        new_run = np.concatenate([[True], (np.diff(hit) != 1) | (owner[1:] != owner[:-1])])
        taken = (place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0
        leftmost = np.concatenate([[True], owner[1:] != owner[:-1]])
        return taken & (leftmost | ~self.one_by_one[rank])

    def pieces_of(self, words: list[str]) -> list[list[str | int]]:
        """Per word its pre-tokenised pieces in the byte alphabet; a special token appears as its id."""
        normal = self.normalizer.normalize_str("\0".join(words)).split("\0")
        if len(normal) != len(words):  # a text holds the separator itself
            normal = [self.normalizer.normalize_str(w) for w in words]
        cut, latin, find = self.pre_tokenizer.pre_tokenize_str, LATIN.fullmatch, self.pattern.findall
        out: list[list[str | int]] = []
        for word, plain in zip(words, normal, strict=True):
            if plain.isascii() and plain.isalpha():
                out.append([plain])
            elif self.special_split and "<" in word and self.special_split.search(word):
                parts: list[str | int] = []
                for part in self.special_split.split(word):
                    if part in self.special:
                        parts.append(self.special[part])
                    elif part:
                        parts += [p for p, _ in cut(self.normalizer.normalize_str(part))]
                out.append(parts)
            elif latin(plain):
                found = find(plain)
                if not plain.isascii():
                    found = [p.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS) for p in found]
                out.append(found)
            else:
                out.append([p for p, _ in cut(plain)])
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, concatenated, and the bounds of each text."""
        words, codes, text_bounds = distinct_words(texts)
        per_word = self.pieces_of(words)
        index: dict[str | int, int] = {}
        flat = np.array([index.setdefault(p, len(index)) for parts in per_word for p in parts], dtype=np.int64)
        ids, bounds = self.merge([p if isinstance(p, str) else "!" for p in index])
        for piece, i in index.items():
            if isinstance(piece, int):  # "!" stood in for it, as one id
                ids[bounds[i]] = piece
        word_ids, ends = spread(ids, bounds, flat)
        piece_ends = np.concatenate([[0], ends]).astype(np.int64)
        word_bounds = piece_ends[np.concatenate([[0], np.cumsum([len(p) for p in per_word])]).astype(np.int64)]
        out, ends = spread(word_ids, word_bounds, codes)
        return out, np.concatenate([[0], ends]).astype(np.int64)[text_bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; without a decoder in the definition tokens are joined by one space."""
        return " ".join([self.tokens[i] for i in ids.tolist()])


@lru_cache(maxsize=2)
def pair_merges(path: str) -> PairMerges:
    """One encoder per definition file and Python worker."""
    return PairMerges(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, ids).

    One pass over the texts without a shuffle.  ``tokenizer`` is a file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, bounds = pair_merges(tokenizer).encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) as (doc_id, text); null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = pair_merges(tokenizer).decode
        for batch in batches:
            texts = [decode(np.array(ids or [], dtype=np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of ids and the SHA-256 of the ids and of the decoded text.

    The ids are digested as decimals joined by one space.  Digests are taken where the ids are made, so neither
    ids nor decoded texts leave the worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = pair_merges(tokenizer)
        decimals = [str(i) for i in range(bpe.base)]
        sha = lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()
        for part in text_slices(batches):
            ids, bounds = bpe.encode(part.column("text"))
            texts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array([sha(" ".join([decimals[i] for i in t.tolist()])) for t in texts], pa.string()),
                    pa.array([sha(bpe.decode(t)) for t in texts], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
