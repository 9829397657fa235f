"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a
row are bound into one vector: the first letter's vector rotated by two
places, times the second's rotated by one, times the third's.  A text's
vector is the sum over its letter triples, and a language's prototype the
sum over its training texts, each text counting alike.  A text gets the
language whose prototype has the largest cosine with it.

Letters are lower-cased; everything else counts as one space between
words, so triples also describe how words begin and end.

Defined cases: a null text, or one without a letter, is ``und`` with score
0; so is every text if there is nothing to learn from.  Equal cosines go to
the language that sorts first.  Only ``text`` is used for a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import text_slices

DIMENSIONS = 512
UNKNOWN = "und"
SPACE = 32
TABLE_ROWS = 1 << 14
SLICE_BYTES = 4 << 20


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    table = np.full(0x110000, SPACE, dtype=np.int32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


@lru_cache(maxsize=1 << 15)
def letter_vector(code: int, dimensions: int) -> np.ndarray:
    """The fixed random vector of a letter."""
    return np.random.default_rng([code, dimensions]).choice(np.array([-1, 1], dtype=np.int8), dimensions)


def triple_vectors(letters: np.ndarray, triples: np.ndarray, dimensions: int) -> np.ndarray:
    """Bound vectors of ``triples``, given as three indexes into ``letters`` each."""
    own = np.array([letter_vector(int(c), dimensions) for c in letters])
    first, second = np.roll(own, 2, axis=1), np.roll(own, 1, axis=1)
    return (first[triples[:, 0]] * second[triples[:, 1]] * own[triples[:, 2]]).astype(np.float32)


def numbered(values: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values`` (all below ``top``) in order, and each value's place among them."""
    if top > 1 << 22:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(top, dtype=bool)
    seen[values] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[values]


def text_vectors(texts: pa.Array, dimensions: int = DIMENSIONS) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text, and its number of letters."""
    table, found = letter_table(), [t or "" for t in texts.to_pylist()]
    codes = table[np.frombuffer("".join(f" {t} " for t in found).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    ends = np.cumsum([len(t) + 2 for t in found])
    owner = np.repeat(np.arange(len(found)), [len(t) + 2 for t in found])
    keep = np.ones(len(codes), dtype=bool)  # the first of several spaces, within its text
    keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    n_letters = np.bincount(owner[codes != SPACE], minlength=len(found))
    letters, codes = numbered(codes, 0x110000)
    k = len(letters)
    keys = (codes[:-2].astype(np.int64) * k + codes[1:-1]) * k + codes[2:]
    owner = np.where(owner[:-2] == owner[2:], owner[:-2], -1)
    keys, owner = keys[owner >= 0], owner[owner >= 0]
    known, keys = numbered(keys, k**3)
    parts = np.stack([known // (k * k), known // k % k, known % k], axis=1)
    bound = triple_vectors(letters, parts, dimensions) if len(known) <= TABLE_ROWS else None
    out = np.zeros((len(found), dimensions), dtype=np.float32)
    stops = np.searchsorted(owner, np.arange(len(found) + 1))
    for i, (a, b) in enumerate(zip(stops[:-1], stops[1:], strict=True)):
        counts = np.bincount(keys[a:b])
        used = np.flatnonzero(counts)
        for start in range(0, len(used), TABLE_ROWS):
            some = used[start : start + TABLE_ROWS]
            vectors = bound[some] if bound is not None else triple_vectors(letters, parts[some], dimensions)
            out[i] += counts[some].astype(np.float32) @ vectors
    return out, n_letters


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A unit-length prototype per value of ``lang``, learnt from all rows whose ``lang`` and ``text`` are not null.

    Every task sends one vector per language, and these are summed before they reach the driver, which receives
    ``dimensions`` numbers per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in text_slices(batches, limit=SLICE_BYTES):
            vectors, n = text_vectors(part.column("text"), dimensions)
            sizes = np.linalg.norm(vectors, axis=1)
            for lang, vector, size, letters in zip(part.column("lang").to_pylist(), vectors, sizes, n, strict=True):
                if letters and size:
                    sums[lang] = sums.get(lang, 0.0) + vector.astype(np.float64) / size
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()])], ["lang", "vector"]
            )

    labelled = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    totals = (
        labelled.mapInArrow(run, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("totals"))
    )
    found = {r.lang: np.array([t.total for t in r.totals]) for r in totals.collect()}
    return {lang: (v / (np.linalg.norm(v) or 1)).astype(np.float32) for lang, v in sorted(found.items())}


def predict_language(
    docs: DataFrame,
    prototypes: dict[str, np.ndarray],
    keep: list[str] | None = None,
    added: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """The ``keep`` columns (all by default) of ``docs`` with the language and its score, the cosine cut to 0..1.

    ``added`` names these two; they take the place of columns with such names.
    """
    keep = docs.columns if keep is None else keep
    names = [*prototypes]
    profiles = np.array([prototypes[n] for n in names], dtype=np.float32)
    fields = [f for f in docs.schema if f.name in keep and f.name not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            langs, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
            if names:
                vectors, n = text_vectors(part.column("text"), profiles.shape[1])
                sizes = np.linalg.norm(vectors, axis=1)
                cosines = (vectors @ profiles.T) / np.where(sizes, sizes, 1)[:, None]
                best, known = cosines.argmax(axis=1), n > 0
                langs = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                scores = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
            columns = [part.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(langs, pa.string()), pa.array(scores)],
                [*(f.name for f in fields), *added],
            )

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    needed = docs.select(*dict.fromkeys([*(f.name for f in fields), "text"]))
    return needed.mapInArrow(run, f"{out}, `{added[0]}` string, `{added[1]}` double")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string")) % folds == 0
