"""Helpers for functions that work on Arrow batches of whole texts.

Spark hands a Python worker up to ten thousand rows at once.  Texts vary
from nothing to megabytes, so ``text_slices`` cuts each batch to a bounded
number of text bytes; a worker then holds one slice of working arrays,
whatever the batch.  A single longer text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of at most ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words between ASCII white space: the distinct words, each word's index among them, and each text's word range.

    The range of text ``i`` is ``bounds[i]:bounds[i + 1]``.  A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    real = pc.not_equal(words, "")  # white space at either end leaves an empty string
    words = words.filter(real)
    bounds = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[bounds]
    encoded = words.dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy(zero_copy_only=False), bounds


def spread(values: np.ndarray, bounds: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[bounds[p]:bounds[p + 1]]`` for every pick; also the end position of each piece."""
    sizes = (bounds[1:] - bounds[:-1])[picks]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(bounds[picks] - ends + sizes, sizes) + np.arange(total)], ends
