"""Helpers shared by the text operators: text slices, word hashes and window hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; ``bytes.split()`` cuts UTF-8 text at exactly these.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 8 << 20
BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(BASE, -1, 1 << 64)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        group = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; NULL counts as empty."""
    values = batch.column(column)
    binary = pa.large_binary() if pa.types.is_large_string(values.type) else pa.binary()
    return [value or b"" for value in values.cast(binary).to_pylist()]


def hash_words(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and how many each text has."""
    parts, counts = [], []
    for text in texts:
        words = text.split()
        parts.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        counts.append(len(words))
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64),
            np.array(counts, np.int64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, counts: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every window of ``width`` words that lies within one text.

    Returns the hashes and the position of each window's first word in ``words``. The hash
    is a polynomial in ``BASE`` modulo 2**64 over the word hashes: with running sums of
    ``word[i] * BASE**i`` a window is the difference of two sums, scaled back to start at
    power zero, so all windows cost a few array operations whatever their width.
    """
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    powers = np.full(len(words), BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * np.cumprod(powers, dtype=np.uint64), out=sums[1:])
    back = np.full(n, _INVERSE, np.uint64)
    back[0] = 1
    hashes = mix((sums[width:] - sums[:-width]) * np.cumprod(back, dtype=np.uint64))
    text = np.repeat(np.arange(len(counts)), counts)
    inside = np.flatnonzero(text[:n] == text[width - 1:])
    return hashes[inside], inside
