"""Removal of passages that repeat across documents, by Rabin-Karp window hashes.

Every window of 50 consecutive words is hashed. Tasks send each different hash once, in
packed arrays dealt out by hash range, together with the smallest document that holds it;
Spark brings all arrays of a range together, where windows that start in several documents
are found. The hashes to remove return to their documents, and windows that overlap or
touch merge into maximal intervals of words.

The range comes from other bits than the 64-bit hash compared within it, so two different
windows meet with a chance of about 2**-64 divided by the number of ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidymart.llm.common import BASE, hash_words, mix, text_bytes, text_slices, window_hashes

WINDOW = 50
LAST_ID = (1 << 63) - 1  # stands for a missing doc_id: later than all others
_PACKED = "bucket int, ids binary, runs binary, hashes binary"
_COMPRESSION = pa.Codec("zstd", compression_level=1)


def _pack(bucket: int, ids: np.ndarray, hashes: np.ndarray) -> dict:
    """A row of hashes with the document of each; ``ids`` ascend, so they shrink well."""
    starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    runs = np.diff(starts, append=len(ids)).astype(np.int32)
    steps = np.diff(ids[starts], prepend=0)
    return {"bucket": bucket, "ids": _deflate(steps), "runs": _deflate(runs),
            "hashes": hashes.tobytes()}


def _deflate(values: np.ndarray) -> bytes:
    return len(values).to_bytes(4, "little") + _COMPRESSION.compress(values.tobytes(), asbytes=True)


def _inflate(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:4], "little") * np.dtype(kind).itemsize
    return np.frombuffer(_COMPRESSION.decompress(data[4:], size, asbytes=True), kind)


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Documents and hashes of all rows."""
    ids, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for row in table.select(["ids", "runs", "hashes"]).to_pylist():
        ids.append(np.repeat(np.cumsum(_inflate(row["ids"], np.int64)),
                             _inflate(row["runs"], np.int32)))
        hashes.append(np.frombuffer(row["hashes"], np.uint64))
    return np.concatenate(ids), np.concatenate(hashes)


def _split(buckets: np.ndarray, ids: np.ndarray, hashes: np.ndarray) -> Iterator[dict]:
    """One packed row for each bucket; documents ascend within it."""
    order = np.lexsort((ids, buckets))
    buckets, ids, hashes = buckets[order], ids[order], hashes[order]
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    for at, i, h in zip(np.concatenate([[0], cuts]), np.split(ids, cuts), np.split(hashes, cuts)):
        if len(i):
            yield _pack(int(buckets[at]), i, h)


def _document_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _first_in_group(ids: np.ndarray, hashes: np.ndarray):
    """Sort by hash; also the smallest document that holds each hash, in that order."""
    order = np.argsort(hashes)
    ids, hashes = ids[order], hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    first = np.minimum.reduceat(ids, starts)
    return ids, hashes, starts, np.repeat(first, np.diff(starts, append=len(ids)))


def _count_windows(window: int, ranges: int, buckets: int):
    """Packed windows of a task by range, and those it already knows to repeat.

    The latter carry their document bucket as ``-1 - bucket``; they need no more counting.
    """
    schema = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("runs", pa.binary()),
                        ("hashes", pa.binary())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = hash_words(text_bytes(batch))
            hashes, at = window_hashes(words, counts, window)
            if not len(hashes):
                continue
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), counts)[at]
            ids, hashes, starts, first = _first_in_group(ids, hashes)
            firsts, unique = first[starts], hashes[starts]
            rows = list(_split((mix(unique * np.uint64(BASE)) % np.uint64(ranges)).astype(np.int64),
                               firsts, unique))
            later = ids > first
            if later.any():
                rows += _split(-1 - _document_bucket(ids[later], buckets), ids[later], hashes[later])
            yield pa.RecordBatch.from_pylist(rows, schema)

    return count


def _find_repeats(buckets: int):
    schema = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("runs", pa.binary()),
                        ("hashes", pa.binary())])

    def find(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            known = np.full(len(table), -1 - key[0].as_py(), np.int32)
            return table.set_column(0, "bucket", pa.array(known))
        ids, hashes, _, first = _first_in_group(*_unpack(table))
        later = ids > first
        return pa.Table.from_pylist(
            list(_split(_document_bucket(ids[later], buckets), ids[later], hashes[later])), schema)

    return find


def removal_intervals(remove: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge windows, given by ascending first words, into maximal [start, end) intervals."""
    if not len(remove):
        return []
    breaks = np.flatnonzero(np.diff(remove) > window) + 1
    starts = remove[np.concatenate([[0], breaks])]
    ends = remove[np.concatenate([breaks - 1, [-1]])] + window
    return list(zip(starts.tolist(), ends.tolist()))


def _cut(window: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(documents: pa.Table, repeats: pa.Table) -> pa.Table:
        ids, hashes = _unpack(repeats)
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        rows = []
        for doc_id, text in zip(documents.column("doc_id").to_pylist(),
                                documents.column("text").to_pylist()):
            words, removed = (text or "").encode().split(), []
            here = hashes[np.searchsorted(ids, doc_id):np.searchsorted(ids, doc_id, "right")]
            if len(here):
                hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
                found, at = window_hashes(hashed, np.array([len(words)]), window)
                removed = removal_intervals(at[np.isin(found, here)], window)
            kept, end = [], 0
            for start, stop in removed:
                kept += words[end:start]
                end = stop
            kept = kept + words[end:] if removed else words
            rows.append((None if doc_id == LAST_ID else doc_id, len(words), len(words) - len(kept),
                         [{"start": a, "end": b} for a, b in removed], b" ".join(kept).decode()))
        columns = zip(*rows) if rows else [[]] * 5
        return pa.table([pa.array(c, k) for c, k in zip(
            columns, [pa.int64()] * 3 + [kind, pa.string()])],
            ["doc_id", "n_words", "n_removed", "removed", "kept_text"])

    return cut


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a window which also starts in a smaller doc_id.

    Windows are judged on the texts as given, not on what is left of them. Returns doc_id,
    n_words, n_removed, removed (intervals of word positions, end exclusive) and kept_text
    (the words left, joined by one space) for every row. NULL texts have no words; texts
    shorter than a window stay whole; a missing doc_id counts as the largest; rows that
    repeat a doc_id do not remove each other's words. Other columns are ignored.
    """
    splits = max(documents.rdd.getNumPartitions(),
                 documents.sparkSession.sparkContext.defaultParallelism)
    ranges, buckets = 2 * splits, 16 * splits
    documents = documents.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "text")
    repeats = (documents.mapInArrow(_count_windows(window, ranges, buckets), _PACKED)
               .groupBy("bucket").applyInArrow(_find_repeats(buckets), _PACKED))
    bucketed = documents.mapInArrow(_with_bucket(buckets), "bucket int, doc_id long, text string")
    return bucketed.groupBy("bucket").cogroup(repeats.groupBy("bucket")).applyInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, "
                      "removed array<struct<start: long, end: long>>, kept_text string")


def _with_bucket(buckets: int):
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_document_bucket(ids, buckets).astype(np.int32)), *batch.columns],
                ["bucket", "doc_id", "text"])

    return add
