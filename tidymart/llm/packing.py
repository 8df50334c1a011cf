"""Packing documents into training sequences along a space-filling curve.

The token counts of a document are projected to a few dimensions, and its place on a Hilbert
curve through them is its sort key, so documents with similar tokens come to stand side by
side. Spark range-sorts by the key, and every range is cut into full sequences as it streams
by. What is left at the end of a range becomes sequences of a power of two, so there is
nothing to pad.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from tidymart.llm.bpe import byte_signs
from tidymart.llm.common import mix, text_slices
from tidymart.staging import stored

LENGTH = 2048
DIMENSIONS = 4
BITS = 8


# How the tokenizer file splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of a byte-level BPE file whose ids ascend with the rank of their merge.

    Such a vocabulary also serves as merge ranks, which the faster of two encoders takes. A
    text that holds a special token goes to the file's own tokenizer.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        byte = {sign: value for value, sign in enumerate(byte_signs())}
        ranks = {bytes(map(byte.__getitem__, token)): rank
                 for token, rank in self.tokenizer.get_vocab().items() if token not in special}
        self.special = special
        self.ranked = Encoding("ranked", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as unsigned 32-bit little-endian numbers."""
        for text in texts:
            if any(token in text for token in self.special):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                yield np.array(ids, np.uint32).tobytes()
            else:
                yield self.ranked.encode_to_numpy(text).astype(np.uint32, copy=False).tobytes()


def hilbert_key(places: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve through a grid of ``bits`` bits a dimension.

    ``places`` has a row for each point and a column for each dimension. From the highest bit
    down, each dimension flips or swaps the lower bits of the first one; a Gray code over
    the dimensions then gives the bits of the key.
    """
    axes = [column.astype(np.int64) for column in places.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ flip) >> bit & 1)
    return key


def _signs(tokens: int) -> np.ndarray:
    """A fixed random +1 or -1 for each token and dimension."""
    hashed = mix(np.arange(1, tokens + 1, dtype=np.uint64))
    return np.stack([(hashed >> np.uint64(i) & np.uint64(1)).astype(np.float32) * 2 - 1
                     for i in range(DIMENSIONS)])


def _width(path: str, end: int) -> type:
    """The smallest number type that holds every token; half the bytes halve the shuffle."""
    return np.uint16 if max(_tokenizer(path).tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else np.uint32


def _tokenized(path: str, end: int):
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("ids", pa.binary())])

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        signs = _signs(max(tokenizer.tokenizer.get_vocab_size(), end + 1))
        last = np.array([end], np.uint32).tobytes()
        for batch in text_slices(batches, size=2 << 20):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids = [encoded + last for encoded in tokenizer.encode(texts)]
            ends = np.cumsum([len(i) // 4 for i in ids])
            starts = np.append(0, ends[:-1])
            every = np.frombuffer(b"".join(ids), np.uint32)
            kind = np.dtype(_width(path, end))
            narrow = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(ids),
                [None, pa.py_buffer(np.append(0, ends) * kind.itemsize), pa.py_buffer(every.astype(kind).tobytes())])
            vectors = np.stack([np.add.reduceat(row[every], starts) for row in signs], axis=1)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            grid = ((vectors + 1) / 2 * ((1 << BITS) - 1)).round().astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(hilbert_key(grid, BITS)), narrow.cast(pa.binary())],
                schema=schema)

    return tokenize


_LOADED: dict[str, ByteTokenizer] = {}


def _tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for each Python worker."""
    if path not in _LOADED:
        _LOADED[path] = ByteTokenizer(path)
    return _LOADED[path]


def cut_sequences(documents: Iterable[tuple[int, bytes]], length: int) -> Iterator[tuple]:
    """Pieces (document, start, ids, document tokens, sequence, offset) of full sequences.

    Takes documents as 32-bit ids. The rest at the end becomes sequences of powers of two.
    """
    sequence, waiting, held = 0, [], 0

    def cut(size: int) -> Iterator[tuple]:
        nonlocal held
        offset = 0
        while offset < size:
            doc_id, start, ids, total = waiting[0]
            take = min(size - offset, len(ids) // 4)
            yield doc_id, start, ids[:4 * take], total, sequence, offset
            offset += take
            if 4 * take == len(ids):
                waiting.pop(0)
            else:
                waiting[0] = doc_id, start + take, ids[4 * take:], total
        held -= size

    for doc_id, ids in documents:
        waiting.append((doc_id, 0, memoryview(ids), len(ids) // 4))
        held += len(ids) // 4
        while held >= length:
            yield from cut(length)
            sequence += 1
    while held:
        yield from cut(1 << (held.bit_length() - 1))
        sequence += 1


def _packed(path: str, end: int, length: int):
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 40
        rows = []
        documents = ((doc_id, np.frombuffer(ids, _width(path, end)).astype(np.uint32).tobytes())
                     for batch in text_slices(batches, "ids")
                     for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()))
        for doc_id, start, ids, total, sequence, offset in cut_sequences(documents, length):
            rows.append((doc_id, start, bytes(ids), total, part + sequence, offset))
            if len(rows) == 2048:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return pack


def pack_documents(documents: DataFrame, tokenizer_file: str, end: int = 1,
                   length: int = LENGTH) -> DataFrame:
    """Pack all documents, each followed by the token ``end``, into sequences.

    Returns one row for each piece of a document: doc_id, start (its document's tokens before
    it), ids (unsigned 32-bit little-endian), doc_tokens (of the whole document), sequence_id
    and offset within the sequence. Every token lies in exactly one piece, and sequences have
    ``length`` tokens or a smaller power of two. NULL texts are just the end token. Repeated
    rows and rows without a doc_id are packed like others; other columns are ignored.
    ``tokenizer_file`` must be readable on every executor.
    """
    tokens = stored(documents.select("doc_id", "text").mapInArrow(
        _tokenized(tokenizer_file, end), "doc_id long, place long, ids binary"), "token-ids")
    return (tokens.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
            .select("doc_id", "ids").mapInArrow(
                _packed(tokenizer_file, end, length), "doc_id long, start long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with the length and CRC-32 of their ids instead of the ids."""
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
