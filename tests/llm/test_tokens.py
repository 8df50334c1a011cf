"""BPE encoding and packing against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.documents import by_id, documents
from tidymart.llm.bpe import WordBpe, decode_documents, encode_documents
from tidymart.llm.packing import ByteTokenizer, cut_sequences, hilbert_key, pack_documents, piece_digests

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "Hello  World \n\n x", "aaaa aaaaaaa bananana", "it's We'LL 12 345 ½ Ⅷ _a_b", "ΣΣ ΟΔΟΣ İ",
       "é café 가 漢字仮名", "a<|endoftext|>b <|startoftext|> <|endoftext|>", "a\x1cb\x1f \x85 c\xa0d e",
       "tab\t\tnew\r\n  line   ", " lead", "trail ", "\U0001f600\U0001f468‍\U0001f469 ok", "x" * 300, "!!! ... ?!", "a  <|endoftext|>", " \n　b", "\x00\x7f"]


@pytest.fixture(scope="module")
def texts(sf001):
    import pyarrow.parquet as pq

    return ODD + pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist()[:300]


def test_word_bpe_equals_the_library(texts):
    library, own = Tokenizer.from_file(WORDS), WordBpe(WORDS)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    found = own.encode(texts).to_pylist()
    assert found == expected
    assert [own.decode(np.array(i, int)) for i in found] == [
        library.decode(i, skip_special_tokens=False) for i in expected]


def test_letters_and_numbers_are_those_of_the_library():
    library, own = Tokenizer.from_file(WORDS), WordBpe(WORDS)
    signs = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 and chr(c).isprintable()]
    # Signs that only newer Unicode versions know, and every 50th other one, between a letter and a digit.
    texts = [f"a{sign}b1{sign}2" for sign in ["\u0558", "\u058b", "\u209d", "\U00011de0", *signs[::50]]]
    assert own.encode(texts).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_byte_tokenizer_equals_the_library(texts):
    library = Tokenizer.from_file(BYTES)
    for text, ids in zip(texts, ByteTokenizer(BYTES).encode(texts)):
        assert np.frombuffer(ids, np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(spark):
    docs = documents(spark, [(i, t) for i, t in enumerate(ODD)] + [(None, None), (None, None)])
    decoded = decode_documents(encode_documents(docs, WORDS), WORDS)
    assert decoded.count() == len(ODD) + 2
    found = by_id(decoded.filter("doc_id IS NOT NULL"), "decoded")
    assert found[2] == "hello</w> world</w> x</w>"
    assert decode_documents(encode_documents(docs.limit(0), WORDS), WORDS).count() == 0


def test_hilbert_neighbours_touch():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = hilbert_key(grid, bits)
        assert sorted(keys) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_sequences_hold_every_token_once():
    docs = [(i, np.arange(n, dtype=np.uint32).tobytes()) for i, n in enumerate([3, 50, 1, 7, 16, 200, 5])]
    sizes: dict[int, int] = {}
    tokens: dict[int, bytes] = {}
    for doc_id, start, ids, total, sequence, offset in cut_sequences(docs, 16):
        assert offset == sizes.get(sequence, 0) and start * 4 == len(tokens.get(doc_id, b""))
        sizes[sequence] = offset + len(ids) // 4
        tokens[doc_id] = tokens.get(doc_id, b"") + bytes(ids)
    assert tokens == dict(docs)
    assert all(size == 16 or size & (size - 1) == 0 for size in sizes.values())
    assert sum(size < 16 for size in sizes.values()) <= 4


def test_packed_documents(spark, texts):
    rows = [*enumerate(texts), (9000, None), (9001, "same"), (9001, "same")]
    pieces = pack_documents(documents(spark, rows), BYTES)
    digests = piece_digests(pieces).collect()
    library = Tokenizer.from_file(BYTES)
    for r in digests:
        if r["doc_id"] < 9001:
            ids = library.encode(dict(rows)[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
            part = ids[r["start"]:r["start"] + r["length"]]
            assert (r["doc_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(np.array(part, "<u4").tobytes()))
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    assert sum(r["length"] for r in digests) == total
    sequences: dict[int, list] = {}
    for r in digests:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 2048 or end < 2048 and end & (end - 1) == 0
    assert pack_documents(documents(spark, rows[:1]).limit(0), BYTES).count() == 0
