"""BPE encoding with an index of pair occurrences, and decoding.

The distinct words of a batch are laid out in one row of symbols. An index maps each mergeable
pair to all its positions; merges are applied in ascending rank, at all positions of a pair at
once, and only the lists of the pairs next to a merge change.

This is for tokenizer files that end words with a suffix and drop white space: NFC, lower
case, then contractions, runs of letters, single digits and runs of other signs.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tidymart.llm.common import text_slices

# White space of the tokenizer files; Python also counts the separators 1C to 1F.
_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_signs() -> list[str]:
    """The printable character that stands for each byte value in byte-level files."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def newer_signs(name: str) -> str:
    r"""Ranges of signs in ``\p{name}`` that the tokenizers library, made for an older Unicode, does not know."""
    signs = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    signs = "".join(regex.findall(rf"\p{{{name}}}", signs))
    left = Split(Regex(rf"\p{{{name}}}+"), "removed").pre_tokenize_str(signs)
    newer = np.array([ord(sign) for part, _ in left for sign in part], np.int64)
    runs = np.split(newer, np.flatnonzero(np.diff(newer) != 1) + 1) if len(newer) else []
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


class WordBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model = data["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = np.empty(max([*vocabulary.values(), *self.special.values()]) + 1, object)
        for token, number in chain(vocabulary.items(), self.special.items()):
            self.tokens[number] = token
        self.rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]]
        self.none = len(self.tokens)  # stands between words and where a merge took a symbol
        left, right, _ = np.array(self.rules, np.int64).T
        self.pairs, self.ranks = np.unique(left * (self.none + 1) + right, return_index=True)
        signs = byte_signs()
        self.inner = np.array([vocabulary.get(s, self.none) for s in signs], np.int64)
        self.final = np.array([vocabulary.get(s + suffix, self.none) for s in signs], np.int64)
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(f"{split}|\n")
        newer = {name: ranges for name in "LN" if (ranges := newer_signs(name))}
        for name, ranges in newer.items():
            split = split.replace(rf"\p{{{name}}}", rf"[\p{{{name}}}--[{ranges}]]")
        # Slower, and only needed for texts that hold such signs.
        self.exact = regex.compile(f"{split}|\n", regex.V1)
        self.newer = re.compile(f"[{''.join(newer.values())}]" if newer else "(?!)")
        self.marks = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")

    def merge(self, words: list[str]) -> pa.ListArray:
        """Ids of distinct words, given as they leave the split pattern."""
        signs = np.frombuffer("\n".join(["", *words, ""]).encode(), np.uint8)
        ends = np.flatnonzero(signs == ord("\n"))
        symbols = self.inner[signs]
        symbols[ends[1:] - 1] = self.final[signs[ends[1:] - 1]]
        symbols[ends] = self.none
        after, before = np.arange(1, len(signs) + 1), np.arange(-1, len(signs) - 1)
        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(places: np.ndarray) -> None:
            """List the pairs that start at these places under their ranks."""
            wanted = symbols[places] * (self.none + 1) + symbols[after[places]]
            found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
            known = self.pairs[found] == wanted
            ranks, places = self.ranks[found[known]], places[known]
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            if not len(places):
                return
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
            for rank, start, end in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                if rank not in where:
                    where[rank] = []
                    heapq.heappush(active, rank)
                where[rank].append(places[start:end])

        index(np.arange(len(signs) - 1))
        while active:
            left, right, merged = self.rules[rank := heapq.heappop(active)]
            at = np.concatenate(where.pop(rank))
            # A merge of lower rank may have taken one of the two.
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right:  # in a row of equal symbols, every second one starts a pair
                at = np.unique(at)
                place = np.arange(len(at))
                follows = np.append(False, after[at[:-1]] == at[1:])[:len(at)]
                at = at[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            taken = after[at]
            symbols[at], symbols[taken] = merged, self.none
            after[at] = after[taken]
            before[after[at]] = at
            index(np.concatenate([before[at], at]))
        kept = symbols != self.none
        return pa.ListArray.from_arrays(pa.array(np.cumsum(kept)[ends], pa.int32()),
                                        pa.array(symbols[kept], pa.int32()))

    def _parts(self, words: list[str]) -> list[str | int]:
        """What the split pattern finds in each word, and ids of special tokens; a line feed
        ends each word."""
        parts: list[str | int] = []
        for i, text in enumerate(self.marks.split("\n".join([*words, ""]))):
            if i % 2:
                parts.append(self.special[text])
            else:  # a capital sigma has one lower-case form here, wherever it stands
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
                parts += (self.exact if self.newer.search(text) else self.pattern).findall(text)
        return parts

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        split = [(_SPACE.split(t) if _SEPARATORS.search(t) else t.split()) for t in texts]
        words = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        parts = self._parts(list(words))
        known = ["\n", *self.special.values()]
        numbers = {part: i for i, part in enumerate(dict.fromkeys(chain(known, parts)))}
        merged = pa.concat_arrays([pa.array([[], *([i] for i in known[1:])], pa.list_(pa.int32())),
                                   self.merge(list(numbers)[len(known):])])
        parts = np.fromiter(map(numbers.__getitem__, parts), np.int64, len(parts))
        by_word = _strung(merged, parts, np.flatnonzero(parts == 0) + 1)
        ends = np.cumsum([len(s) for s in split], dtype=np.int64)
        return _strung(by_word, np.fromiter(map(words.__getitem__, chain.from_iterable(split)), np.int64), ends)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, as files without a decoder define it."""
        return " ".join(self.tokens[ids])


def _strung(lists: pa.ListArray, which: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """The lists at the places ``which``, strung together up to each of ``ends``."""
    taken = lists.take(pa.array(which))
    return pa.ListArray.from_arrays(taken.offsets.take(pa.array(np.append(0, ends))), taken.values)


_LOADED: dict[str, WordBpe] = {}


def _bpe(path: str) -> WordBpe:
    """One encoder for each Python worker."""
    if path not in _LOADED:
        _LOADED[path] = WordBpe(path)
    return _LOADED[path]


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ids (array of int) of every document's whole text; NULL counts as empty.

    Rows are independent, so repeated rows and missing ids need no care; other columns are
    ignored. ``tokenizer_file`` must be readable on every executor.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=4 << 20):
            ids = _bpe(tokenizer_file).encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text that the ids of each row stand for."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [_bpe(tokenizer_file).decode(row.values.to_numpy()) for row in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")
