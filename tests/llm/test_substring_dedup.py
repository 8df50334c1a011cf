"""Passage removal against a brute-force search over all windows."""

from __future__ import annotations

import random
import re

from tests.llm.documents import by_id, documents
from tidymart.llm.substring_dedup import remove_repeated_passages, removal_intervals

import numpy as np


def brute_force(rows, window):
    first: dict[tuple, float] = {}
    split = [(float("inf") if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for doc_id, words in split:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    kept = []
    for (raw, _), (doc_id, words) in zip(rows, split):
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept.append((raw, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return kept


def rows_with_shared_passages():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["é", " ", "A", "a"]
    passages = [[rng.choice(words) for _ in range(rng.randint(8, 40))] for _ in range(12)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += [rng.choice(words) for _ in range(rng.randint(0, 30))] + rng.choice(passages)
        rows.append((i * 3, rng.choice([" ", "\n", "\t ", "\r\n"]).join(text)))
    same = "one two three four five six seven eight nine ten eleven"
    return rows + [(1, None), (2, ""), (None, same), (4, same), (5, same), (7, "tick " * 400), (8, "tick " * 90)]


def test_matches_brute_force(spark):
    rows = rows_with_shared_passages()
    for window in (8, 50):
        found = remove_repeated_passages(documents(spark, rows), window).collect()
        assert sorted(((r["doc_id"] or -1), r["n_words"], r["n_removed"], r["kept_text"]) for r in found) == \
            sorted((i or -1, n, gone, kept) for i, n, gone, kept in brute_force(rows, window))


def test_repeated_rows_extra_columns_and_empty_table(spark):
    text = " ".join(f"t{i}" for i in range(60))
    docs = documents(spark, [(1, text), (1, text), (2, text)]).selectExpr("*", "1 AS bucket", "2 AS hashes")
    assert sorted((r["doc_id"], r["n_removed"]) for r in remove_repeated_passages(docs).collect()) == [
        (1, 0), (1, 0), (2, 60)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_removed_intervals_are_maximal(spark):
    assert removal_intervals(np.array([0, 1, 2, 12, 30]), 10) == [(0, 22), (30, 40)]
    text = " ".join(f"t{i}" for i in range(70))
    found = by_id(remove_repeated_passages(documents(spark, [(1, text), (2, f"new {text} end")])), "removed")
    assert [tuple(x) for x in found[2]] == [(1, 71)] and not found[1]
