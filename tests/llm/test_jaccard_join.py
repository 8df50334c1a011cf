"""Near duplicates against all pairs of small tables."""

from __future__ import annotations

import random
import re

from tests.llm.documents import by_id, documents
from tidymart.llm.jaccard_join import near_duplicates, without_near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def near_copies():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(2000)]
    license_line = [f"license{i}" for i in range(40)]
    rows, doc_id = [], 0
    for size in (6, 20, 60, 200, 200, 400):
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randint(0, max(1, size // 30))):
                text[rng.randrange(len(text))] = rng.choice(words)
            if rng.random() < 0.3:
                text += [rng.choice(words) for _ in range(size // 9)]
            rows.append((doc_id := doc_id + 1, " ".join(text)))
    for _ in range(60):
        own = [rng.choice(words) for _ in range(rng.randint(1, 60))]
        rows.append((doc_id := doc_id + 1, " ".join(own + license_line)))
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One  TWO"), (905, "one two three"),
                   (906, "É a b c d"), (907, "é a b c d"), (908, "same " * 50), (909, "same " * 500)]


def test_matches_all_pairs(spark, monkeypatch):
    rows = near_copies()
    expected = brute_force(rows)
    assert len({c for _, c in expected.values()}) < len(rows) - 80
    for shingles in (1 << 21, 100):
        monkeypatch.setattr("tidymart.llm.jaccard_join.BUCKET_SHINGLES", shingles)
        monkeypatch.setattr("tidymart.llm.jaccard_join.PART_TEXTS", shingles)
        assert by_id(near_duplicates(documents(spark, rows)), "n_shingles", "component_id") == expected


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"t{i}" for i in range(40))
    docs = documents(spark, [(None, text), (5, text), (5, text), (3, text + " end"), (8, "other text")]) \
        .selectExpr("*", "1 AS node", "2 AS component")
    found = near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [(0, 3), (3, 3), (5, 3), (5, 3), (8, 8)]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 8]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_id_keeps_its_other_text(spark):
    first, second = (" ".join(f"{sign}{i}" for i in range(40)) for sign in "ab")
    docs = documents(spark, [(1, first), (5, first), (5, second), (7, second + " end"), (9, None), (9, "")])
    kept = without_near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == [(1, first), (5, second), (9, ""), (9, "")]


def test_large_group_of_edited_copies(spark):
    """Many copies with one to eight changed words: some link, some are just too far from all."""
    rng = random.Random(8)
    base = [f"b{i}" for i in range(150)]
    rows = []
    for doc_id in range(400):
        text = list(base)
        for at in rng.sample(range(150), rng.randint(0, 8)):
            text[at] = f"new{doc_id}.{at}"
        rows.append((doc_id, " ".join(text)))
    expected = brute_force(rows)
    assert len({c for _, c in expected.values()}) > 50
    assert by_id(near_duplicates(documents(spark, rows)), "n_shingles", "component_id") == expected
