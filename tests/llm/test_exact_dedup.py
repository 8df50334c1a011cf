"""Exact de-duplication against a brute-force grouping, also when buckets spill."""

from __future__ import annotations

import hashlib
import random

from tests.llm.documents import documents
from tidymart.llm.exact_dedup import ContentTable, copy_groups, distinct_documents, resolve_bucket


def expected(rows):
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return sorted((i is not None, i or 0, max(g, key=lambda x: (x is not None, x or 0)), len(g),
                   hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for i in g)


ROWS = ([(i, f"text {i % 40}" * (1 + i % 5)) for i in range(300)]
        + [(1000 + i, "a very common text") for i in range(200)]
        + [(2000, None), (2001, ""), (2002, " "), (2003, "A"), (2004, "a"), (None, "a"),
           (2005, "é"), (2006, "é"), (2007, "long " * 50000)])


def test_groups_match_brute_force(spark):
    for limit in (1 << 26, 3000):
        found = copy_groups(documents(spark, ROWS), limit).collect()
        assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["keep_id"], r["group_size"],
                       r["text_sha256"]) for r in found) == expected(ROWS)
        assert sum(r["kept"] for r in found) == len({t or "" for _, t in ROWS})
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)


def test_one_of_fully_repeated_rows_stays(spark):
    docs = documents(spark, [(7, "same")] * 5 + [(None, "same"), (3, "other")])
    assert sorted(r["kept"] for r in copy_groups(docs).collect()) == [False] * 5 + [True] * 2
    assert {(r["doc_id"], r["text"]) for r in distinct_documents(docs).collect()} == {
        (7, "same"), (3, "other")}


def test_distinct_documents_keep_every_column(spark):
    docs = documents(spark, ROWS).selectExpr("*", "doc_id * 2 AS hash", "'x' AS rest")
    found = distinct_documents(docs, 3000)
    assert found.columns == docs.columns
    rows = found.collect()
    assert sorted(r["text"] for r in rows) == sorted({t or "" for _, t in ROWS})
    assert all(r["hash"] == r["doc_id"] * 2 for r in rows if r["doc_id"])
    assert distinct_documents(docs.limit(0)).count() == copy_groups(docs.limit(0)).count() == 0


def test_equal_hashes_do_not_merge_different_contents():
    table = ContentTable()
    assert table.entry(5, b"a") == (0, True)
    assert table.entry(5, b"b") == (1, True)
    assert table.entry(5, b"a") == (0, False)


def test_spilled_buckets_keep_every_record():
    rng = random.Random(1)
    records = [(rng.getrandbits(64), b"%d" % i, 1, (True, i, i), [i], None) for i in range(4000)]
    merged = list(resolve_bucket(iter(records * 3), limit=20000))
    assert len(merged) == 4000 and all(m[2] == 3 and len(m[4]) == 3 for m in merged)
