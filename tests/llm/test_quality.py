"""Quality rules: base measures by brute force, and accuracy on labelled documents."""

from __future__ import annotations

import re
from collections import Counter

from tests.llm.documents import by_id, documents
from tidymart.llm.quality import good_documents, quality_report

LABELS = "doc_id long, quality int, toxic int"


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside),
            len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_measures_match_brute_force(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "a b c d e " * 3), (6, "é ü | # é"),
            (7, "line one\nline one\n\nline two\n line one"), (8, "x " * 9000), (9, "a b c d e f a b c d e"),
            (10, " ".join(str(i) for i in range(500))), (11, "a\rb\x0bc\x0cd\x1ce")]
    rows += [(100 + i, " ".join(str(j * j % (i + 7)) for j in range(60))) for i in range(60)]
    labels = spark.createDataFrame([(10, 1, 0), (10, 1, None), (None, 1, 0)], LABELS)
    found = by_id(quality_report(documents(spark, rows), labels), "n_words", "word_chars", "n_symbols",
                  "n_dup_lines", "n_repeat_words", "base_failed")
    assert found == {i: measures(t) for i, t in rows}


def test_verdict_agrees_with_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    kept = by_id(quality_report(docs, labels), "kept", "base_failed")
    judged = [(kept[r["doc_id"]], r["quality"]) for r in labels.collect()]
    good = [k[0] for k, q in judged if q == 1 and not k[1]]
    bad = [k[0] for k, q in judged if q == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.05 * len(bad)


def test_good_documents_keep_their_columns(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = documents(spark, [(1, text), (2, "short"), (None, text), (1, text)]).selectExpr("*", "7 AS score", "1 AS kept")
    labels = spark.createDataFrame([], LABELS)
    found = good_documents(docs, labels)
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["score"]) for r in found.collect()) == [(0, 7), (1, 7), (1, 7)]
    assert good_documents(docs.limit(0), labels).count() == quality_report(docs.limit(0), labels).count() == 0
