"""The whole corpus pipeline on a small made-up corpus: who stays, and with which text."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.documents import documents
from tidymart.llm.secret_scan import MASK
from tidymart.staging import stored

VOCABULARY = [a + b + c for a in "blmnprst" for b in ("a", "e", "io", "u") for c in ("l", "ne", "rk", "st", "ve")]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=count))


def test_stages_keep_and_change_the_right_documents(spark, tmp_path):
    own = [prose(i) for i in range(40)]
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up
    rows = list(enumerate(own))
    rows += [(100, own[0]), (101, own[1] + " closing"), (102, "too short"), (103, None), (104, "again and " * 40),
             (5, prose(900)),  # a repeated id with a text of its own
             (106, prose(901) + f' token = "{secret}"'), (107, prose(902) + " author: Ruth keyboard: mechanical")]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(102, 0, 0), (104, 0, 1)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))

    (_, judge), *later, _ = corpus_pipeline.STAGES
    good = {r["doc_id"] for r in judge(spark, docs, str(tmp_path)).collect()}
    assert good > set(range(2, 30)) - {5} and not {102, 103, 104} & good

    # So small a corpus teaches the quality rules little, so the later stages get all but the clear rejects.
    kept, seen = docs.filter("doc_id NOT IN (102, 103, 104)"), {}
    for name, stage in later:
        kept = stored(stage(spark, kept, str(tmp_path)), "stage")
        assert kept.columns == docs.columns
        seen[name] = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert len({0, 100} & {i for i, _ in seen["exact dedup"]}) == 1
    assert len({1, 101} & {i for i, _ in seen["n-gram Jaccard join"]}) == 1
    last = seen["secret scans"]
    assert {(5, own[5]), (5, prose(900)), rows[-1], (106, prose(901) + f' token = "{MASK}"')} <= last
    assert len(last) == len(rows) - 3 - 2

    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    assert packed <= good and len(packed) >= len(good) - 2


def test_stages_on_an_empty_table(spark, tmp_path):
    docs = documents(spark, [(1, "x")]).limit(0)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
