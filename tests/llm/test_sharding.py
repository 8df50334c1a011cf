"""Rendezvous sharding: movement when shards are added, weights, and gapless slots."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.documents import by_id, documents
from tidymart.llm.sharding import assign_shards, document_shards, rendezvous_shard, write_shards


def test_one_more_shard_only_takes_rows_into_itself(spark):
    moved = (spark.range(20000).select(rendezvous_shard(F.col("id"), [1.0] * 10).alias("a"),
                                       rendezvous_shard(F.col("id"), [1.0] * 11).alias("b"))
             .filter("a != b").collect())
    assert {r["b"] for r in moved} == {10}
    assert abs(len(moved) - 20000 / 11) < 250


def test_weights_scale_the_shares(spark):
    counts = Counter(r[0] for r in spark.range(20000).select(
        rendezvous_shard(F.col("id"), [1.0, 3.0])).collect())
    assert abs(counts[1] / 20000 - 0.75) < 0.02


def test_document_shards(spark):
    rows = [(i, "é" * (i % 7)) for i in range(500)] + [(None, None), (600, None), (600, None)]
    found = document_shards(documents(spark, rows), 7).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    slots: dict[int, list[int]] = {}
    for r in found:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 16, zlib.crc32(text), "key")
        assert r["grown_shard"] in (r["shard"], 7)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_hot_key_and_empty_table(spark):
    hot = spark.range(3000).select(F.lit(5).alias("key"))
    found = assign_shards(hot, "key", [1.0] * 4).collect()
    assert len({r["shard"] for r in found}) == 1
    assert sorted(r["slot"] for r in found) == list(range(3000))
    assert document_shards(documents(spark, [(1, "a")]).limit(0)).count() == 0


def test_written_shards_hold_every_record(spark, tmp_path):
    docs = documents(spark, [(i, f"text {i}") for i in range(50)])
    write_shards(docs, "doc_id", [1.0] * 5, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert by_id(back, "text") == by_id(docs, "text")
    assert by_id(back, "shard") == by_id(document_shards(docs, 5), "shard")
