"""Mixing: targets, whole words, even use of every source, and permutations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import SCHEMA
from tidymart.llm.mixing import mix_documents, mixed_amounts, shuffled, source_targets


def targets_step_by_step(sizes, weights=(3.0, 1.0, 2.0)):
    """Share by weight, stop those above twice their size, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, found, opened = 1.5 * sum(sizes.values()), {}, set(names)
    while opened:
        part = {s: left * weight[s] / sum(weight[o] for o in opened) for s in opened}
        full = {s for s in opened if part[s] > 2 * sizes[s]}
        if not full:
            return found | part
        found |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        opened -= full
    return found


def made_up_documents():
    rng = random.Random(2)
    rows = []
    for source, count in (("a", 300), ("b", 40), ("B", 20), ("é", 10), (None, 15), ("one", 1), ("none", 3)):
        for _ in range(count):
            n = 0 if source == "none" else rng.choice((1, 7, 60, 300, 900))
            rows.append((len(rows), " \n".join(f"w{len(rows)}.{i}" for i in range(n)), source))
    return rows + [(3, rows[3][1], "a"), (3, rows[3][1], "a"), (None, "x y", "a"), (900, None, "b"), (901, "", None)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 0) for i, t, s in rows], SCHEMA).repartition(4) \
        .selectExpr("*", "1 AS size", "2 AS block", "3 AS target")


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "c": 70, "d": 1, None: 30}, {"a": 10}, {"a": 0, "b": 10, "c": 0},
                                   {"a": 0}, {str(i): i * i for i in range(30)}])
def test_targets(spark, sizes):
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = targets_step_by_step(sizes)
    assert {r["source"]: r["target"] for r in found} == pytest.approx(expected)


def test_every_document_and_source(spark):
    rows = made_up_documents()
    found = mixed_amounts(table(spark, rows), block=16).collect()
    assert sorted((r["doc_id"] or -1, r["size"]) for r in found) == sorted((-1 if i is None else i or -1, len((t or "").split()))
                                                                           for i, t, _ in rows)
    sizes: dict = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    target = targets_step_by_step(sizes)
    by_source = defaultdict(int)
    for r in found:
        assert r["taken"] <= 2 * r["size"]
        by_source[r["source_size"], round(r["target"], 6)] += r["taken"]
    assert sorted(by_source) == sorted((sizes[s], round(target[s], 6)) for s in sizes)
    assert all(taken == int(wanted) for (_, wanted), taken in by_source.items())
    again = mixed_amounts(table(spark, rows).repartition(7), block=16).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_mixed_text(spark):
    rows = [r for r in made_up_documents() if r[0] is not None][:-4]
    texts = {i: t.split() for i, t, _ in rows}
    found = mix_documents(table(spark, rows), block=16, shard_blocks=50).collect()
    shards, blocks = defaultdict(int), defaultdict(int)
    for r in found:
        assert r["text"].split(" ") == texts[r["doc_id"]][r["first_word"]:r["first_word"] + r["n_words"]]
        shards[r["shard"], r["source_no"]] += 1
        blocks[r["source_no"], r["draw"]] += r["n_words"]
    assert len({s for s, _ in shards}) > 20 and max(blocks.values()) == 16
    assert sum(n < 16 for n in blocks.values()) <= 3 * 7  # only the end of a source and the last draw are short


def test_empty_tables(spark):
    rows = table(spark, [(1, None, "a"), (2, "", None)])
    assert {(r["doc_id"], r["taken"], r["target"]) for r in mixed_amounts(rows).collect()} == {(1, 0, 0.0), (2, 0, 0.0)}
    assert mixed_amounts(rows.limit(0)).count() == mix_documents(rows.limit(0)).count() == mix_documents(rows).count() == 0


def test_shuffled_is_a_permutation(spark):
    for count in (1, 2, 3, 100, 997):
        order = [r[0] for r in spark.range(count).select(shuffled(F.col("id"), F.lit(count), F.lit(5))).collect()]
        assert sorted(order) == list(range(count))
    assert sum(abs(a - b) == 1 for a, b in zip(order, order[1:])) < 20
