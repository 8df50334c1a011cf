"""Language model scores: base scores by brute force, normalisation, held-out gain."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np

from tests.llm.documents import by_id, documents
from tidymart.llm.language_model import Model, log_sums, normalise, score_documents, train, train_on_pairs


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + ["\n"]


def brute_force(rows):
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    counts = Counter(w for i, t in rows if not held[i] for w in tokens(t))
    total = sum(counts.values())
    mass = total + 0.5 * (len(counts) + 1)
    return {i: (held[i], len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                sum(math.log10((counts[w] + 0.5) / mass) for w in tokens(t))) for i, t in rows}


def check(found, expected):
    assert found.keys() == expected.keys()
    for i, row in expected.items():
        assert found[i][:4] == row[:4] and math.isclose(found[i][4], row[4], rel_tol=1e-9)


COLUMNS = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def test_counts_and_base_scores(spark):
    rows = [(i, " ".join(f"W{j * j % (i + 3)}" for j in range(i))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "É é A a"), (103, "never seen before " * 40)]
    for counted in (1 << 17, 5):
        check(by_id(score_documents(documents(spark, rows), 16, counted), *COLUMNS), brute_force(rows))
    repeated = documents(spark, [(None, "a"), (None, "a"), (4, "b"), (4, "b")])
    assert score_documents(repeated).count() == 4
    assert score_documents(repeated.limit(0)).count() == 0


def test_probabilities_are_normalised():
    table = np.exp(train(np.random.default_rng(1).integers(0, 50, (6, 6)).astype(float)))
    assert np.allclose(table.sum(1), 1)


def test_training_recovers_pair_frequencies():
    truth = np.array([[80, 10, 10], [10, 80, 10], [30, 30, 40]], float)
    assert np.allclose(np.exp(train(truth * 100)), truth / 100, atol=0.03)


def test_better_than_single_words_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = by_id(score_documents(docs), *COLUMNS)
    check(found, brute_force([(r["doc_id"], r["text"]) for r in docs.collect()]))
    held = [r for r in found.values() if r[0]]
    gain = sum(r[5] - r[4] for r in held) / sum(r[1] for r in held)
    assert gain > 0.05


def test_words_beyond_the_most_frequent_predict_each_other(spark):
    rng = np.random.default_rng(3)
    topics = [["often" + t] * 20 + [f"{t}{i}" for i in range(40)] for t in "ab"]
    rows = [(i, " ".join(rng.choice(topics[i % 2], 60))) for i in range(600)]
    rows += [(1000, "a3 a7 a9 a12 a30"), (1001, "a3 b7 a9 b12 a30")]
    found = by_id(score_documents(documents(spark, rows), classes=4), "n_known", "base_score", "score")
    gains = [found[i][2] - found[i][1] for i in (1000, 1001)]
    assert found[1000][0] == found[1001][0] == 6 and gains[0] > gains[1] + 2


def test_probabilities_over_large_vocabularies_add_up_to_one(spark):
    rng = np.random.default_rng(4)
    contexts, targets = (rng.normal(0, 0.5, (6000, 8)).astype(np.float32) for _ in range(2))
    model = Model(np.arange(5999), np.ones(6000), contexts, targets, normalise(spark, contexts, targets))
    for context in (0, 17, 5998):
        logs = model.log_probability(np.full(6000, context), np.arange(6000))
        assert math.isclose(np.exp(logs).sum(), 1, abs_tol=1e-5)


def test_all_words_learn_which_words_follow_them(spark):
    """Word i is followed by word i + 1 or i + 2; no frequent words help."""
    rng = np.random.default_rng(5)
    walks = np.cumsum(rng.integers(1, 3, (40, 5000)), axis=1) % 50
    tokens = spark.createDataFrame([(bytearray(w.astype(np.int32).tobytes()),) for w in walks], "tokens binary").repartition(4)
    times = np.append(np.bincount(walks.ravel(), minlength=50), 0)
    contexts = np.column_stack([rng.normal(0, 0.3, (51, 24)), np.ones(51)]).astype(np.float32)
    targets = np.column_stack([np.zeros((51, 24)), np.log((times + 0.5) / times.sum())]).astype(np.float32)
    contexts, targets = train_on_pairs(tokens, contexts, targets, times)
    chance = np.exp(contexts @ targets.T - log_sums(contexts, targets)[:, None])
    assert min(chance[i, (i + 1) % 50] + chance[i, (i + 2) % 50] for i in range(50)) > 0.5
