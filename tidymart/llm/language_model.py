"""Log-probabilities of whole texts from a log-bilinear model over all but the rarest words.

The model predicts each token from the latest word of its vocabulary before it:
``score = context_vector . target_vector + bias``, normalised over the whole vocabulary: every
word seen often enough, the end of a text, and one class for the rarest words. Within that class
words follow their smoothed counts.

All vectors are trained by noise-contrastive estimation. The most frequent words come first, from
their pair counts; they give every word its start. Then tasks go over all neighbouring pairs of
the training documents, each with a copy of the model, and the copies are averaged, weighted by how
often a task saw each word.

A vocabulary word makes up at least ``1 / (SHARE * sqrt(tokens))`` of all tokens, so there are at most
``SHARE * sqrt(tokens)`` of them. The model that every task gets grows with the square root of the
corpus, and normalising all contexts over all words costs time in proportion to the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidymart.llm.common import hash_words, text_bytes, text_slices
from tidymart.staging import stored

CLASSES = 512
COUNTED_WORDS = 1 << 17
DIMENSIONS = 24
NOISE = 10
STEPS = 300
LEAST_TIMES = 20
SHARE = 64
TASK_TOKENS = 1 << 22
PAIRS = 4096  # in a training step
NOISE_WORDS = 64  # drawn for a training step, together worth NOISE words for each pair
RATE = 0.1
END = xxh3_64_intdigest(b"\n")  # no word has a line feed


@dataclass
class Model:
    """Vectors and counts by vocabulary position; the last row is the class of rare words.

    The last number of a target vector is its bias, and that of a context vector is 1.
    """

    words: np.ndarray  # sorted hashes
    times: np.ndarray
    contexts: np.ndarray
    targets: np.ndarray
    normalisers: np.ndarray  # natural logarithm, one for each context

    def log_probability(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target after its context."""
        found = np.empty(len(targets))
        for i in range(0, len(targets), 1 << 16):
            c, t = contexts[i:i + (1 << 16)], targets[i:i + (1 << 16)]
            found[i:i + len(c)] = np.einsum("ij,ij->i", self.contexts[c], self.targets[t]) - self.normalisers[c]
        return found


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with the end token after each text, and tokens of each text."""
    words, counts = hash_words(text.lower() for text in texts)
    return np.insert(words, np.cumsum(counts), np.uint64(END)), counts + 1


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of values in a sorted table, or its length where they are missing."""
    if not len(table):
        return np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, len(table))


def _contexts(classes: np.ndarray, others: int) -> np.ndarray:
    """The latest word of the vocabulary before each token. Every text follows an end token."""
    at = np.where(classes < others, np.arange(len(classes)), -1)
    latest = np.maximum.accumulate(at)
    return np.concatenate([classes[-1:], classes[latest[:-1]]])


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, size=16 << 20):
        words, times = np.unique(_tokens(text_bytes(batch))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])


def _number_words(words: np.ndarray):
    """Each slice of texts as vocabulary positions, so that training reads the texts once."""
    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = _find(words, _tokens(text_bytes(batch))[0]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["tokens"])

    return number


def _numbered(batches: Iterable[pa.RecordBatch], others: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Contexts and targets of each slice."""
    for batch in batches:
        for value in batch.column("tokens"):
            targets = np.frombuffer(value.as_buffer(), np.int32)
            yield _contexts(targets, others), targets


def _count_pairs(classes: np.ndarray):
    """Count pairs of classes; ``classes`` has the class of each vocabulary position."""
    size = int(classes[-1]) + 1

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for contexts, targets in _numbered(batches, len(classes) - 1):
            pairs += np.bincount(classes[contexts] * size + classes[targets], minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "times"])

    return count


def _add_rows(rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different places in order, and the sum of the rows at each."""
    order = np.argsort(places, kind="stable")
    places = places[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return places[first], np.add.reduceat(rows[order], first, axis=0)


class Trainer:
    """One task's copy of the model, improved pair by pair."""

    def __init__(self, contexts: np.ndarray, targets: np.ndarray, times: np.ndarray):
        self.vectors = contexts.copy(), targets.copy()
        self.squares = np.zeros_like(contexts), np.zeros_like(targets)
        chance = (times + 0.5) / (times + 0.5).sum()
        self.log_noise = np.log(NOISE * chance).astype(np.float32)
        self.ends = np.cumsum(chance)
        self.seen = np.zeros(len(times), np.int64)
        self.rng = np.random.default_rng(0)

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Tell the given pairs, in random order, from words drawn by frequency."""
        self.seen += np.bincount(targets, minlength=len(self.seen))
        order = self.rng.permutation(len(targets))
        for i in range(0, len(order), PAIRS):
            self._step(contexts[order[i:i + PAIRS]], targets[order[i:i + PAIRS]])

    def _step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        drawn = np.minimum(np.searchsorted(self.ends, self.rng.random(NOISE_WORDS)), len(self.ends) - 1)
        before, after, noise = self.vectors[0][contexts], self.vectors[1][targets], self.vectors[1][drawn]
        real = 1 / (1 + np.exp(np.einsum("ij,ij->i", before, after) - self.log_noise[targets]))[:, None]
        false = -(NOISE / NOISE_WORDS) / (1 + np.exp(self.log_noise[drawn] - before @ noise.T))
        context_slopes = real * after + false @ noise
        context_slopes[:, -1] = 0  # stays 1, for the bias
        target_slopes = np.concatenate([real * before, false.T @ before])
        for values, squares, slopes, places in (
                (self.vectors[0], self.squares[0], context_slopes, contexts),
                (self.vectors[1], self.squares[1], target_slopes, np.concatenate([targets, drawn]))):
            at, slope = _add_rows(slopes, places)
            squares[at] += slope ** 2
            values[at] += RATE * slope / np.sqrt(squares[at] + 1)


def log_sums(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """log(sum(exp(context . target))) over all targets, for each context."""
    found = np.empty(len(contexts))
    rows = max(1, (1 << 23) // len(targets))
    for i in range(0, len(contexts), rows):
        scores = contexts[i:i + rows] @ targets.T
        most = scores.max(1)
        found[i:i + rows] = most + np.log(np.exp(scores - most[:, None]).sum(1, dtype=float))
    return found


def train_on_pairs(tokens: DataFrame, contexts: np.ndarray, targets: np.ndarray,
                   times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Train copies of the model side by side on all pairs and return their average.

    ``tokens`` holds slices of texts as vocabulary positions. Words that no task sees keep their start.
    """
    width = contexts.shape[1]
    names = [f"v{i}" for i in range(2 * width)]

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(contexts, targets, times)
        for pair in _numbered(batches, len(times) - 1):
            trainer.learn(*pair)
        seen = np.flatnonzero(trainer.seen)
        for at in np.array_split(seen, len(seen) // 10_000 + 1):
            weighted = np.hstack([v[at] for v in trainer.vectors]) * trainer.seen[at, None].astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(trainer.seen[at]), *map(pa.array, weighted.T.copy())],
                                             ["word", "times", *names])

    tasks = int(times.sum()) // TASK_TOKENS + 1
    found = (tokens.coalesce(tasks).mapInArrow(learn, "word long, times long, " + ", ".join(f"{c} float" for c in names))
             .groupBy("word").agg(*((F.sum(c) / F.sum("times")).cast("float").alias(c) for c in names)).toArrow())
    both = np.hstack([contexts, targets])
    if found.num_rows:
        both[found.column("word").to_numpy()] = np.column_stack([found.column(c).to_numpy() for c in names])
    return np.ascontiguousarray(both[:, :width]), np.ascontiguousarray(both[:, width:])


def normalise(spark: SparkSession, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """:func:`log_sums` of all contexts, shared out over Spark's tasks."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(log_sums(contexts[at], targets))], ["id", "log_sum"])

    tasks = len(contexts) * len(targets) // (1 << 28) + 1
    rows = spark.range(0, len(contexts), 1, tasks).mapInArrow(add, "id long, log_sum double").toArrow()
    found = np.empty(len(contexts))
    found[rows.column("id").to_numpy()] = rows.column("log_sum").to_numpy()
    return found


def _train_model(training: DataFrame, words: np.ndarray, times: np.ndarray, frequent: np.ndarray, rare_times: int) -> Model:
    """Train on all pairs. ``words`` is the sorted vocabulary, ``frequent`` its sorted first words."""
    tokens = stored(training.mapInArrow(_number_words(words), "tokens binary"), "word-numbers")
    classes = np.append(_find(frequent, words), len(frequent))
    size = len(frequent) + 1
    found = tokens.mapInArrow(_count_pairs(classes), "pair long, times long") \
        .groupBy("pair").agg(F.sum("times").alias("times")).toPandas()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy(np.int64)] = found["times"].to_numpy(np.int64)
    first_contexts, first_targets, bias = train_vectors(pairs.reshape(size, size))

    # Words of one class share its bias by their counts and start a little apart.
    all_times = np.append(times, rare_times)
    share = np.log((all_times + 0.5) / np.bincount(classes, all_times + 0.5)[classes])
    apart = np.random.default_rng(0).normal(0, 0.1, (len(classes), DIMENSIONS))
    contexts = np.column_stack([first_contexts[classes] + apart, np.ones(len(classes))]).astype(np.float32)
    targets = np.column_stack([first_targets[classes], bias[classes] + share]).astype(np.float32)
    contexts, targets = train_on_pairs(tokens, contexts, targets, all_times)
    return Model(words, all_times, contexts, targets, normalise(training.sparkSession, contexts, targets))


def train_vectors(pairs: np.ndarray, dimensions: int = DIMENSIONS, noise: int = NOISE,
                  steps: int = STEPS) -> list[np.ndarray]:
    """Context vectors, target vectors and biases of classes from a square matrix of pair counts.

    Each step computes all scores in one matrix product and follows the gradient of the
    noise-contrastive objective: tell each pair from ``noise`` words drawn by frequency.
    """
    size = len(pairs)
    total = pairs.sum()
    target = (pairs.sum(0) + 0.5) / (total + 0.5 * size)
    seen = pairs.sum(1, keepdims=True)
    rng = np.random.default_rng(0)
    values = [rng.normal(0, 0.1, (size, dimensions)), rng.normal(0, 0.1, (size, dimensions)), np.log(target)]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    weight = seen / np.maximum(np.sqrt(seen), 1)  # rare contexts keep a say
    observed = pairs / np.maximum(seen, 1) * weight
    expected = noise * target * weight
    for step in range(1, steps + 1):
        contexts, targets, bias = values
        odds = contexts @ targets.T + bias - np.log(noise * target)
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = (observed * (1 - real) - expected * real) / max(weight.sum(), 1)
        gradients = [slope @ targets - 1e-6 * contexts, slope.T @ contexts - 1e-6 * targets, slope.sum(0)]
        for i, gradient in enumerate(gradients):
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient ** 2
            values[i] = values[i] + 0.05 * (means[i] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-12)
    return values


def train(pairs: np.ndarray, dimensions: int = DIMENSIONS, noise: int = NOISE, steps: int = STEPS) -> np.ndarray:
    """Log-probabilities of classes after contexts from a square matrix of pair counts."""
    contexts, targets, bias = train_vectors(pairs, dimensions, noise, steps)
    scores = contexts @ targets.T + bias
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _score(model: Model, counted: np.ndarray, times: np.ndarray):
    names = ["doc_id", "held_out", "n_tokens", "n_counted", "n_other", "count_log", "class_log", "model_log", "rare"]
    log_times = np.append(np.log10(times + 0.5), 0.0)
    others = len(model.words)
    model_times = np.append(np.log10(model.times[:-1] + 0.5), 0.0)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = _tokens(text_bytes(batch))
            text = np.repeat(np.arange(len(counts)), counts)
            classes, known = _find(model.words, words), _find(counted, words)
            logs = log_times[known]
            modelled = model.log_probability(_contexts(classes, others), classes) / np.log(10)
            rare = known == len(counted)
            starts = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=len(counts)))])
            sums = [np.bincount(text, w, len(counts)) for w in (
                ~rare, classes == others, logs, model_times[classes], modelled)]
            rows = [batch.column("doc_id"), batch.column("held_out"), pa.array(counts), pa.array(sums[0].astype(np.int64)),
                    pa.array(sums[1].astype(np.int64)), *map(pa.array, sums[2:]),
                    pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(words[rare].view(np.int64)))]
            yield pa.RecordBatch.from_arrays(rows, names)

    return score


def score_documents(documents: DataFrame, classes: int = CLASSES,
                    counted_words: int = COUNTED_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """Score every document with a model of the documents whose id is not held out.

    Held out are ids with crc32(id as text) mod 5 = 1. Texts are lower-cased (ASCII) and
    end with one end token. Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (smoothed single-word counts) and score, both as
    log10 of the text's probability. NULL texts are just the end token; a missing doc_id is
    not held out; repeated rows count each time. The model knows the ``classes`` most frequent
    words, which are trained first, and every word seen ``least_times`` times (more often in a corpus
    of over 1.6 million tokens, see the module's text). ``counted_words`` bounds the counts sent to every task; other counts are joined in Spark.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    texts = documents.select("doc_id", "text", held_out.alias("held_out"))
    training = texts.filter("NOT held_out").select("text")
    counts = stored(training.mapInArrow(_count_words, "word long, times long")
                    .groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("times"), "word").limit(counted_words).toPandas()
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    times = frequent["times"].to_numpy(np.int64)
    end = np.uint64(END)
    first = np.unique(np.append(words[:classes - 1], end))
    known = counts.filter((F.col("times") >= max(least_times, isqrt(total) // SHARE))
                          | F.col("word").isin(first.view(np.int64).tolist())).toPandas()
    own = known["word"].to_numpy(np.int64).view(np.uint64)
    own_times = known["times"].to_numpy(np.int64)
    if end not in own:  # no training document
        own, own_times = np.append(own, end), np.append(own_times, 0)
    by_word = np.argsort(own)
    own, own_times = own[by_word], own_times[by_word]
    model = _train_model(training, own, own_times, first, total - int(own_times.sum()))
    # Half a count for each word and for the unknown word, as in the base score.
    other_mass = (total - int(own_times.sum())) + 0.5 * (different - len(known) + 1)

    order = np.argsort(words)
    parts = stored(texts.mapInArrow(
        _score(model, words[order], times[order]),
        "doc_id long, held_out boolean, n_tokens long, n_counted long, n_other long, count_log double, "
        "class_log double, model_log double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "score-parts")
    rare = (parts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("times").alias("known"),
                                F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("rare_log")))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    base = F.col("count_log") + rare_log - F.col("n_tokens") * float(np.log10(total + 0.5 * (different + 1)))
    score = (F.col("model_log") + F.col("count_log") - F.col("class_log") + rare_log
             - F.col("n_other") * float(np.log10(other_mass)))
    return (parts.drop("rare").join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("n_counted") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(int(total)).alias("train_tokens"), base.alias("base_score"), score.alias("score")))
