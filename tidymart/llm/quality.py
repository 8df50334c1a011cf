"""Quality rules: is a text more like trusted documents than like the corpus as a whole?

Words and bigrams are hashed into a fixed number of buckets. Two multinomials over the
buckets, one from trusted documents and one from all documents, give each n-gram a
log-likelihood ratio. The mean ratio of a document's n-grams is compared with one fixed
threshold, so length does not matter and every document is decided alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tidymart.llm.common import BASE, hash_words, mix, text_bytes, text_slices, window_hashes

BUCKETS = 1 << 16
TRUSTED_DOCUMENTS = 20_000
THRESHOLD = -0.25
SMOOTHING = 0.5

# Runs of letters, digits and non-ASCII characters, or of other signs.
_GRAM = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")
_SYMBOLS = b"#*$%&|<>"


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and bigrams, and the text that each belongs to."""
    parts = [_GRAM.findall(text) for text in texts]
    counts = np.array([len(p) for p in parts], np.int64)
    words = np.fromiter((xxh3_64_intdigest(w) for p in parts for w in p), np.uint64, counts.sum())
    text = np.repeat(np.arange(len(texts)), counts)
    pairs = np.flatnonzero(text[1:] == text[:-1])
    joined = mix(words[:-1][pairs] * np.uint64(BASE) + words[1:][pairs])
    return ((np.concatenate([words, joined]) % np.uint64(BUCKETS)).astype(np.int64),
            np.concatenate([text, text[pairs]]))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    corpus, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in text_slices(batches):
        buckets, text = _grams(text_bytes(batch))
        chosen = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        corpus += np.bincount(buckets, minlength=BUCKETS)
        trusted += np.bincount(buckets[chosen[text]], minlength=BUCKETS)
    seen = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(corpus[seen]), pa.array(trusted[seen])],
                                     ["bucket", "corpus", "trusted"])


def fit_ratios(documents: DataFrame, labels: DataFrame,
               trusted_documents: int = TRUSTED_DOCUMENTS) -> np.ndarray:
    """The log-likelihood ratio of each of the ``BUCKETS`` n-gram buckets.

    Trusted are documents labelled of good quality and not toxic: all of them up to
    ``trusted_documents``, beyond that the ones with the smallest hash of their id. The
    corpus counts cover every document. Without trusted documents all ratios are zero.
    """
    trusted = (labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL")
               .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
               .limit(trusted_documents).withColumn("trusted", F.lit(True)))
    marked = (documents.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")
              .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    sums = (marked.mapInArrow(_count, "bucket long, corpus long, trusted long")
            .groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).toPandas().to_numpy(np.int64))
    corpus, target = np.full(BUCKETS, SMOOTHING), np.full(BUCKETS, SMOOTHING)
    corpus[sums[:, 0]] += sums[:, 1]
    target[sums[:, 0]] += sums[:, 2]
    if not sums[:, 2].sum():
        return np.zeros(BUCKETS)
    return np.log(target / target.sum()) - np.log(corpus / corpus.sum())


def repeated_words(words: np.ndarray, counts: np.ndarray, width: int = 5) -> np.ndarray:
    """For each text, its words in windows of ``width`` words that it holds at least twice."""
    hashes, at = window_hashes(words, counts, width)
    text = np.repeat(np.arange(len(counts)), counts)
    _, which, times = np.unique(hashes ^ mix(text[at].astype(np.uint64) + np.uint64(1)),
                                return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = at[times[which] > 1]
    edges[repeated] += 1
    edges[repeated + width] -= 1
    return np.bincount(text[np.cumsum(edges)[:-1] > 0], minlength=len(counts))


def _measure(ratios: np.ndarray, threshold: float):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "kept", "score"]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = text_bytes(batch)
            words, n_words = hash_words(texts)
            repeats = repeated_words(words, n_words)
            chars, symbols, lines = [], [], []
            for text in texts:
                dense = b"".join(text.split())
                chars.append(len(dense.decode()))
                symbols.append(len(dense) - len(dense.translate(None, _SYMBOLS)))
                full = [line for line in text.split(b"\n") if line.strip()]
                lines.append(len(full) - len(set(full)))
            buckets, text = _grams(texts)
            grams = np.bincount(text, minlength=len(texts))
            score = np.bincount(text, ratios[buckets], len(texts)) / np.maximum(grams, 1)
            failed = (n_words < 10) | (100 * repeats > 20 * n_words)
            found = [n_words, chars, symbols, lines, repeats, failed,
                     ~failed & (score >= threshold), score]
            rest = [batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, found)],
                                             [*batch.schema.names, *names])

    return measure


_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, kept boolean, score double")


def quality_report(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Measures and verdict for every document.

    A document fails the base rules with fewer than ten words, or when more than a fifth of
    its words lie in five-word windows that it repeats. Others stay when the mean ratio of
    their n-grams (``score``) reaches ``threshold``. NULL texts have no words. Repeated rows
    are judged alike; other columns are ignored.
    """
    return (documents.select("doc_id", "text")
            .mapInArrow(_measure(fit_ratios(documents, labels), threshold),
                        f"doc_id long, text string, {_MEASURES}").drop("text"))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that :func:`quality_report` keeps, with all their columns."""
    others = [c for c in documents.columns if c != "text"]
    packed = documents.select("text", F.struct(*others).alias("rest"))
    schema = T.StructType(packed.schema.fields + T.StructType.fromDDL(_MEASURES).fields)
    judged = packed.mapInArrow(_measure(fit_ratios(documents, labels), threshold), schema)
    return judged.filter("kept").select(*[
        F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in documents.columns])
