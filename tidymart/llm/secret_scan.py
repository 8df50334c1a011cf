"""Secret scans: long code-like strings and values of credentials, judged by a random forest.

Patterns find candidates: long runs of code characters anywhere, passwords inside URLs, and values
of any length and with any signs that are assigned to a name with a credential word in it. Most
candidates in real text are harmless (paths, identifiers, checksums, ordinary words), so a forest
trained from labelled findings removes the false positives. It sees the length of a candidate, how
its characters follow each other, how much of it dictionary words cover, signs of a path, and the
neighbouring words.
"""

from __future__ import annotations

import hashlib
import random
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.common import text_slices

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.\-]{16,}={0,2}")
LABELLED_FINDINGS = 7000
TREES = 25
DEPTH = 8
AROUND = 40
MASK = "<secret>"

CREDENTIAL_WORDS = ("access", "api", "apikey", "auth", "bearer", "credential", "credentials", "key", "passphrase",
                    "passwd", "password", "private", "pwd", "secret", "token")
PASSWORD_WORDS = ("credential", "credentials", "passphrase", "passwd", "password", "pwd")
HARMLESS_WORDS = ("checksum", "commit", "digest", "etag", "file", "hash", "href", "http", "https", "id", "image",
                  "md5", "path", "ref", "revision", "see", "sha1", "sha256", "url", "uuid", "version")
DICTIONARY = ("account", "action", "and", "app", "application", "base", "build", "cache", "change", "class", "client",
              "code", "com", "common", "config", "content", "count", "data", "default", "device", "document", "element",
              "error", "event", "example", "factory", "file", "for", "from", "function", "get", "group", "handler",
              "home", "image", "index", "info", "insert", "item", "lib", "license", "list", "local", "main", "manager",
              "message", "model", "module", "name", "network", "number", "object", "order", "output", "page", "path",
              "process", "product", "project", "provider", "query", "report", "request", "response", "result", "server",
              "service", "session", "set", "settings", "source", "src", "start", "state", "static", "store", "string",
              "system", "table", "test", "text", "the", "time", "tion", "type", "update", "user", "value", "version",
              "view", "with", "your")
KNOWN_PREFIX = re.compile("AKIA|ASIA|gh[oprsu]_|sk_|xox[abprs]-|glpat-")
ASSIGNMENT = re.compile(r"[=:]+[ \t]*")
ASSIGNED_NAME = re.compile(r"[\w.\-]+[\"'\]]*[ \t]*$")
URL_PASSWORD = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")  # api_key, apiKey and API-KEY have two each
ASSIGNED_VALUE = re.compile(r""""([^"\n]+)"|'([^'\n]+)'|([^\s"']+)""")
_WORDS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_KINDS = bytes.maketrans(bytes(range(256)), bytes(
    0 if chr(b).islower() and b < 128 else 1 if chr(b).isupper() and b < 128 else 2 if 48 <= b < 58 else 3
    for b in range(256)))


def name_parts(text: str) -> list[str]:
    """The words of a text or an identifier, in lower case; "author" does not hold "auth"."""
    return [part.lower() for part in NAME_PART.findall(text)]


def features(before: str, candidate: str, after: str) -> list[float]:
    """What the forest sees of a candidate with up to ``AROUND`` characters on each side."""
    n = len(candidate)
    raw = candidate.encode("ascii", "replace")
    kinds = raw.translate(_KINDS)
    lower = candidate.lower()
    near = name_parts(before)[-3:]
    letters = sum(c.isalpha() for c in lower)
    runs = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return [n, runs / n, len(set(raw)) / min(n, 40), kinds.count(2) / n, kinds.count(1) / n, kinds.count(3) / n,
            sum(a == b for a, b in zip(raw, raw[1:])) / n,
            sum(abs(a - b) == 1 for a, b in zip(raw, raw[1:])) / n,
            sum(len(m) for m in _WORDS.findall(lower)) / n,
            candidate.count("/") + candidate.count("."), candidate.count("-") + candidate.count("_"),
            float(bool(re.fullmatch(r"[0-9a-f\-]+", lower))),
            float(any(part in CREDENTIAL_WORDS for part in near)),
            float(any(part in PASSWORD_WORDS for part in near)),
            float(any(part in HARMLESS_WORDS for part in near)),
            sum(c in "aeiouy" for c in lower) / max(letters, 1), letters / n,
            float(bool(re.search(r"://[^\s/:@]*:$", before)) and after[:1] == "@"),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(after[:1] in ("'", '"')),
            float(bool(KNOWN_PREFIX.match(candidate)))]


@dataclass
class Tree:
    """Arrays over the nodes: feature (-1 at a leaf), threshold, children, share of secrets."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), np.int64)
        while (inner := self.feature[at] >= 0).any():
            here = at[inner]
            smaller = rows[inner, self.feature[here]] <= self.threshold[here]
            at[inner] = np.where(smaller, self.left[here], self.right[here])
        return self.share[at]


def _best_split(rows: np.ndarray, labels: np.ndarray, columns: np.ndarray) -> tuple[int, float] | None:
    """The feature and threshold with the lowest Gini impurity, or None if none divides."""
    best, choice = np.inf, None
    for column in columns:
        order = np.argsort(rows[:, column], kind="stable")
        values, hits = rows[order, column], np.cumsum(labels[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        if not len(cuts):
            continue
        left, n = cuts + 1, len(values)
        p, q = hits[cuts] / left, (hits[-1] - hits[cuts]) / (n - left)
        impurity = left * p * (1 - p) + (n - left) * q * (1 - q)
        at = int(np.argmin(impurity))
        if impurity[at] < best:
            best, choice = impurity[at], (int(column), float((values[cuts[at]] + values[cuts[at] + 1]) / 2))
    return choice


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH,
               seed: int = 0) -> list[Tree]:
    """Trees over bootstrap samples, each split chosen among a random third of the features."""
    rng = np.random.default_rng(seed)
    forest = []
    for _ in range(trees):
        sample = rng.integers(0, len(rows), len(rows))
        nodes: list[list] = [[-1, 0.0, 0, 0, 0.0]]
        waiting = [(0, sample, 0)]
        while waiting:
            node, chosen, level = waiting.pop()
            hits = labels[chosen]
            nodes[node][4] = float(hits.mean())
            if level == depth or hits.min() == hits.max():
                continue
            columns = rng.choice(rows.shape[1], max(1, rows.shape[1] // 3), replace=False)
            split = _best_split(rows[chosen], hits, columns)
            if split is None:
                continue
            smaller = rows[chosen, split[0]] <= split[1]
            nodes[node][:4] = [*split, len(nodes), len(nodes) + 1]
            waiting += [(len(nodes), chosen[smaller], level + 1), (len(nodes) + 1, chosen[~smaller], level + 1)]
            nodes += [[-1, 0.0, 0, 0, 0.0], [-1, 0.0, 0, 0, 0.0]]
        columns = list(zip(*nodes))
        forest.append(Tree(*(np.array(c, k) for c, k in zip(columns, (np.int64, float, np.int64, np.int64, float)))))
    return forest


def example_findings(count: int = LABELLED_FINDINGS, seed: int = 0) -> list[tuple[str, str, str, bool]]:
    """Labelled findings (before, candidate, after, is_secret) made up from common formats.

    They stand in where a team has no reviewed findings of its own. No value is a real
    credential: all are drawn from a seeded generator.
    """
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    mixed = letters + letters.upper() + "0123456789"
    draw = lambda signs, n: "".join(rng.choice(signs) for _ in range(n))
    word = lambda: rng.choice(DICTIONARY)
    prose = lambda: " ".join(draw(letters, rng.randint(2, 8)) for _ in range(rng.randint(0, 4)))
    syllable = lambda: rng.choice("bcdfghjklmnprstvw") + rng.choice("aeiou") + rng.choice(("", "", "n", "r", "s", "t"))
    said = lambda: "".join(syllable() for _ in range(rng.randint(2, 5)))
    secrets = [
        lambda: draw("0123456789abcdef", rng.choice((32, 40, 64))), lambda: draw(mixed, rng.randint(20, 64)),
        lambda: draw(mixed + "+/", 40), lambda: draw(mixed + "-_", rng.randint(24, 48)),
        lambda: rng.choice(("AKIA", "ASIA")) + draw(letters.upper() + "234567", 16),
        lambda: rng.choice(("ghp_", "sk_live_", "xoxb-", "glpat-")) + draw(mixed, rng.randint(20, 40))]
    # Passwords and passphrases are only told from text where they are assigned to a name.
    passwords = [
        lambda: draw(mixed + "!@#$%^&*?", rng.randint(8, 20)), lambda: draw(letters, rng.randint(10, 30)),
        lambda: draw(letters, rng.randint(4, 8)).title() + rng.choice("!@#$_") + draw("0123456789", rng.randint(2, 4)),
        lambda: draw(letters, rng.randint(5, 8)) + draw("0123456789", rng.randint(1, 4)) + rng.choice(("", "!")),
        lambda: rng.choice(" -").join(draw(letters, rng.randint(4, 8)) for _ in range(4))]
    ordinary = [said, lambda: said().title(), lambda: f"{said()}-{said()}", word]
    placeholders = [
        word, lambda: rng.choice(("str", "None", "null", "true", "false", "string", "int", "***", "...", "xxx")),
        lambda: f"get_{word()}()", lambda: f"{word()}.{word()}", lambda: "${" + rng.choice((word(), *CREDENTIAL_WORDS)).upper() + "}",
        lambda: f"<{word()}>", lambda: draw("0123456789", rng.randint(1, 3)), lambda: draw(letters, rng.randint(1, 4))]
    harmless = [
        lambda: str(uuid.UUID(int=rng.getrandbits(128))), lambda: draw("0123456789", rng.randint(16, 24)),
        lambda: "/".join(word() for _ in range(rng.randint(3, 7))) + rng.choice(("", ".html", ".py", "/2")),
        lambda: "".join(word().title() for _ in range(rng.randint(3, 6))) + rng.choice(("", "2", "V3")),
        lambda: "_".join(word() for _ in range(rng.randint(3, 6))) + rng.choice(("", "_1", "_v2")),
        lambda: "-".join(word() for _ in range(rng.randint(3, 6))) + f"-{rng.randint(1, 2030)}",
        lambda: ".".join((word(), word(), word(), draw("0123456789", 2), "com")),
        lambda: rng.choice("xX0-=_.") * rng.randint(16, 40), lambda: "your_" + word() + "_" + rng.choice(CREDENTIAL_WORDS) + "_here"]
    long_words = lambda: rng.choice((str.lower, str.title, str.upper))(draw(letters, rng.randint(16, 30))) + rng.choice(("", ".", "..."))
    checksum = lambda: draw("0123456789abcdef", rng.choice((32, 40, 64)))
    found = []
    for i in range(count):
        kind = i % 7
        if kind == 4:
            # "Key: patience" is prose; only a password may be an ordinary word.
            name = rng.choice([w for w in CREDENTIAL_WORDS if w not in PASSWORD_WORDS])
            found.append((f"{prose()} {rng.choice((name, name.title()))}: ", rng.choice(ordinary)(),
                          rng.choice((" ", ", ", ". ")) + prose(), False))
        elif kind == 6:
            phrase = "".join(rng.choice((said, lambda: draw(letters, rng.randint(3, 8))))() for _ in range(rng.randint(2, 5)))
            found.append((f"{prose()} {rng.choice(PASSWORD_WORDS)}{rng.choice(('=', ' = ', ': '))}", phrase, " " + prose(), True))
        elif kind == 5:
            secret = rng.random() < 0.7
            found.append((f"{prose()} {word()}://{rng.choice((word(), said(), ''))}:",
                          rng.choice([*passwords[:4], said] if secret else placeholders[1:6])(),
                          f"@{word()}.{word()}", secret))
        elif kind < 2:
            name = rng.choice(CREDENTIAL_WORDS)
            name = rng.choice((name, name.upper(), f"{word()}_{name}", f"{name}_{word()}"))
            sign, quote = rng.choice((" = ", "=", ": ", " ")), rng.choice(('"', "'", ""))
            assigned = sign != " "
            value = rng.choice([*secrets, *passwords * assigned] if kind == 0 else
                               [*harmless, *(placeholders if assigned else [long_words])])()
            found.append((f"{prose()} {name}{sign}{quote}", value, quote + " " + prose(), kind == 0))
        elif kind == 2:
            name = rng.choice(HARMLESS_WORDS)
            found.append((f"{prose()} {name}{rng.choice((' ', ': ', '='))}", rng.choice([checksum, long_words, *harmless])(),
                          " " + prose(), False))
        else:
            # Without a name only the known prefixes are told from ordinary identifiers.
            secret = rng.random() < 0.3
            found.append((prose() + " ", rng.choice(secrets[4:] if secret else [long_words, *harmless])(), " " + prose(), secret))
    return found


def train_forest(findings: Iterable[tuple[str, str, str, bool]] | None = None) -> list[Tree]:
    """Fit the forest on labelled findings (a bounded list; by default the made-up ones)."""
    findings = list(findings if findings is not None else example_findings())
    rows = np.array([features(b[-AROUND:], c, a[:AROUND]) for b, c, a, _ in findings])
    return fit_forest(rows, np.array([float(label) for *_, label in findings]))


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of 16 and more code characters, of passwords in URLs, and of values assigned to a credential's name.

    Full stops at the end belong to the sentence. Spans of the two kinds may overlap.
    """
    spans = {(m.start(), m.start() + len(value)) for m in CANDIDATE.finditer(text)
             if len(value := m[0].rstrip(".")) >= 16}
    spans |= {m.span(1) for m in URL_PASSWORD.finditer(text)}
    assigned: list[tuple[int, int]] = []
    run, inner = 0, False  # end of the latest value without quotes, and whether a name in it has a value
    for match in ASSIGNMENT.finditer(text):
        name = ASSIGNED_NAME.search(text[max(0, match.start() - AROUND):match.start()])
        if not name or not set(name_parts(name[0])).intersection(CREDENTIAL_WORDS):
            continue
        if match.end() < run:  # "key: token=value" has two readings; of more names the last counts
            whole = assigned.pop() if inner else assigned[-1]
            assigned.append((match.end(), whole[1]))
            inner = True
        elif value := ASSIGNED_VALUE.match(text, match.end()):
            if match.end() == run:  # "key: token='value'"
                assigned.pop()
            start, stop = value.span(value.lastindex)
            if value.lastindex == 3:
                run, inner = stop, False
                stop = start + len(value[3].rstrip(".,;"))
            assigned.append((start, stop))
    return sorted(spans.union((a, b) for a, b in assigned if a < b))


def _judge(texts: list[str], forest: list[Tree]) -> tuple[list[list[tuple[int, int]]], np.ndarray]:
    spans = [candidates(text) for text in texts]
    rows = [features(text[max(0, a - AROUND):a], text[a:b], text[b:b + AROUND])
            for text, found in zip(texts, spans) for a, b in found]
    if not rows:
        return spans, np.empty(0)
    table = np.array(rows)
    return spans, np.mean([tree.predict(table) for tree in forest], axis=0)


def find_secrets(documents: DataFrame, forest: list[Tree]) -> DataFrame:
    """One row for each candidate in a whole text: doc_id, start and stop (characters, from 0),
    value_sha256 (the value itself is not copied), probability and is_secret.

    NULL and empty texts have no candidates; repeated rows report theirs each time; a missing
    doc_id stays missing; an empty table gives no rows. Other columns are ignored.
    """
    names = ["doc_id", "start", "stop", "value_sha256", "probability"]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            spans, probability = _judge(texts, forest)
            rows = [(i, a, b, hashlib.sha256(text[a:b].encode()).hexdigest())
                    for i, text, found in zip(batch.column("doc_id").to_pylist(), texts, spans) for a, b in found]
            if rows:
                kinds = [pa.int64()] * 3 + [pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, k) for c, k in zip(zip(*rows), kinds)), pa.array(probability)], names)

    return (documents.select("doc_id", "text")
            .mapInArrow(find, "doc_id long, start long, stop long, value_sha256 string, probability double")
            .withColumn("is_secret", F.col("probability") >= 0.5))


def mask_secrets(documents: DataFrame, forest: list[Tree]) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mark; no document is dropped.

    ``n_chars``, where there is such a column, follows the new text. NULL texts stay NULL, repeated
    rows are masked alike, and an empty table stays empty.
    """
    others = [c for c in documents.columns if c != "text"]
    packed = documents.select("text", F.struct(*others).alias("rest"))

    def mask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            spans, probability = _judge([text or "" for text in texts], forest)
            secret = iter(probability >= 0.5)
            for i, found in enumerate(spans):
                end, parts = 0, []
                for start, stop in found:
                    if next(secret):
                        if start >= end:
                            parts += [texts[i][end:start], MASK]
                        end = max(end, stop)
                if parts:
                    texts[i] = "".join(parts) + texts[i][end:]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column("rest")], ["text", "rest"])

    masked = packed.mapInArrow(mask, packed.schema).select(*[
        F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in documents.columns])
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.length("text").cast(kind))
    return masked
