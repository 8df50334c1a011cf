"""Near-duplicate documents: an exact Jaccard join on word shingles with grouped prefixes.

Two documents link when their sets of five-word shingles overlap by 80 % of the union.

1. Most documents link with nothing, because more than a fifth of their shingles occur in no
   other text. A first pass counts for every text how many of its shingles are shared; only
   texts with enough of them go on.
2. Sorted by one order that all documents share, linked sets have a shingle in common among the
   first few shared ones (the prefix). The order starts with rare shingles, so prefixes are
   selective. Sets with equal size and prefix form one group, and only groups are indexed.
3. At first each group only meets a few others under every shingle, and the members of a
   group meet in a chain. This joins large groups of near copies without listing their
   pairs. Then all pairs that are still in different components are expanded and verified,
   so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidymart.llm.common import hash_words, text_bytes, text_slices, window_hashes
from tidymart.operators.components import connected_components
from tidymart.staging import stored

WORDS = 5
PERCENT = 80
NEIGHBOURS = 2
BUCKET_SHINGLES = 1 << 20
PART_TEXTS = 1 << 15
TAG_BITS = 36


def shingle_sets(texts: list[bytes], words: int = WORDS) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text; ASCII letters are lower-cased.

    A text of fewer words is one shingle as a whole, one without words has none.
    """
    texts = [text.lower() for text in texts]
    hashes, counts = hash_words(texts)
    windows, _ = window_hashes(hashes, counts, words)
    sets = []
    for part, text, n in zip(np.split(windows, np.cumsum(np.maximum(counts - words + 1, 0))), texts, counts):
        if 0 < n < words:
            part = np.array([xxh3_64_intdigest(b" ".join(text.split()), 1)], np.uint64)
        sets.append(np.unique(part))
    return sets


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _node(shingles: np.ndarray) -> int | None:
    return _signed(xxh3_64_intdigest(shingles.tobytes())) if len(shingles) else None


def _tags(nodes: Iterable[int]) -> np.ndarray:
    """Short names of nodes; 0 and 1 stand for texts that are not named."""
    return np.maximum(np.fromiter((n & ((1 << TAG_BITS) - 1) for n in nodes), np.uint64), np.uint64(2))


def _describe(words: int):
    names = ["doc_id", "text_hash", "node", "tag", "n_shingles"]

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(text_bytes(batch), words)
            nodes = [_node(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"), pa.array(nodes, pa.int64()),
                pa.array(_tags(n or 0 for n in nodes).astype(np.int64)), pa.array([len(s) for s in sets], pa.int64())], names)

    return describe


def _deal_out(words: int, bits: int):
    """Shingles by their first ``bits`` bits, as numbers of 28 more bits and the text's tag.

    A shingle that several texts of one slice hold is known to be shared. It is counted at once and
    only sent on for others to see, so a very common one does not fill its bucket.
    """
    names = ["bucket", "keys", "tags", "known"]

    def deal_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = {_node(s): s for s in shingle_sets(text_bytes(batch), words) if len(s)}
            if not sets:
                continue
            tags = _tags(sets)
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
            every = np.concatenate(list(sets.values()))
            order = np.argsort(every)
            every, owner = every[order], owner[order]
            first = np.flatnonzero(np.diff(every, prepend=~every[:1]))
            times = np.diff(first, append=len(every))
            often = np.repeat(times > 1, times)
            known = np.bincount(owner[often], minlength=len(sets))
            shared = every[first[times > 1]]
            shingles = np.concatenate([every[~often], shared, shared])
            named = np.concatenate([tags[owner[~often]], np.repeat(np.array([0, 1], np.uint64), len(shared))])
            keys = shingles << np.uint64(bits) >> np.uint64(TAG_BITS) << np.uint64(TAG_BITS) | named
            bucket = (shingles >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(keys), np.int32)
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            parts = [part.tobytes() for part in np.split(keys[order], starts[1:])]
            none = [b""] * (len(found) - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(found), pa.array(parts, pa.binary()), pa.array([tags.tobytes(), *none], pa.binary()),
                pa.array([known.tobytes(), *none], pa.binary())], names)

    return deal_out


def _dealt(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each part, with its share of every column as bytes."""
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    cut = lambda values: pa.array([piece.tobytes() for piece in np.split(values[order], starts[1:])][:len(found)], pa.binary())
    return pa.table({"part": pa.array(found.astype(np.int32)), **{name: cut(values) for name, values in columns.items()}})


def _joined(table: pa.Table, column: str, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _count_shared(parts: int):
    """How many shingles of a bucket each text shares with another, and those known before (else -1).

    Counts go on in ``parts`` parts by tag, so that a text with shingles in many buckets does not
    become as many rows.
    """
    def count(bucket: pa.Table) -> pa.Table:
        keys = np.unique(_joined(bucket, "keys", np.uint64))  # copies of a text count once
        first = np.flatnonzero(np.diff(keys >> np.uint64(TAG_BITS), prepend=np.uint64(1 << 63)))
        times = np.diff(first, append=len(keys))
        tags = keys[np.repeat(times > 1, times)] & np.uint64((1 << TAG_BITS) - 1)
        tags, shared = np.unique(tags[tags > 1], return_counts=True)
        before = _joined(bucket, "tags")
        every = np.concatenate([tags.astype(np.int64), before])
        return _dealt(every % parts, {
            "tags": every, "shared": np.concatenate([shared.astype(np.int64), np.zeros_like(before)]),
            "known": np.concatenate([np.full(len(tags), -1), _joined(bucket, "known")])})

    return count


def _add_up(part: pa.Table) -> pa.Table:
    """Shared shingles of each text. One is alone in a slice of its text at least, and counted in its
    bucket, or known in every slice of the text: the least of those counts has it."""
    tags, at = np.unique(_joined(part, "tags"), return_inverse=True)
    known = _joined(part, "known")
    least = np.full(len(tags), np.iinfo(np.int64).max)
    np.minimum.at(least, at[known >= 0], known[known >= 0])
    shared = np.bincount(at, _joined(part, "shared"), len(tags)).astype(np.int64)
    return pa.table({"tag": tags, "shared": shared + np.where(least == np.iinfo(np.int64).max, 0, least)})


def _linkable(texts: DataFrame, described: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, shingles) of the texts that share enough shingles with others to link with one."""
    total, count = described.agg(F.coalesce(F.sum("n_shingles"), F.lit(0)), F.count("*")).first()
    bits = max(0, int(total // BUCKET_SHINGLES).bit_length())
    shared = (texts.mapInArrow(_deal_out(words, bits), "bucket int, keys binary, tags binary, known binary")
              .groupBy("bucket").applyInArrow(_count_shared(count // PART_TEXTS + 1),
                                              "part int, tags binary, shared binary, known binary")
              .groupBy("part").applyInArrow(_add_up, "tag long, shared long"))
    nodes = (described.filter("n_shingles > 0").groupBy("node", "tag", "n_shingles")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
             .join(shared, "tag").filter(F.col("shared") * 100 >= F.col("n_shingles") * percent))
    nodes = stored(nodes.select("row.*"), "linkable-texts")
    same = [F.expr("texts.doc_id <=> nodes.doc_id"), F.expr("texts.text_hash = nodes.text_hash")]
    return stored(texts.alias("texts").join(nodes.alias("nodes"), same, "left_semi")
                  .mapInArrow(_sets(words), "node long, shingles array<long>").dropDuplicates(["node"]), "linkable-sets")


def _sets(words: int):
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=1 << 20):
            found = {_node(s): s.view(np.int64) for s in shingle_sets(text_bytes(batch), words) if len(s)}
            yield pa.RecordBatch.from_arrays([
                pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))],
                ["node", "shingles"])

    return sets


def _prefixes(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """(grouped, node) and the index of groups: shingle, grouped, size, live, place, indexed.

    ``live`` of a set's shingles are shared, rare ones first. Two sets that link share at least
    ``percent`` of the larger one; a set only needs to be found by larger ones under its first
    shingles, those ``indexed``.
    """
    rows = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    times = rows.groupBy("shingle").agg(F.count("*").alias("times")).filter("times > 1")
    live = F.array_sort(F.collect_list(F.struct("times", "shingle")))
    lists = rows.join(times, "shingle").groupBy("node", "size").agg(live.alias("live"))
    size, count = F.col("size"), F.size("live")
    heads = (lists.select("node", "size", count.alias("live"),
                          (count - F.ceil(size * percent / 100) + 1).cast("int").alias("length"),
                          (count - F.ceil(size * 2 * percent / (100 + percent)) + 1).alias("short"),
                          F.col("live.shingle").alias("head"))
             .filter("length > 0").withColumn("head", F.slice("head", F.lit(1), F.col("length"))))
    heads = stored(heads.withColumn("grouped", F.xxhash64("size", "live", "head")), "prefixes")
    index = (heads.dropDuplicates(["grouped"])
             .select("grouped", "size", "live", "short", F.posexplode("head").alias("place", "shingle"))
             .withColumn("indexed", F.col("place") < F.col("short")).drop("short"))
    return heads.select("grouped", "node"), stored(index, "prefix-index")


def _reachable(percent: int, first: bool) -> Column:
    """Do sets x and y have enough shared shingles to link, also if this is the ``first`` they share?"""
    most = F.least(*[F.col(f"{s}.live") - (F.col(f"{s}.place") if first else 0) for s in "xy"])
    return most * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of node pairs (a, b), those whose whole sets overlap enough."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return stored(both.filter(shared * (100 + percent) >= (F.size("of_a") + F.size("of_b")) * percent)
                  .select("a", "b"), "near-links")


def _still_apart(members: DataFrame, postings: DataFrame, joined: DataFrame):
    """Postings of shingles whose groups are not all in one component, with the smallest and
    largest component of each group; these by group; and the component of every member."""
    placed = stored(members.join(joined, "node", "left")
                    .select("grouped", "node", F.coalesce("component", "node").alias("component")), "group-members")
    parts = placed.groupBy("grouped").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    alike = Window.partitionBy("shingle")
    mixed = (postings.join(parts, "grouped")
             .withColumns({"lowest": F.min("low").over(alike), "highest": F.max("high").over(alike)})
             .filter("lowest <> highest").drop("lowest", "highest"))
    return stored(mixed, "open-postings"), parts, placed


def _joined_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) for every node that links with another."""
    members, postings = _prefixes(sets, percent)
    heads = members.groupBy("grouped").agg(F.min("node").alias("head"))
    in_group = Window.partitionBy("grouped").orderBy("node")
    chains = members.select(F.col("node").alias("a"), F.lag("node").over(in_group).alias("b")).filter("b IS NOT NULL")
    here = F.struct("grouped", "size", "live", "place", "indexed", "low", "high")
    apart = ~((F.col("x.low") == F.col("x.high")) & (F.col("y.low") == F.col("y.high"))
              & (F.col("x.low") == F.col("y.low")))
    ids = F.col("x.grouped").alias("x"), F.col("y.grouped").alias("y")

    joined = members.select("node", F.col("node").alias("component"))
    # First all members of a group meet the set with the fewest shingles of its own, which is nearest
    # to most copies. Then groups meet their neighbour in size and others drawn anew for every shingle.
    by_size = Window.partitionBy("shingle").orderBy("size", "grouped")
    plainest = Window.partitionBy("shingle").orderBy(F.col("size") - F.col("live"), "grouped")
    by_chance = Window.partitionBy("shingle").orderBy(F.xxhash64("shingle", "grouped"))
    plain = F.array(F.first(here).over(plainest))
    others = F.array(F.lag(here).over(by_size), *[F.lag(here, i + 1).over(by_chance) for i in range(NEIGHBOURS)])
    for beside, own, more in ((plain, members, chains), (others, heads, chains.limit(0))):
        mixed, _, _ = _still_apart(members, postings, joined)
        met = (mixed.select(here.alias("x"), beside.alias("beside"))
               .select("x", F.explode("beside").alias("y"))
               .filter(apart & _reachable(percent, first=False)).select(*ids).filter("x <> y").distinct())
        pairs = met.join(own.toDF("x", "a"), "x").join(heads.toDF("y", "b"), "y").select("a", "b")
        links = _verified(pairs.unionByName(more), sets, percent)
        joined = connected_components(links.union(joined), "a", "b")

    # All pairs that are still apart: within a group, and between groups that share a shingle.
    mixed, parts, placed = _still_apart(members, postings, joined)
    mixed = mixed.select("shingle", here.alias("x"))
    larger = F.struct("x.size", "x.grouped") > F.struct("y.size", "y.grouped")
    met = (mixed.join(mixed.filter("x.indexed").toDF("shingle", "y"), "shingle")
           .filter(larger & apart & _reachable(percent, first=True)).select(*ids).distinct())
    within = parts.filter("low <> high").select(F.col("grouped").alias("x"), F.col("grouped").alias("y"))
    pairs = (met.unionByName(within)
             .join(placed.toDF("x", "a", "of_a"), "x").join(placed.toDF("y", "b", "of_b"), "y")
             .filter("of_a <> of_b").select("a", "b"))
    return connected_components(_verified(pairs, sets, percent).union(joined), "a", "b")


def _components(documents: DataFrame, percent: int, words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and component of every row; the component is a node."""
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    described = stored(texts.mapInArrow(_describe(words), "doc_id long, text_hash long, node long, tag long, n_shingles long"),
                       "shingle-sets")
    joined = _joined_sets(_linkable(texts, described, words, percent), percent)
    return (described.join(joined, "node", "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("component")))


def near_duplicates(documents: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links).

    One row for each input row. Texts without words, NULL included, have no shingles and
    link with nothing. A missing doc_id stays missing and never names a component that has
    another id; rows that repeat a doc_id are judged each by its text. Other columns are
    ignored.
    """
    rows = _components(documents, percent, words)
    lowest = (rows.filter("component IS NOT NULL").groupBy("component")
              .agg(F.min("doc_id").alias("component_id")))
    return (rows.join(lowest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_duplicates(documents: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Keep the document with the smallest doc_id of every component, with all columns.

    Rows are dropped by id and text: where an id is repeated, its other texts stay. Rows that repeat
    both are one document. Documents without a doc_id cannot name a component and stay.
    """
    rows = stored(_components(documents, percent, words).filter("doc_id IS NOT NULL AND component IS NOT NULL")
                  .select("doc_id", "text_hash", "component"), "document-components")
    first = rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    dropped = (rows.join(first, "component")
               .filter(F.struct("doc_id", "text_hash") != F.col("first"))
               .select(F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash")).distinct())
    same = (F.col("doc_id") == F.col("its_id")) & (F.xxhash64("text") == F.col("its_hash"))
    return documents.join(dropped, same, "left_anti")
