"""Exact de-duplication by Grace hashing with open-addressing tables of whole contents.

1. Every task folds the copies among its own rows in a table that compares complete
   contents, so a text with a third of all rows leaves each task as one entry.
2. The entries are dealt out by content hash. A task reads its bucket into a table of the
   same kind; a bucket that does not fit is partitioned to spill files by further hash bits,
   and each file is treated the same way, until every bucket fits.
3. The documents learn the outcome through the entry of their own task, so no join key has
   more rows than one task folded.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh3_64_intdigest

from tidymart.llm.common import text_bytes, text_slices
from tidymart.staging import stored

TABLE_BYTES = 96 << 20
FAN_OUT = 16
_ENTRY = ("entry long, hash long, content string, copies long, best struct<known: boolean, "
          "id: long, row: long>")


class ContentTable:
    """An open-addressing hash table of contents, found by linear probing.

    A slot holds the number of an entry; a hit needs the same hash and the same bytes.
    """

    def __init__(self) -> None:
        self.slots = [-1] * 1024
        self.hashes: list[int] = []
        self.contents: list[bytes] = []
        self.size = 0

    def entry(self, hashed: int, content: bytes) -> tuple[int, bool]:
        """The entry of ``content`` and whether it is new."""
        mask = len(self.slots) - 1
        at = hashed & mask
        while (found := self.slots[at]) >= 0:
            if self.hashes[found] == hashed and self.contents[found] == content:
                return found, False
            at = (at + 1) & mask
        self.slots[at] = new = len(self.contents)
        self.hashes.append(hashed)
        self.contents.append(content)
        self.size += len(content) + 200
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return new, True

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for number, hashed in enumerate(self.hashes):
            at = hashed & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = number


def _fold(schema: pa.Schema, carried: bool, limit: int):
    """Fold copies within a task: a row for each document, and one for each entry."""

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 36
        table, groups, first, row = ContentTable(), [], 0, 0

        def entries() -> Iterator[pa.RecordBatch]:
            for start in range(0, len(groups), 2048):
                rows = []
                for n in range(start, min(start + 2048, len(groups))):
                    copies, best, rest = groups[n]
                    rows.append({
                        "entry": part + first + n, "copies": copies,
                        "hash": table.hashes[n] - (1 << 63),
                        "content": table.contents[n].decode(), "rest": rest,
                        "best": dict(zip(("known", "id", "row"), best))})
                yield pa.RecordBatch.from_pylist(rows, schema)

        for batch in text_slices(batches):
            ids = batch.column("doc_id").to_pylist()
            rests = batch.column("rest").to_pylist() if carried else [None] * len(ids)
            members = []
            for doc_id, text, rest in zip(ids, text_bytes(batch), rests):
                n, new = table.entry(xxh3_64_intdigest(text), text)
                best = (doc_id is not None, doc_id or 0, part + row)
                row += 1
                if new:
                    groups.append([1, best, rest])
                else:
                    groups[n][0] += 1
                    if best > groups[n][1]:
                        groups[n][1:] = best, rest
                if not carried:
                    members.append({"doc_id": doc_id, "row": best[2], "entry": part + first + n})
            if members:
                yield pa.RecordBatch.from_pylist(members, schema)
            if table.size > limit:
                yield from entries()
                first += len(groups)
                table, groups = ContentTable(), []
        yield from entries()

    return fold


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in text_slices(batches, "content"):
        columns = batch.drop_columns(["content"]).to_pylist()
        for row, content in zip(columns, text_bytes(batch, "content")):
            best = row["best"]
            yield (row["hash"] + (1 << 63), content, row["copies"],
                   (best["known"], best["id"], best["row"]), [row["entry"]], row.get("rest"))


def _saved(file) -> Iterator[tuple]:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def resolve_bucket(records: Iterable[tuple], limit: int = TABLE_BYTES,
                   level: int = 0) -> Iterator[tuple]:
    """Merge records (hash, content, copies, best, entries, rest) of equal content.

    Beyond ``limit`` bytes of different contents, what the table holds and all further
    records go to ``FAN_OUT`` spill files by the next bits of their hash, and each file is
    resolved by itself. The files have no name and belong to this task alone, as Spark's own
    spills do: a task that runs again writes its own.
    """
    table, groups = ContentTable(), []
    records = iter(records)
    for hashed, content, copies, best, entries, rest in records:
        n, new = table.entry(hashed, content)
        if new:
            groups.append([copies, best, list(entries), rest])
        else:
            group = groups[n]
            group[0] += copies
            group[2] += entries
            if best > group[1]:
                group[1], group[3] = best, rest
        if table.size > limit and len(groups) > 1 and level < 12:
            break
    else:
        for n, (copies, best, entries, rest) in enumerate(groups):
            yield table.hashes[n], table.contents[n], copies, best, entries, rest
        return
    files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
    shift = 60 - 4 * level

    def spill(record: tuple) -> None:
        pickle.dump(record, files[(record[0] >> shift) % FAN_OUT], pickle.HIGHEST_PROTOCOL)

    for n, (copies, best, entries, rest) in enumerate(groups):
        spill((table.hashes[n], table.contents[n], copies, best, entries, rest))
    del table, groups
    for record in records:
        spill(record)
    for file in files:
        with file:
            yield from resolve_bucket(_saved(file), limit, level + 1)


def _outcomes(limit: int):
    names = ["entry", "keep_id", "keep_row", "group_size", "text_sha256"]

    def outcomes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for _, content, copies, best, entries, _ in resolve_bucket(_records(batches), limit):
            digest = hashlib.sha256(content).hexdigest()
            keep = best[1] if best[0] else None
            for entry in entries:
                rows.append((entry, keep, best[2], copies, digest))
            if len(rows) > 8192:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows = []
        if rows:
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return outcomes


def copy_groups(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Name the copy that stays for every document.

    Texts are equal when identical; NULL counts as empty. Of equal texts the row with the
    largest doc_id stays; a missing doc_id is the smallest, and of rows that also repeat the
    doc_id just one is kept. Returns doc_id, keep_id, group_size, kept and text_sha256, one
    row for each input row; other columns are ignored.
    """
    schema = T.StructType.fromDDL(f"doc_id long, row long, {_ENTRY}")
    folded = stored(documents.select("doc_id", "text").mapInArrow(
        _fold(to_arrow_schema(schema), False, table_bytes), schema), "copies")
    found = (folded.filter("content IS NOT NULL").select("hash", "entry", "content", "copies", "best")
             .repartition("hash").mapInArrow(
                 _outcomes(table_bytes), "entry long, keep_id long, keep_row long, "
                                         "group_size long, text_sha256 string"))
    return (folded.filter("content IS NULL").select("doc_id", "row", "entry").join(found, "entry")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    "text_sha256"))


def distinct_documents(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The documents that stay (see :func:`copy_groups`), with all their columns.

    The other columns travel with the text, so no join back to the table is needed. A NULL text
    counts as empty and comes back as an empty text.
    """
    others = [c for c in documents.columns if c != "text"]
    carried = documents.select("doc_id", "text", F.struct(*others).alias("rest"))
    rest = carried.schema["rest"].dataType
    schema = T.StructType.fromDDL(_ENTRY).add("rest", rest)
    kept = T.StructType([T.StructField("text", T.StringType()), T.StructField("rest", rest)])
    arrow = to_arrow_schema(kept)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for _, content, _, _, _, rest in resolve_bucket(_records(batches), table_bytes):
            rows.append({"text": content.decode(), "rest": rest})
            if len(rows) >= 1024:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, arrow)

    return (carried.mapInArrow(_fold(to_arrow_schema(schema), True, table_bytes), schema)
            .repartition("hash").mapInArrow(keep, kept)
            .select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c)
                      for c in documents.columns]))
