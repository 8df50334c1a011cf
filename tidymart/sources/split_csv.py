"""Headed CSV files with line breaks inside quoted values, read by many tasks at once.

Spark hands out a file in blocks. Whether a line break ends a record depends on all quotes before
it, so a first pass counts the quotes of each block; running sums tell which blocks begin inside a
quoted value. Each task then finds the records of its block on its own, and the few records that
cross blocks are put together from their parts.

An empty value without quotes is NULL and ``""`` is an empty text. Everything else arrives as it is
in the file: any kind of line break, white space, backslashes and the text NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

HEAD, WHOLE, TAIL = range(3)  # the end of an earlier block's record, whole records, a record's beginning
PIECES = "file string, block long, place int, text string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"), "value"))


def _blocks_inside_quotes(lines: DataFrame) -> set[tuple[str, int]]:
    """The blocks that begin inside a quoted value: at most one entry for each block of the files."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counted = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("block")) - F.col("quotes")
    return {(r["file"], r["block"]) for r in counted.withColumn("before", before).filter("before % 2 = 1").collect()}


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """The lines of each batch, cut where another block begins."""
    for batch in batches:
        if not batch.num_rows:
            continue
        files = batch.column("file").dictionary_encode().indices.to_numpy()
        blocks = batch.column("block").to_numpy()
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield (batch.column("file")[int(start)].as_py(), int(blocks[start])), batch.column("value")[start:end]


def _cut(inside: set[tuple[str, int]], whole: bool):
    """Pieces of each block: its whole records, or else the parts of records that cross its ends."""
    def row(block: tuple[str, int], place: int, lines: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block[0]]), pa.array([block[1]]), pa.array([place], pa.int32()), pa.array(["\n".join(lines)])],
            ["file", "block", "place", "text"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, place, held = None, WHOLE, []  # held: lines of a record that has not ended yet
        for now, values in _runs(batches):
            lines = values.to_pylist()
            odd = pc.count_substring(values, '"').to_numpy(zero_copy_only=False).cumsum() % 2
            if now != block:
                if held and not whole:
                    yield row(block, HEAD if place == HEAD else TAIL, held)
                block, held, place = now, [], HEAD if now in inside else WHOLE
                if now[1] == 0:  # the header
                    lines, odd = lines[1:], odd[1:]
            ends = np.flatnonzero(odd == (1 if held or place == HEAD else 0))
            done = 0
            if place == HEAD and len(ends):
                done = int(ends[0]) + 1
                if not whole:
                    yield row(block, HEAD, held + lines[:done])
                held, place = [], WHOLE
            last = int(ends[-1]) + 1 if len(ends) else 0
            if last > done:
                if whole:
                    yield row(block, WHOLE, held + lines[done:last])
                held = []
            held += lines[max(done, last):]
        if held and not whole:
            yield row(block, HEAD if place == HEAD else TAIL, held)

    return cut


def _parse(schema: T.StructType):
    columns = to_arrow_schema(schema)

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                data = f"{text}\n".encode()  # without its line end, a last NULL would come back as an empty text
                yield from csv.read_csv(
                    pa.BufferReader(data),
                    read_options=csv.ReadOptions(column_names=columns.names, block_size=len(data) + 1, use_threads=False),
                    parse_options=csv.ParseOptions(newlines_in_values=True),
                    convert_options=csv.ConvertOptions(column_types=columns, null_values=[""], strings_can_be_null=True,
                                                       quoted_strings_can_be_null=False)).to_batches()

    return parse


def read_split_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All records of one or more CSV files, with the columns of ``schema`` in the files' order.

    Each file starts with a header of one line. Quotes inside a quoted value are doubled. Row order is open.
    """
    lines = _lines(spark, path)
    inside = _blocks_inside_quotes(lines)
    parts = lines.mapInArrow(_cut(inside, whole=False), PIECES)
    begun = F.last(F.when(F.col("place") == TAIL, F.col("block")), ignorenulls=True).over(
        Window.partitionBy("file").orderBy("block", "place"))
    in_order = F.array_sort(F.collect_list(F.struct("block", "place", "text")))
    crossing = (parts.withColumn("begun", begun).groupBy("file", "begun")
                .agg(F.array_join(F.transform(in_order, lambda part: part["text"]), "\n").alias("text")))
    whole = lines.mapInArrow(_cut(inside, whole=True), PIECES)
    return whole.select("text").unionByName(crossing.select("text")).mapInArrow(_parse(schema), schema)
