"""Tables extracted from the pages of many documents, stacked into one raw table.

Spark lists and reads the documents (``binaryFile``), and ``mapInPandas`` runs a page
extractor on each document inside the executors, so the work spreads by document.
The extractor is a plain function ``extract(content: bytes) -> list[list[dict]]``
(pages, each a list of row dicts); PDF layout parsing needs a library chosen by the
caller and is passed in the same way. The built-in extractor reads text documents
whose pages are separated by form feeds and hold ``|``-delimited tables with a
header line.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_BREAK = "\f"
CELL_SEPARATOR = "|"


def delimited_text_pages(content: bytes) -> list[list[dict]]:
    """Pages of ``|``-delimited tables, each page starting with its header line."""
    pages = []
    for page in content.decode("utf-8").split(PAGE_BREAK):
        lines = [ln for ln in page.splitlines() if ln.strip()]
        if not lines:
            continue
        header = [h.strip() for h in lines[0].split(CELL_SEPARATOR)]
        rows = []
        for line in lines[1:]:
            cells = line.split(CELL_SEPARATOR)
            rows.append({h: (c if c != "" else None) for h, c in zip(header, cells)})
        pages.append(rows)
    return pages


def json_row_pages(content: bytes) -> list[list[dict]]:
    """Pages whose lines are JSON arrays, the header first; NULL, empty and multi-line cells stay apart."""
    pages = []
    for page in content.decode("utf-8").split(PAGE_BREAK):
        lines = [json.loads(line) for line in page.split("\n") if line]
        pages.append([dict(zip(lines[0], cells)) for cells in lines[1:]])
    return pages


def extract_document_tables(spark: SparkSession, path: str, schema: T.StructType,
                            extract: Callable[[bytes], list[list[dict]]] = delimited_text_pages,
                            pages: set[int] | None = None,
                            glob: str | None = None) -> DataFrame:
    """One row per table row found on the chosen pages (1-based; all by default) of every
    document under ``path``, with ``source_path`` and ``page`` columns added."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "content")
    names = schema.fieldNames()
    out_schema = T.StructType(list(schema.fields) + [
        T.StructField("source_path", T.StringType()), T.StructField("page", T.IntegerType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_path, content in zip(batch["path"], batch["content"]):
                for number, table in enumerate(extract(bytes(content)), start=1):
                    if pages is not None and number not in pages:
                        continue
                    for r in table:
                        rows.append([r.get(n) for n in names] + [doc_path, number])
            yield pd.DataFrame(rows, columns=names + ["source_path", "page"])

    return files.mapInPandas(run, out_schema)


# Code here runs inside Python workers; ship it with the job so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
