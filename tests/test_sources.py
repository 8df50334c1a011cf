"""Connectors: REST by id over file:// URLs, document tables, JDBC on embedded Derby."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import types as T
from tidymart.sources.documents import extract_document_tables
from tidymart.sources.rest import read_rest_by_id

STORE_SCHEMA = T.StructType([T.StructField(n, T.StringType())
                             for n in ("store_code", "staff_numbers", "note")])


def test_rest_by_id_reads_every_id_once(spark):
    folder = tempfile.mkdtemp(prefix="tidymart-rest-")
    # Made-up store responses for the test, one of them with a missing field.
    for i in range(7):
        body = {"store_code": f"S-{i}", "staff_numbers": i * 3}
        if i != 4:
            body["note"] = None if i == 2 else f"n{i}"
        with open(os.path.join(folder, f"s{i}.json"), "w") as fh:
            json.dump(body, fh)
    with open(os.path.join(folder, "count.json"), "w") as fh:
        json.dump({"statusCode": 200, "number_stores": 7}, fh)
    df = read_rest_by_id(spark, f"file://{folder}/s{{id}}.json", STORE_SCHEMA,
                         count_url=f"file://{folder}/count.json", ids_per_partition=3)
    assert df.rdd.getNumPartitions() == 3
    rows = sorted(df.collect())
    assert [r.store_code for r in rows] == [f"S-{i}" for i in range(7)]
    assert rows[4].note is None and rows[2].note is None and rows[1].staff_numbers == "3"
    limited = read_rest_by_id(spark, f"file://{folder}/s{{id}}.json", STORE_SCHEMA,
                              min_id=2, max_id=5)
    assert sorted(r.store_code for r in limited.collect()) == ["S-2", "S-3", "S-4"]


def test_rest_missing_record_fails_the_job(spark):
    folder = tempfile.mkdtemp(prefix="tidymart-rest-")
    with pytest.raises(Exception):
        read_rest_by_id(spark, f"file://{folder}/none{{id}}.json", STORE_SCHEMA,
                        max_id=1).collect()


def test_documents_stack_tables_of_all_pages(spark):
    folder = tempfile.mkdtemp(prefix="tidymart-docs-")
    # Made-up card tables for the test: two documents, three pages, an empty cell.
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("card_number|expiry_date\n123|01/25\n??456|02/26\f"
                 "card_number|expiry_date\n789|\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("expiry_date|card_number\n03/27|999\n")
    schema = T.StructType([T.StructField("card_number", T.StringType()),
                           T.StructField("expiry_date", T.StringType())])
    rows = extract_document_tables(spark, folder, schema).collect()
    got = sorted((r.card_number, r.expiry_date, os.path.basename(r.source_path), r.page)
                 for r in rows)
    assert got == [("123", "01/25", "a.txt", 1), ("789", None, "a.txt", 2),
                   ("999", "03/27", "b.txt", 1), ("??456", "02/26", "a.txt", 1)]
    first_pages = extract_document_tables(spark, folder, schema, pages={2}).collect()
    assert [r.card_number for r in first_pages] == ["789"]
