"""CSV files read in many blocks: every value comes back, wherever the file is divided."""

from __future__ import annotations

import random

import pytest

from tidymart.sources.split_csv import read_split_csv

SCHEMA = "id long, note string, other string"


def written(value) -> str:
    return "" if value is None else str(value) if isinstance(value, int) else '"' + value.replace('"', '""') + '"'


@pytest.mark.parametrize("block", [64, 1000, 1 << 20])
def test_values_survive_any_division(spark, tmp_path, block):
    draw = random.Random(block)
    parts = ["\n", "\r\n", "\r", '"', '""', ",", " ", "\\", "é", "漢", "NULL", "a,b\n", 'x"\n"y']
    rows = [(i, *(draw.choice([None, "", "NULL", "".join(draw.choices(parts, k=draw.randrange(12)))]) for _ in range(2)))
            for i in range(400)]
    rows += [(400, "\n" * 500, 'in "quotes"\n' * 60), (401, None, None), (402, " ", "last")]
    for name, some in (("one", rows[:300]), ("two", rows[300:]), ("three", [])):
        lines = [",".join(map(written, r)) for r in some]
        (tmp_path / f"{name}.csv").write_bytes("".join(f"{line}\n" for line in ["id,note,other", *lines]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        schema = spark.createDataFrame([], SCHEMA).schema
        found = read_split_csv(spark, str(tmp_path), schema).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found), key=lambda r: r[0]) == rows
