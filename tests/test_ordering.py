"""The distributed next-row operator against a plain single-partition lead."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidymart.operators.ordering import with_next_row


def _times(spark):
    base = dt.datetime(2020, 1, 1)
    hot = base + dt.timedelta(days=10)
    rows = [(f"u{i:05d}", base + dt.timedelta(minutes=7 * i)) for i in range(2000)]
    rows += [("hot", hot)] * 1000  # a third of all rows are one repeated sale time
    rows += [(f"v{i:05d}", None) for i in range(3)]
    return spark.createDataFrame(rows, "date_uuid string, date_timestamp timestamp_ntz")


def test_matches_plain_lead_with_a_hot_key(spark):
    times = _times(spark)
    got = with_next_row(times, ["date_timestamp", "date_uuid"], ["date_timestamp"], 8)
    want = times.select("date_uuid", "date_timestamp", F.lead("date_timestamp").over(
        Window.orderBy("date_timestamp", "date_uuid")).alias("next_date_timestamp"))
    got = got.select("date_uuid", "date_timestamp", "next_date_timestamp")
    assert got.count() == want.count() == 3003
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_key_is_spread_over_partitions(spark):
    times = _times(spark)
    ranged = (times.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(8, "date_timestamp", "date_uuid", "_tie"))
    sizes = [r[1] for r in ranged.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 0.5 * 3003


def test_empty_and_single_row(spark):
    one = spark.createDataFrame([("a", dt.datetime(2020, 1, 1))],
                                "date_uuid string, date_timestamp timestamp_ntz")
    r = with_next_row(one, ["date_timestamp"], ["date_timestamp"], 4).collect()
    assert len(r) == 1 and r[0].next_date_timestamp is None
    empty = one.filter(F.lit(False))
    assert with_next_row(empty, ["date_timestamp"], ["date_timestamp"], 4).count() == 0


def test_far_years_and_large_numbers_keep_their_value(spark):
    large = 2**53 + 1
    rows = [(dt.datetime(9999, 12, 31), large + 2), (dt.datetime(1, 1, 1), large), (dt.datetime(1500, 6, 1), None)]
    df = spark.createDataFrame(rows, "at timestamp_ntz, n long")
    got = with_next_row(df, ["at"], ["at", "n"], 2).orderBy("at").collect()
    assert [(r.n, r.next_n) for r in got] == [(large, None), (None, large + 2), (large + 2, None)]
    assert [r.next_at for r in got] == [dt.datetime(1500, 6, 1), dt.datetime(9999, 12, 31), None]


def _python_next(rows):
    """Brute force: sort (NULLs first, as Spark does) and pair each row with the next."""
    key = [(ts is not None, ts or dt.datetime.min, u) for u, ts in rows]
    order = sorted(range(len(rows)), key=lambda i: key[i])
    out = []
    for pos, i in enumerate(order):
        nxt = rows[order[pos + 1]][1] if pos + 1 < len(order) else None
        out.append((rows[i][0], rows[i][1], nxt))
    return sorted(out, key=str)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]),
                          st.one_of(st.none(), st.integers(0, 20).map(
                              lambda m: dt.datetime(2020, 1, 1) + dt.timedelta(minutes=m)))),
                min_size=1, max_size=60))
def test_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "date_uuid string, date_timestamp timestamp_ntz")
    got = with_next_row(df, ["date_timestamp", "date_uuid"], ["date_timestamp"], 4)
    got = sorted(((r.date_uuid, r.date_timestamp, r.next_date_timestamp)
                  for r in got.collect()), key=str)
    assert got == _python_next(rows)
