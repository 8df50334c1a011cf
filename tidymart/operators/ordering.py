"""Global order without a single partition: the next row of every row, distributed.

``lead(x) OVER (ORDER BY k)`` with no ``PARTITION BY`` makes Spark move the whole
table into one task. :func:`with_next_row` gives the same answer at any size:

1. add a row id as a final tie-break, so even a value repeated across a third of the
   table spreads over many range partitions;
2. range-partition on the order keys and sort within each partition (Spark samples
   the keys to balance the ranges);
3. shift within each sorted partition over Arrow batches, so every value keeps its type;
   the last row of a batch takes the first one of the next;
4. patch each partition's last row with the first row of the next non-empty
   partition, read from a table of one row per partition.

Spark seeds the sample behind a range partitioning with the id of the RDD, so two
separately planned copies of step 2 may cut the ranges differently. The shifted rows
are therefore written once, as a Parquet table in the shared ``spark.checkpoint.dir``,
and both the rows and the per-partition first rows are read from that one copy (which
also cuts the lineage, so a lost executor never re-runs the range shuffle). This makes
the operator eager: calling it runs one job.
"""

from __future__ import annotations

import sys
import uuid

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart.session import ensure_checkpoint_dir

_TIE = "_tie"
_PART = "_part"
_LAST = "_last"


def _shifted(batch: pa.RecordBatch, columns: Sequence[str],
             following: pa.RecordBatch | None) -> pa.RecordBatch:
    """``batch`` with the next row's values; without ``following`` its last row is marked."""
    arrays = list(batch.columns)
    for c in columns:
        values = batch.column(c)
        after = following.column(c).slice(0, 1) if following is not None else pa.nulls(1, values.type)
        arrays.append(pa.concat_arrays([values.slice(1), after]))
    arrays.append(pa.array([False] * (batch.num_rows - 1) + [following is None]))
    return pa.RecordBatch.from_arrays(
        arrays, [*batch.schema.names, *(f"next_{c}" for c in columns), _LAST])


def _shift_partitions(columns: Sequence[str]):
    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if pending is not None:
                yield _shifted(pending, columns, batch)
            pending = batch
        if pending is not None:
            yield _shifted(pending, columns, None)

    return shift


def with_next_row(df: DataFrame, order_by: Sequence[str], carry: Sequence[str],
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each ``carry`` column: its value on the following row when all
    rows are ordered by ``order_by`` (ties beyond the keys broken arbitrarily but
    consistently). The last row gets NULLs.
    """
    spark = df.sparkSession
    # One range per core and one per input split at least, so ranges keep their size as the
    # input grows.
    n = num_partitions or max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    carry = list(carry)
    ranged = (df.withColumn(_TIE, F.monotonically_increasing_id())
                .repartitionByRange(n, *order_by, _TIE)
                .sortWithinPartitions(*order_by, _TIE)
                .withColumn(_PART, F.spark_partition_id()))
    fields = {f.name: f.dataType for f in ranged.schema.fields}
    out_schema = T.StructType(
        list(ranged.schema.fields)
        + [T.StructField(f"next_{c}", fields[c], True) for c in carry]
        + [T.StructField(_LAST, T.BooleanType(), False)])
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/next-row-{uuid.uuid4().hex}"
    ranged.mapInArrow(_shift_partitions(carry), out_schema).write.parquet(folder)
    shifted = spark.read.schema(out_schema).parquet(folder)

    # First row of every non-empty partition, then the first row of the *next* one.
    key = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    values = [F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)]
    first = (shifted.groupBy(_PART)
             .agg(F.min(F.struct(*key, F.col(_TIE), *values)).alias("_first")))
    following = first.select(
        _PART, F.lead("_first").over(Window.orderBy(_PART)).alias("_following"))
    # One row per partition: a bounded, broadcastable table.
    patched = (shifted.filter(F.col(_LAST))
               .join(F.broadcast(following), _PART, "left")
               .select(*[F.col(c) for c in ranged.columns],
                       *[F.col(f"_following._c{i}").alias(f"next_{c}")
                         for i, c in enumerate(carry)]))
    inner = shifted.filter(~F.col(_LAST)).select(*ranged.columns,
                                                 *[f"next_{c}" for c in carry])
    return inner.unionByName(patched).drop(_TIE, _PART)


# Code here runs inside Python workers; ship it with the job so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
