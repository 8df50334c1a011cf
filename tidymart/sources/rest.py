"""Records fetched by id from a REST endpoint, in parallel on the executors.

Register once with ``spark.dataSource.register(RestByIdDataSource)``, then::

    spark.read.format("rest_by_id")
         .option("url_template", "https://host/store_details/{id}")
         .option("count_url", "https://host/number_stores")   # or .option("max_id", n)
         .option("headers", '{"x-api-key": "..."}')
         .schema("store_code string, ...").load()

Ids run over the half-open range [min_id, max_id); with no ``max_id`` the count is
read from ``count_url`` (field ``count_field`` of its JSON object, else its first
non-status value). The range is
cut into slices of ``ids_per_partition`` ids, one task each, so the fetches run side
by side across executors. Every request has a timeout, failed requests are retried a
bounded number of times, and a bad HTTP status fails the task (and so the job).
Each JSON object becomes one row; values are kept as text.
"""

from __future__ import annotations

import sys

import json
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType


def fetch_json(url: str, headers: dict[str, str], timeout: float, retries: int):
    """GET and decode one JSON document, with a timeout and bounded retries."""
    last = None
    for attempt in range(retries + 1):
        try:
            request = urllib.request.Request(url, headers=headers)
            with urllib.request.urlopen(request, timeout=timeout) as response:
                status = getattr(response, "status", 200)
                if status is not None and status >= 400:
                    raise urllib.error.HTTPError(url, status, "bad status", None, None)
                return json.loads(response.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            if 400 <= err.code < 500 and err.code != 429:
                raise
            last = err
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            last = err
        time.sleep(min(2 ** attempt * 0.1, 5.0))
    raise RuntimeError(f"giving up on {url} after {retries + 1} attempts") from last


class IdSlice(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class RestByIdReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.schema = schema
        self.template = options["url_template"]
        self.count_url = options.get("count_url")
        self.count_field = options.get("count_field")
        self.headers = json.loads(options.get("headers", "{}"))
        self.min_id = int(options.get("min_id", 0))
        self.max_id = int(options["max_id"]) if "max_id" in options else None
        self.per_partition = int(options.get("ids_per_partition", 16))
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 3))

    def _count(self) -> int:
        body = fetch_json(self.count_url, self.headers, self.timeout, self.retries)
        if isinstance(body, dict):
            if self.count_field:
                body = body[self.count_field]
            else:
                body = next(v for k, v in body.items()
                            if "status" not in k.lower() and isinstance(v, (int, float, str)))
        return int(body)

    def partitions(self):
        end = self.max_id if self.max_id is not None else self._count()
        return [IdSlice(s, min(s + self.per_partition, end))
                for s in range(self.min_id, end, self.per_partition)] or [IdSlice(0, 0)]

    def read(self, partition: IdSlice):
        names = self.schema.fieldNames()
        for i in range(partition.start, partition.end):
            record = fetch_json(self.template.format(id=i), self.headers, self.timeout,
                                self.retries)
            records = record if isinstance(record, list) else [record]
            for r in records:
                yield tuple(None if r.get(n) is None else
                            (r.get(n) if isinstance(r.get(n), str) else json.dumps(r.get(n)))
                            for n in names)


class RestByIdDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "rest_by_id"

    def schema(self) -> str:
        return self.options.get("schema", "value string")

    def reader(self, schema: StructType) -> DataSourceReader:
        return RestByIdReader(schema, self.options)


def read_rest_by_id(spark, url_template: str, schema: StructType, count_url: str | None = None,
                    max_id: int | None = None, headers: dict[str, str] | None = None,
                    ids_per_partition: int = 16, min_id: int = 0,
                    count_field: str | None = None):
    """Fetch every record in [min_id, max_id) (or up to the count) into one DataFrame."""
    spark.dataSource.register(RestByIdDataSource)
    reader = (spark.read.format("rest_by_id").schema(schema)
              .option("url_template", url_template).option("min_id", str(min_id))
              .option("headers", json.dumps(headers or {}))
              .option("ids_per_partition", str(ids_per_partition)))
    if max_id is not None:
        reader = reader.option("max_id", str(max_id))
    if count_url is not None:
        reader = reader.option("count_url", count_url)
    if count_field is not None:
        reader = reader.option("count_field", count_field)
    return reader.load()


# Code here runs inside Python workers; ship it with the job so workers need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
