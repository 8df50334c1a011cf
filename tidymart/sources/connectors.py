"""The six raw sources read from where they live: a database, documents, a REST API,
a CSV file and a JSON document.

``ConnectorSources(spark, spec).raw`` is a drop-in ``read_raw`` for the load
(:func:`tidymart.plans.load.load_tables`): each source comes back with its declared
raw schema, whatever the connector, so cleaning does not care where rows came from. It is
fetched once, into the shared checkpoint folder: counting and cleaning see the same rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidymart.schemas import RAW_SCHEMAS
from tidymart.sources.documents import delimited_text_pages, extract_document_tables
from tidymart.sources.files import read_csv, read_json_columns
from tidymart.sources.jdbc import read_table
from tidymart.sources.rest import read_rest_by_id
from tidymart.staging import stored

# Integer row ids the database tables are read in parallel ranges of.
DATABASE_RANGE_COLUMNS = {"orders_table": "level_0", "legacy_users": "index"}


@dataclass
class SourceSpec:
    """Where each source lives."""

    database_url: str
    products_csv: str
    times_json: str
    cards_documents: str
    stores_url_template: str
    stores_count_url: str
    database_properties: dict[str, str] = field(default_factory=dict)
    database_partitions: int = 8
    stores_headers: dict[str, str] = field(default_factory=dict)
    stores_count_field: str | None = "number_stores"
    stores_per_task: int = 16
    cards_extractor: Callable[[bytes], list[list[dict]]] = delimited_text_pages
    cards_glob: str | None = None


def _typed(df: DataFrame, source: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in RAW_SCHEMAS[source].fields])


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


class ConnectorSources:
    def __init__(self, spark: SparkSession, spec: SourceSpec):
        self.spark = spark
        self.spec = spec

    def raw(self, source: str) -> DataFrame:
        spark, spec = self.spark, self.spec
        if source in DATABASE_RANGE_COLUMNS:
            df = read_table(spark, spec.database_url, source,
                            partition_column=DATABASE_RANGE_COLUMNS[source],
                            num_partitions=spec.database_partitions,
                            properties=spec.database_properties)
        elif source == "card_details":
            df = extract_document_tables(spark, spec.cards_documents, RAW_SCHEMAS[source],
                                         spec.cards_extractor, glob=spec.cards_glob)
        elif source == "store_details":
            df = read_rest_by_id(spark, spec.stores_url_template, _as_text(RAW_SCHEMAS[source]),
                                 count_url=spec.stores_count_url, headers=spec.stores_headers,
                                 ids_per_partition=spec.stores_per_task,
                                 count_field=spec.stores_count_field)
        elif source == "product_catalog":
            df = read_csv(spark, spec.products_csv, RAW_SCHEMAS[source])
        elif source == "date_times":
            df = read_json_columns(spark, spec.times_json, RAW_SCHEMAS[source].fieldNames())
        else:
            raise KeyError(source)
        return stored(_typed(df, source), f"fetched-{source}")


def describe(spec: SourceSpec) -> str:
    """The spec as JSON, without credentials (for logs)."""
    shown = {k: v for k, v in spec.__dict__.items()
             if k not in ("database_properties", "stores_headers", "cards_extractor")}
    return json.dumps(shown, sort_keys=True)
