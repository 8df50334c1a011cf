"""The whole load from the six kinds of source, against the load from Parquet files."""

from __future__ import annotations

import json
import os
import tempfile

from tidymart.plans import load
from tidymart.schemas import RAW_SCHEMAS, TARGET_NAMES
from tidymart.sources.connectors import ConnectorSources, SourceSpec
from tidymart.sources.documents import CELL_SEPARATOR, PAGE_BREAK
from tidymart.sources.tables import Sources
from tidymart.sources.warehouse import Warehouse


def _write_sources(spark, source_dir: str, folder: str) -> SourceSpec:
    """Put each test table where its connector expects it (no server is started)."""
    raw = Sources(spark, source_dir).raw
    db = os.path.join(folder, "db")
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for name in ("orders_table", "legacy_users"):
        (raw(name).write.format("jdbc").option("url", f"jdbc:derby:{db};create=true")
         .option("dbtable", name).options(**props).mode("overwrite").save())
    csv = os.path.join(folder, "products")
    raw("product_catalog").write.option("header", True).option("quoteAll", True).csv(csv)
    times_dir = os.path.join(folder, "times")
    os.makedirs(times_dir)
    names = RAW_SCHEMAS["date_times"].fieldNames()
    rows = raw("date_times").collect()
    with open(os.path.join(times_dir, "date_details.json"), "w") as fh:
        json.dump({n: {str(i): r[n] for i, r in enumerate(rows)} for n in names}, fh)
    cards_dir = os.path.join(folder, "cards")
    os.makedirs(cards_dir)
    card_names = RAW_SCHEMAS["card_details"].fieldNames()
    cards = raw("card_details").collect()
    pages = []
    for p in range(0, len(cards), 25):
        lines = [CELL_SEPARATOR.join(card_names)] + [
            CELL_SEPARATOR.join("" if r[n] is None else r[n] for n in card_names)
            for r in cards[p:p + 25]]
        pages.append("\n".join(lines))
    with open(os.path.join(cards_dir, "card_details.txt"), "w") as fh:
        fh.write(PAGE_BREAK.join(pages))
    api = os.path.join(folder, "api")
    os.makedirs(api)
    stores = raw("store_details").collect()
    for i, r in enumerate(stores):
        with open(os.path.join(api, f"store_{i}.json"), "w") as fh:
            json.dump({n: r[n] for n in RAW_SCHEMAS["store_details"].fieldNames()}, fh)
    with open(os.path.join(api, "count.json"), "w") as fh:
        json.dump({"statusCode": 200, "number_stores": len(stores)}, fh)
    return SourceSpec(database_url=f"jdbc:derby:{db}", database_properties=props,
                      products_csv=csv, times_json=times_dir, cards_documents=cards_dir,
                      stores_url_template=f"file://{api}/store_{{id}}.json",
                      stores_count_url=f"file://{api}/count.json", stores_per_task=4)


def test_load_from_connectors_equals_load_from_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tidymart-sources-")
    spec = _write_sources(spark, sf0001, folder)
    connectors = ConnectorSources(spark, spec)
    for name in RAW_SCHEMAS:
        a, b = connectors.raw(name), Sources(spark, sf0001).raw(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    wh_a = Warehouse(spark, os.path.join(folder, "wh_a"))
    wh_b = Warehouse(spark, os.path.join(folder, "wh_b"))
    audit_a = load.load_tables(spark, connectors.raw, wh_a)
    audit_b = load.load_tables(spark, Sources(spark, sf0001).raw, wh_b)
    assert sorted(audit_a.collect()) == sorted(audit_b.collect())
    for t in TARGET_NAMES:
        a, b = wh_a.read(t), wh_b.read(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
