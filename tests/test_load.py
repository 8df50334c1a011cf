"""The load: audit against reference SQL, stop and resume, selective loads, snapshots."""

from __future__ import annotations

import tempfile

import pytest

from tests.oracle import assert_same
from tidymart.plans import load
from tidymart.plans.star import CleanStar
from tidymart.schemas import SOURCE_OF, TARGET_NAMES
from tidymart.sources.tables import Sources
from tidymart.sources.warehouse import Warehouse


def _wh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="tidymart-wh-"))


def _same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_full_load_audit_and_tables(spark, request, which):
    source_dir = request.getfixturevalue(which)
    wh = _wh(spark)
    audit = load.load_tables(spark, Sources(spark, source_dir).raw, wh)
    assert_same(audit, source_dir, load.LOAD_AUDIT_SQL, digits=6)
    star = CleanStar(Sources(spark, source_dir).raw)
    for t in TARGET_NAMES:
        _same_rows(wh.read(t), star.table(t))


def test_resume_after_stop_equals_uninterrupted_run(spark, sf0001):
    raw = Sources(spark, sf0001).raw
    wh = _wh(spark)
    # A run that stopped after staging two tables: nothing of it is visible yet.
    stopped = "20000101T000000000-stopped0"
    for t in ("dim_users", "orders_table"):
        load._stage_one(wh, stopped, t, raw(SOURCE_OF[t]))
    assert wh.current() == {}
    assert wh.unfinished_run() == stopped
    resumed = load.load_tables(spark, raw, wh, resume=True)
    straight = load.load_tables(spark, raw, _wh(spark))
    _same_rows(resumed, straight)
    assert wh.unfinished_run() is None
    assert set(wh.current()) >= set(TARGET_NAMES)
    assert f"run={stopped}/" in wh.current()["dim_users"]


def test_selected_tables_leave_others_untouched(spark, sf0001):
    raw = Sources(spark, sf0001).raw
    wh = _wh(spark)
    load.load_tables(spark, raw, wh)
    before = wh.current()
    audit = load.load_tables(spark, raw, wh, ["orders_table"])
    after = wh.current()
    assert [r.table_name for r in audit.collect()] == ["orders_table"]
    assert audit.first().orphan_rows is not None
    assert after.keys() == before.keys()
    assert {k for k in after if after[k] != before[k]} == {"orders_table", "orders_table_widths"}
    assert load.load_tables(spark, raw, wh, []).count() == 0


def test_snapshot_then_clean_from_snapshot(spark, sf0001):
    raw = Sources(spark, sf0001).raw
    wh = _wh(spark)
    counts = {r.table_name: r.raw_rows for r in load.snapshot_sources(spark, raw, wh).collect()}
    assert counts == {f"{t}_raw": raw(SOURCE_OF[t]).count() for t in TARGET_NAMES}
    from_snapshot = load.load_tables(spark, load.snapshot_reader(wh), wh)
    from_sources = load.load_tables(spark, raw, _wh(spark))
    _same_rows(from_snapshot, from_sources)


def test_loss_status_rules():
    assert load.loss_status(100, 100) == (0.0, "ok")
    assert load.loss_status(100, 90)[1] == "info"
    assert load.loss_status(100, 89)[1] == "warning"
    assert load.loss_status(0, 0) == (None, "empty")


def test_require_keys_stops_before_publishing(spark, sf001):
    wh = _wh(spark)
    with pytest.raises(ValueError):
        load.load_tables(spark, Sources(spark, sf001).raw, wh, ["dim_card_details"],
                         require_keys=True)
    assert wh.current() == {}
