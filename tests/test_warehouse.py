"""Warehouse load invariants on the smallest tables."""

import datetime as dt

import pytest

from cadenza.plans import warehouse as whl
from cadenza.sources.tables import SourceTables

AS_OF = dt.date(2025, 1, 1)


def audit(result):
    return dict(result.audit)


def test_accepted_plus_rejected_and_rerun(spark, small_dir, scratch):
    src = SourceTables(spark, small_dir)
    first = whl.load(spark, src, scratch, AS_OF)
    counts = audit(first)
    assert counts["leidos"] == src.interacciones.count()
    assert counts["aceptados"] + counts["rechazados"] == counts["leidos"]
    assert sum(v for k, v in counts.items() if k.startswith("rechazo:")) == counts["rechazados"]
    wh = whl.Warehouse(spark, scratch)
    sizes = {t: wh.read(t).count() for t in whl.APPEND_TABLES}
    second = whl.load(spark, src, scratch, AS_OF)
    assert audit(second)["leidos"] == 0
    wh = whl.Warehouse(spark, scratch)
    assert {t: wh.read(t).count() for t in whl.APPEND_TABLES} == sizes


def test_stopped_load_restarts_cleanly(spark, small_dir, scratch):
    src = SourceTables(spark, small_dir)
    with pytest.raises(InterruptedError):
        whl.load(spark, src, scratch, AS_OF, stop_after="facts")
    restarted = whl.load(spark, src, scratch, AS_OF)
    facts = whl.facts_view(whl.Warehouse(spark, scratch)).collect()
    assert len(facts) == audit(restarted)["aceptados"]
    assert len({r["id_interaccion"] for r in facts}) == len(facts)
