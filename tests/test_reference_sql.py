"""Queries against their DuckDB reference SQL on the smallest tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from cadenza.plans import star_queries as sq
from cadenza.plans import warehouse_queries as wq

TABLES = ["usuario", "ubicacion", "cancion", "fecha", "dispositivo", "interacciones"]
CASES = {
    "friction_report": (sq.friction_report, sq.FRICTION_REPORT_SQL),
    "interaction_facts": (sq.interaction_facts, sq.INTERACTION_FACTS_SQL),
    "reject_log": (sq.reject_log, sq.REJECT_LOG_SQL),
    "event_flags": (sq.event_flags, sq.EVENT_FLAGS_SQL),
    "acquisition_facts": (sq.acquisition_facts, sq.ACQUISITION_FACTS_SQL),
    "scenario_projection": (sq.scenario_projection, sq.SCENARIO_PROJECTION_SQL),
    "content_mart": (wq.content_mart, wq.CONTENT_MART_SQL),
    "listening_cube": (wq.listening_cube, wq.LISTENING_CUBE_SQL),
    "acquisition_mart": (wq.acquisition_mart, wq.ACQUISITION_MART_SQL),
}


def norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(rs):
    return sorted((tuple(norm(x) for x in r) for r in rs), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    fn, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    assert rows(fn(spark, small_dir).collect()) == rows(con.execute(sql).fetchall())
