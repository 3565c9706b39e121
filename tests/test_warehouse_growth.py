"""Typed tables, resets, and loads and replays after the sources have grown."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from cadenza.operators import star
from cadenza.plans import star_queries, warehouse_queries
from cadenza.plans import warehouse as whl
from cadenza.sources.tables import GrownSources, SourceTables


def by_id(df):
    return {r["id_interaccion"]: r for r in df.collect()}


def test_tables_are_created_with_their_types_only_if_absent(spark, small_dir, scratch):
    root = os.path.join(scratch, "warehouse")
    wh = whl.Warehouse(spark, root)
    assert len(wh.create_tables()) == 10
    assert wh.create_tables() == []
    assert wh.read("hechos_simulaciones").schema["kpi_proyectado_valor"].dataType.simpleString() \
        == "decimal(15,2)"
    report = warehouse_queries.warehouse_tables(spark, small_dir, root=root).collect()
    found = {(r["tabla"], r["columna"]): (r["posicion"], r["tipo"], r["nulos"]) for r in report}
    assert len(found) == len(report) == 60
    assert found["dim_escenario", "fecha_creacion"] == (4, "timestamp_ntz", 0)
    assert found["hechos_interacciones", "id_ubicacion"] == (5, "bigint", 0)
    assert ("hechos_interacciones", "mes_particion") not in found
    missing = {(r["tipo_dispositivo"], r["sistema_operativo"], r["idioma_dispositivo"])
               for r in SourceTables(spark, small_dir).dispositivo.collect()}
    assert found["dim_dispositivo", "idioma_dispositivo"][2] == sum(d[2] is None for d in missing)
    with pytest.raises(AnalysisException, match="edad"):
        wh.write(spark.createDataFrame([("many",)], "edad string"), "dim_usuario", "made-up")
    assert len(whl.Warehouse(spark, root).create_tables(recreate=True)) == 10
    assert set(whl.Warehouse(spark, root).row_counts().values()) == {0}


def test_reset_keeps_scenarios_and_reloads_everything(spark, small_dir, scratch):
    root = os.path.join(scratch, "warehouse")
    counts = {r["tabla"]: r for r in warehouse_queries.warehouse_reset(spark, small_dir, root=root).collect()}
    assert len(counts) == 10
    for table, row in counts.items():
        assert row["filas_reinicio"] == (3 if table == "dim_escenario" else 0)
        assert row["filas_antes"] == row["filas_despues"] > 0
    assert counts["hechos_interacciones"]["filas_antes"] == star_queries.interaction_facts(
        spark, small_dir).count()
    assert counts["hechos_data_quality"]["filas_antes"] == star_queries.reject_log(
        spark, small_dir).count()
    scenarios = whl.Warehouse(spark, root).read("dim_escenario").collect()
    assert len({r["id_escenario"] for r in scenarios}) == 3


def test_second_load_keeps_keys_and_first_versions(spark, small_dir, scratch):
    root = os.path.join(scratch, "warehouse")
    old, grown = SourceTables(spark, small_dir), GrownSources(spark, small_dir)
    found = by_id(warehouse_queries.incremental_warehouse_load(spark, small_dir, root=root))
    mark = max(r["id_interaccion"] for r in old.interacciones.select("id_interaccion").collect())
    first = by_id(star.interaction_facts(old))
    second = {i: r for i, r in by_id(star.interaction_facts(grown)).items() if i > mark}
    assert second and set(found) == set(first) | set(second)
    keys = {"id_fecha_hora": ["fecha"], "id_ubicacion": star.LOCATION_KEY,
            "id_dispositivo": star.DEVICE_KEY}
    members = {name: defaultdict(set) for name in keys}
    versions = {r["id_usuario"]: r for r in grown.usuario.collect()}
    versions |= {r["id_usuario"]: r for r in old.usuario.collect()}
    for i, row in found.items():
        assert row["carga"] == (1 if i in first else 2)
        expected = first.get(i) or second[i]
        assert all(row[c] == expected[c] for c in star.FACT_COLUMNS)
        assert row["nombre"] == versions[row["id_usuario"]]["nombre"]
        for name, columns in keys.items():
            members[name][row[name]].add(tuple(row[c] for c in columns))
    for pairs in members.values():
        values = [value for group in pairs.values() for value in group]
        assert len(values) == len(pairs) == len(set(values))
    again = whl.load(spark, grown, root, dt.date(2025, 2, 1))
    assert dict(again.audit)["leidos"] == 0
    assert by_id(whl.keyed_facts(again.warehouse)).keys() == found.keys()


def test_recovered_events_are_appended_once(spark, small_dir, scratch):
    root = os.path.join(scratch, "warehouse")
    found = by_id(warehouse_queries.reject_replay(spark, small_dir, root=root))
    logged = by_id(star_queries.reject_log(spark, small_dir))
    now = by_id(star.interaction_facts(GrownSources(spark, small_dir)))
    assert found.keys() == logged.keys()
    recovered = {i for i, r in found.items() if r["recuperado"]}
    assert recovered == logged.keys() & now.keys() and recovered
    for i, row in found.items():
        assert row["tipo_error"] == logged[i]["tipo_error"]
        assert (row["tipo_error_actual"] is None) == row["recuperado"]
    accepted = by_id(star_queries.interaction_facts(spark, small_dir)).keys()
    for _ in range(2):
        facts = [r["id_interaccion"] for r in whl.Warehouse(spark, root).read("hechos_interacciones").collect()]
        assert sorted(facts) == sorted(accepted | recovered)
        again = whl.replay_rejects(spark, GrownSources(spark, small_dir), root, dt.date(2025, 2, 1))
        assert by_id(again) == found
