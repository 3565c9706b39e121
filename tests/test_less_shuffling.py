"""Large jobs send few and narrow rows between tasks."""

import re

from pyspark.sql import functions as F

from cadenza.operators import cube, joins, lyrics, marts, star
from cadenza.plans import graph_queries, warehouse_queries
from cadenza.plans import warehouse as whl
from cadenza.sources.tables import SourceTables


def exchanges(df):
    return re.findall(r"Exchange hashpartitioning\((.*)", df._jdf.queryExecution().executedPlan().toString())


def test_cube_makes_the_rows_of_a_member_where_the_member_is(spark):
    rows = spark.createDataFrame([(2024, 1, "pop", "a", 5), (2024, 2, "pop", "a", 7), (2024, 1, "folk", "b", 1)],
                                 "year int, month int, genre string, member string, seconds int")
    found = cube.cube(rows, [["year", "month"], ["genre"]], "member", ["seconds"], "plays", "members", 4)
    assert not [e for e in exchanges(found) if "level" in e and "member" in e]
    cells = {tuple(r) for r in found.collect()}
    assert len(cells) == found.count() == 11
    assert {(None, None, None, 3, 2, 13), (2024, None, "pop", 2, 1, 12), (2024, 1, None, 2, 2, 6)} <= cells


def test_events_of_a_load_carry_keys_instead_of_attributes(spark, small_dir, scratch):
    src = SourceTables(spark, small_dir)
    dims = whl.add_members(whl.Warehouse(spark, scratch), src, warehouse_queries.DEFAULT_AS_OF, "first")
    found = whl.resolve(src.interacciones, src, dims)
    assert not {*star.LOCATION_KEY, *star.SONG_KEY, *star.DEVICE_KEY} & set(found.columns)
    whole = star.resolve_with_maps(src.interacciones, whl.key_maps(src, dims))
    kept = ["id_interaccion", "tipo_error", "id_ubicacion_dim", "id_cancion_dim"]
    assert sorted(map(str, found.select(kept).collect())) == sorted(map(str, whole.select(kept).collect()))


def event_moves(spark, resolve):
    """How often the events of ``resolve()`` move between tasks when no map is small."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        node, moves = resolve()._jdf.queryExecution().executedPlan().inputPlan(), 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Events are on the left of every join.
    while node.children().nonEmpty():
        moves += node.nodeName() == "Exchange"
        node = node.children().head()
    assert "id_interaccion" in node.toString()
    return moves


def test_events_move_twice_to_find_all_references(spark, small_dir):
    assert event_moves(spark, lambda: star.interaction_facts(SourceTables(spark, small_dir))) == 2


def test_events_of_a_load_move_twice_to_find_their_keys(spark, small_dir, scratch):
    src = SourceTables(spark, small_dir)
    dims = whl.add_members(whl.Warehouse(spark, scratch), src, warehouse_queries.DEFAULT_AS_OF, "first")
    assert event_moves(spark, lambda: whl.resolve(src.interacciones, src, dims)) == 2


def test_paired_lookup_joins_hot_missing_and_repeated_keys(spark):
    rows = spark.range(600).select(
        "id", F.when(F.col("id") % 5 > 0, F.lit(7)).when(F.col("id") % 3 > 0, F.col("id") % 40).alias("a"),
        F.when(F.col("id") % 7 > 0, (F.col("id") % 30).cast("string")).alias("b"))
    first = spark.range(30).select(F.col("id").cast("int").alias("k"), F.lit("x").alias("v"))
    first = first.unionByName(spark.sql("select 7 k, 'y' v union all select null, 'z'"))
    second = spark.range(20).select(F.col("id").alias("k2"), (F.col("id") * 2).alias("w"))
    expected = rows.join(first, rows.a == first.k, "left").join(
        second, rows.b == second.k2, "left").select("id", "a", "b", "v", "w")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    for tasks in (1, 2, 7, 24):
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        try:
            found = joins.paired_lookup(rows, (first, "k", "a", [F.lit(7)]), (second, "k2", "b", []), "id")
            assert found.columns == expected.columns
            assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_facts_are_written_where_they_are(spark, small_dir, scratch, monkeypatch):
    src, wh, plans = SourceTables(spark, small_dir), whl.Warehouse(spark, scratch), []
    dims = whl.add_members(wh, src, warehouse_queries.DEFAULT_AS_OF, "first")
    resolved = whl.resolve(src.interacciones, src, dims).localCheckpoint()
    monkeypatch.setattr(wh, "write", lambda df, *a: plans.append(
        df._jdf.queryExecution().executedPlan().toString()))
    whl.write_facts(wh, resolved, "first", resolved.count())
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_user_ids_travel_as_bytes_and_come_back_as_they_were(spark):
    # Ids made up for the test.
    ids = ["050e8238-0f7f-4651-a64d-0e2dd6a4b515", "050E8238-0F7F-4651-A64D-0E2DD6A4B515",
           "050e8238-0f7f-4651-a64d-0e2dd6a4b515\n", "SYSTEM_DSS", "", None]
    events = spark.createDataFrame(
        [(n, 1, 1, user, "1", 5, True, False, None) for n, user in enumerate(ids)],
        "id_interaccion long, id_fecha long, id_dispositivo long, id_usuario string, id_cancion string, "
        "tiempo_reproduccion int, dio_like boolean, dio_dislike boolean, descargada boolean")
    maps = {
        "fecha": spark.sql("select 1L id_fecha, date'2024-01-01' fecha"),
        "usuario": spark.createDataFrame([(ids[0], "Europa"), (ids[3], None)], "id_usuario string, continente string"),
        "cancion": spark.sql("select '1' id_cancion_origen, 'pop' genero"),
        "dispositivo": spark.sql("select 2L id_dispositivo_origen, 'Phone' tipo_dispositivo")}
    resolved = star.resolve_with_maps(events, maps)
    assert "unhex" in resolved._jdf.queryExecution().optimizedPlan().toString()
    found = {r["id_interaccion"]: r for r in resolved.collect()}
    assert [found[n]["id_usuario"] for n in range(len(ids))] == ids
    assert [found[n]["tipo_error"] for n in (0, 1, 3, 5)] == [
        "dispositivo_no_encontrado", "usuario_no_encontrado", "ubicacion_no_encontrada", "usuario_no_encontrado"]


def test_loaded_facts_meet_the_users_while_they_are_narrow(spark, small_dir, scratch):
    warehouse_queries.warehouse_load(spark, small_dir, root=scratch)
    columns = whl.keyed_facts(whl.Warehouse(spark, scratch)).columns
    assert columns.index("nombre") < columns.index("pais") < columns.index("tipo_dispositivo")


def test_rejected_events_are_stored_before_they_are_read_twice(spark, small_dir, scratch, monkeypatch):
    warehouse_queries.warehouse_load(spark, small_dir, root=scratch)
    events, original = [], whl.resolve
    monkeypatch.setattr(whl, "resolve", lambda e, *a: events.append(e) or original(e, *a))
    whl.replay_rejects(spark, SourceTables(spark, small_dir), scratch, warehouse_queries.SECOND_AS_OF)
    assert all("rejected-events" in f for f in events[0].inputFiles())


def test_language_features_stay_with_their_text(spark):
    # Texts made up for the test.
    corpus = spark.createDataFrame([("el perro y la casa", "es"), ("the dog and the house", "en")],
                                   "texto string, idioma_etiqueta string")
    docs = spark.createDataFrame([("a", "la casa"), ("b", "the house"), ("c", "123"), ("d", "\U00020000\U00020001")],
                                 "ruta string, texto string")
    found = lyrics.LanguageModel.fit(corpus).predict(docs)
    assert not [e for e in exchanges(found) if e.startswith("ruta") and re.search(r"\bg#", e)]
    languages = {r["ruta"]: r["idioma"] for r in found.collect()}
    assert (languages["a"], languages["b"], languages["c"]) == ("es", "en", "unknown")


def test_linked_nodes_are_stored_before_they_are_read_twice(spark, small_dir):
    assert any("linked-nodes" in f for f in graph_queries.graph_edges(spark, small_dir).inputFiles())


def test_facts_are_resolved_once_to_compare_all_marts(spark, small_dir, monkeypatch):
    resolved, original = [], star.resolve_with_maps
    monkeypatch.setattr(star, "resolve_with_maps", lambda *a, **k: resolved.append(1) or original(*a, **k))
    assert all(r["cuadra"] for r in warehouse_queries.mart_reconciliation(spark, small_dir).collect())
    assert len(resolved) == 1


def test_repeated_keys_are_found_by_checksums(spark, monkeypatch):
    rows = [("a", None, 1), (None, "a", 2), ("a", "b", 3)]
    unique = spark.createDataFrame(rows, "x string, y string, n int")
    grouped, original = [], type(unique).groupBy
    monkeypatch.setattr(type(unique), "groupBy", lambda d, *c: grouped.append(c) or original(d, *c))
    assert not marts.has_repeated_keys(unique, ["x", "y"])
    assert marts.has_repeated_keys(unique.unionByName(unique.where("x is null")), ["x", "y"])
    grouped.clear()
    assert not marts.has_repeated_keys(unique.where("n > 1"), ["x", "y"])
    assert len(grouped) == 1 and "xxhash64" in str(grouped[0])
