import os

from pyspark.sql import functions as F

from cadenza.operators import geography, retention, star
from cadenza.plans import quality_queries, warehouse_queries
from cadenza.sources.tables import SourceTables


def test_state_is_kept_when_the_country_is_missing(spark, small_dir):
    raw = spark.createDataFrame([(None, "Jalisco"), ("México", "Jalisco"), (None, None)],
                                "country string, state string")
    catalog = SourceTables(spark, small_dir).catalogo_geo
    found = {(r["country"], r["state"]): r["estado"]
             for r in geography.resolve_geography(raw, catalog).collect()}
    assert len(found) == 3
    assert all(found.values())


def test_each_coefficient_has_its_own_level(spark):
    rows = [(f"user{i}", f"country{i % 4}", "ios" if i % 3 else "android", f"day{i % 7}",
             int(i % 4 == 3), "train") for i in range(280)]
    labelled = spark.createDataFrame(
        rows, "id_usuario string, pais string, sistema_operativo string, dia_semana string, "
              "retencion_24h int, conjunto string")
    model = retention.train(labelled, retention.class_balance(labelled))
    assert len(model.stages[-1].coefficients) == len(retention.coefficient_names(model)) == 13
    assert retention.coefficient_report(spark, model).first()["columna_valor"] == "pais_country3"


def test_listener_estimates_stay_close_in_every_group(spark, small_dir):
    keys = ["anio", "mes", *star.SONG_KEY]
    facts = star.facts_with_song(SourceTables(spark, small_dir))
    exact = facts.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
                          *star.SONG_KEY).agg(F.countDistinct("id_usuario").alias("exact"))
    both = quality_queries.approx_distinct_listeners(spark, small_dir).join(exact, keys)
    assert both.where(F.abs(F.col("oyentes") - F.col("exact")) > 0.05 * F.col("exact")).isEmpty()


def test_a_second_load_of_the_same_sources_adds_nothing(spark, small_dir, scratch):
    root = os.path.join(scratch, "warehouse")
    assert warehouse_queries.warehouse_load(spark, small_dir, root=root).count() > 0
    assert warehouse_queries.warehouse_load(spark, small_dir, root=root).count() == 0
