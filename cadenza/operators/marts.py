"""The three data marts and their reconciliation against fact totals.

Each mart takes rows that already carry natural attributes plus additive measures.
Callers aggregate the fact table by surrogate keys first (partial aggregation absorbs
hot keys), join the small result to the dimensions, and only then group by the
attributes, so the large fact table is never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.dates import calendar_attributes

CONTENT_KEYS = ["anio", "trimestre", "mes", "continente", "pais", "genero", "idioma", "tema",
                "duracion", "id_autor"]
ACQUISITION_KEYS = ["anio", "mes", "dia_semana", "continente", "pais", "tipo_dispositivo",
                    "sistema_operativo", "tipo_membresia", "rango_edad"]
SCENARIO_KEYS = ["nombre_escenario", "anio", "trimestre", "continente", "pais",
                 "metodo_proyeccion", "tipo_membresia"]
CONTENT_MEASURES = ["total_reproducciones", "tiempo_total_segundos", "total_likes",
                    "total_dislikes", "total_descargas"]


def has_repeated_keys(rows: DataFrame, key: list[str]) -> bool:
    """Whether two rows are alike in all ``key`` columns (nulls are alike).

    Rows are compared by a checksum of the key first, which is all that travels; the keys
    themselves are only compared if two checksums are equal.
    """
    def repeated(*columns) -> bool:
        return not rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").isEmpty()

    return repeated(F.xxhash64(*key)) and repeated(*key)


def content_partials(facts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Additive content measures of facts grouped by ``group_cols``."""
    return facts.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("total_reproducciones"),
        F.sum(F.col("tiempo_reproduccion").cast("long")).alias("tiempo_total_segundos"),
        F.sum(F.col("dio_like").cast("long")).alias("total_likes"),
        F.sum(F.col("dio_dislike").cast("long")).alias("total_dislikes"),
        F.sum(F.col("descargada").cast("long")).alias("total_descargas"))


def content_mart(partials: DataFrame) -> DataFrame:
    """Plays, seconds, likes, dislikes and downloads by period, place and song member.

    ``partials`` has fecha, continente, pais, the five song attributes and the
    measures of ``content_partials``.
    """
    dated = partials.select("*", *[c for c in calendar_attributes("fecha")])
    return (dated.groupBy(*CONTENT_KEYS)
            .agg(*[F.sum(m).cast("long").alias(m) for m in CONTENT_MEASURES])
            .select(*CONTENT_KEYS, *CONTENT_MEASURES))


def acquisition_mart(rows: DataFrame) -> DataFrame:
    """Sign-ups by year, month, weekday, place, device, membership and age band.

    ``rows`` has fecha, continente, pais, tipo_dispositivo, sistema_operativo,
    tipo_membresia, rango_edad and usuario_registrado.
    """
    dated = rows.select("*", *calendar_attributes("fecha")).drop("dia", "trimestre")
    return (dated.groupBy(*ACQUISITION_KEYS)
            .agg(F.sum(F.col("usuario_registrado").cast("long")).alias(
                "nuevos_usuarios_registrados")))


def scenario_mart(rows: DataFrame) -> DataFrame:
    """Projected activity by scenario, period, place, method and membership."""
    dated = rows.select("*", *calendar_attributes("fecha")).drop("dia", "mes", "dia_semana")
    return (dated.groupBy(*SCENARIO_KEYS)
            .agg(F.countDistinct("id_usuario").alias("usuarios_simulados_impactados"),
                 F.sum("kpi_proyectado_valor").cast("decimal(25,2)").alias(
                     "valor_kpi_total_proyectado"),
                 F.round(F.avg("kpi_proyectado_valor"), 6).cast("decimal(19,6)").alias(
                     "promedio_kpi_proyectado")))


def reconciliation(content: DataFrame, facts: DataFrame, acquisition: DataFrame,
                   acquisition_facts: DataFrame, scenarios: DataFrame,
                   projections: DataFrame) -> DataFrame:
    """One row per check: mart total, fact total and whether they are equal."""
    spark = content.sparkSession
    dec = "decimal(38,2)"
    mart_row = content.agg(*[F.sum(m).cast(dec).alias(m) for m in CONTENT_MEASURES]).first()
    fact_row = facts.agg(
        F.count(F.lit(1)).cast(dec).alias("total_reproducciones"),
        F.sum("tiempo_reproduccion").cast(dec).alias("tiempo_total_segundos"),
        F.sum("dio_like").cast(dec).alias("total_likes"),
        F.sum("dio_dislike").cast(dec).alias("total_dislikes"),
        F.sum("descargada").cast(dec).alias("total_descargas")).first()
    acq_mart = acquisition.agg(F.sum("nuevos_usuarios_registrados").cast(dec)).first()[0]
    acq_facts = acquisition_facts.agg(F.count(F.lit(1)).cast(dec)).first()[0]
    proj_mart = scenarios.agg(F.sum("valor_kpi_total_proyectado").cast(dec)).first()[0]
    proj_facts = projections.agg(F.sum("kpi_proyectado_valor").cast(dec)).first()[0]
    names = ["reproducciones", "segundos", "likes", "dislikes", "descargas"]
    rows = [(n, mart_row[m], fact_row[m]) for n, m in zip(names, CONTENT_MEASURES)]
    rows += [("registros", acq_mart, acq_facts), ("proyeccion", proj_mart, proj_facts)]
    df = spark.createDataFrame(rows, f"chequeo string, valor_mart {dec}, valor_hechos {dec}")
    return df.withColumn("cuadra", F.coalesce(F.col("valor_mart"), F.lit(0)).cast(dec)
                         == F.coalesce(F.col("valor_hechos"), F.lit(0)).cast(dec))
