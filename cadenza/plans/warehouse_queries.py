"""Warehouse jobs: the incremental load, its audit and preconditions, and the three
marts, both over a freshly loaded warehouse and straight from the source tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import marts as mt
from cadenza.operators import star
from cadenza.operators.cube import cube
from cadenza.plans import star_queries as sq
from cadenza.plans import warehouse as whl
from cadenza.plans.star_queries import DEFAULT_AS_OF
from cadenza.schemas import STORAGE_COLUMNS, WAREHOUSE_SCHEMAS
from cadenza.session import fresh_dir, stored, work_dir
from cadenza.sources.tables import GrownSources, SourceTables

# Load date of the second extract, the day after its events end.
SECOND_AS_OF = dt.date(2025, 2, 1)

# Events in one partition of the cube, where each gives up to 24 rows in memory.
CUBE_EVENTS = 100_000

MART_TABLES = {
    "dm_rendimiento_contenido": mt.CONTENT_KEYS,
    "dm_adquisicion_usuarios": mt.ACQUISITION_KEYS,
    "dm_simulaciones_estrategicas": mt.SCENARIO_KEYS,
}


def _load(spark: SparkSession, base_dir: str, as_of: dt.date, root: str | None = None):
    root = root or fresh_dir(spark, "warehouse")
    return whl.load(spark, SourceTables(spark, base_dir), root, as_of)


def warehouse_load(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                   root: str | None = None) -> DataFrame:
    """Load the star schema; return this load's accepted facts in natural form."""
    result = _load(spark, base_dir, as_of, root)
    return whl.facts_view(result.warehouse, result.attempt)


def load_audit(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    result = _load(spark, base_dir, as_of)
    return result.warehouse.read("auditoria_carga")


def load_preconditions(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                       ) -> DataFrame:
    """Counts of every dimension and key map, as checked before facts are loaded."""
    result = _load(spark, base_dir, as_of)
    rows = [(n, c, c == 0) for n, c in result.preconditions]
    return spark.createDataFrame(rows, "nombre string, filas bigint, vacio boolean")


def warehouse_tables(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     root: str | None = None, recreate: bool = False) -> DataFrame:
    """Create the typed tables if absent, load them, and report type and nulls of every column."""
    root = root or fresh_dir(spark, "warehouse")
    whl.Warehouse(spark, root).create_tables(recreate)
    warehouse = _load(spark, base_dir, as_of, root).warehouse
    reports = []
    for table in WAREHOUSE_SCHEMAS:
        rows = warehouse.read(table)
        columns = [f for f in rows.schema if f.name not in STORAGE_COLUMNS.get(table, [])]
        reports.append(rows.agg(F.array(*[
            F.struct(F.lit(i).alias("posicion"), F.lit(f.name).alias("columna"),
                     F.lit(f.dataType.simpleString()).alias("tipo"),
                     F.count_if(F.col(f.name).isNull()).alias("nulos"))
            for i, f in enumerate(columns, 1)]).alias("columnas")).select(
            F.lit(table).alias("tabla"), F.inline("columnas")))
    return reduce(DataFrame.unionByName, reports)


def warehouse_reset(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    root: str | None = None) -> DataFrame:
    """Load, empty everything but the scenarios, load again, and count the rows at each point."""
    root = root or fresh_dir(spark, "warehouse")
    before = _load(spark, base_dir, as_of, root).warehouse.row_counts()
    warehouse = whl.Warehouse(spark, root)
    warehouse.reset()
    emptied = warehouse.row_counts()
    after = _load(spark, base_dir, as_of, root).warehouse.row_counts()
    return spark.createDataFrame(
        [(table, n, emptied[table], after[table]) for table, n in before.items()],
        "tabla string, filas_antes bigint, filas_reinicio bigint, filas_despues bigint")


def incremental_warehouse_load(spark: SparkSession, base_dir: str, root: str | None = None,
                               first: dt.date = DEFAULT_AS_OF, second: dt.date = SECOND_AS_OF
                               ) -> DataFrame:
    """Load the first extract, then what the sources gained, and return the facts of both."""
    root = root or fresh_dir(spark, "warehouse")
    _load(spark, base_dir, first, root)
    warehouse = whl.load(spark, GrownSources(spark, base_dir), root, second).warehouse
    return whl.keyed_facts(warehouse).select(
        "id_interaccion", "carga", "fecha", "id_fecha_hora", "id_usuario", "nombre",
        "tipo_membresia", *star.LOCATION_KEY, "id_ubicacion", "id_cancion_origen", "id_cancion",
        *star.DEVICE_KEY, "id_dispositivo", "tiempo_reproduccion", "dio_like", "dio_dislike",
        "descargada")


def reject_replay(spark: SparkSession, base_dir: str, root: str | None = None,
                  first: dt.date = DEFAULT_AS_OF, second: dt.date = SECOND_AS_OF) -> DataFrame:
    """Load the first extract, then retry its rejected events over the grown sources."""
    root = root or fresh_dir(spark, "warehouse")
    _load(spark, base_dir, first, root)
    return whl.replay_rejects(spark, GrownSources(spark, base_dir), root, second)


# ------------------------------------------------------------- marts over the star

def star_marts(wh: whl.Warehouse) -> dict[str, DataFrame]:
    """The three marts from the committed warehouse tables."""
    cal = wh.read("dim_fecha_hora").select("id_fecha_hora", "fecha")
    loc = wh.read("dim_ubicacion")
    song = wh.read("dim_cancion")
    dev = wh.read("dim_dispositivo")
    users = wh.read("dim_usuario")
    partials = mt.content_partials(wh.read("hechos_interacciones"),
                                   ["id_fecha_hora", "id_ubicacion", "id_cancion"])
    # Songs are by far the largest dimension here, so they are joined while the rows are narrow.
    content_rows = (partials.join(song, "id_cancion").join(F.broadcast(cal), "id_fecha_hora")
                    .join(loc, "id_ubicacion"))
    acq_rows = (wh.read("hechos_adquisicion").join(F.broadcast(cal), "id_fecha_hora")
                .join(loc, "id_ubicacion").join(dev, "id_dispositivo")
                .join(users.select("id_usuario", "tipo_membresia", "rango_edad"), "id_usuario"))
    scen = wh.read("dim_escenario").select("id_escenario", "nombre_escenario")
    proj_rows = (wh.read("hechos_simulaciones").join(F.broadcast(scen), "id_escenario")
                 .join(F.broadcast(cal), "id_fecha_hora").join(loc, "id_ubicacion")
                 .join(users.select("id_usuario", "tipo_membresia"), "id_usuario"))
    return {
        "dm_rendimiento_contenido": mt.content_mart(content_rows),
        "dm_adquisicion_usuarios": mt.acquisition_mart(acq_rows),
        "dm_simulaciones_estrategicas": mt.scenario_mart(proj_rows),
    }


def refresh_marts(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                  root: str | None = None) -> DataFrame:
    """Load, then materialize the marts as replace tables and verify them.

    Each mart's grouping columns must be unique and its totals must equal the fact
    totals; a failed check stops before the refresh is committed.
    """
    result = _load(spark, base_dir, as_of, root)
    wh = result.warehouse
    attempt = f"{result.attempt}-marts"
    counts = []
    for name, df in star_marts(wh).items():
        wh.write(df, name, attempt)
        written = spark.read.parquet(wh.path(name, attempt))
        if mt.has_repeated_keys(written, MART_TABLES[name]):
            raise ValueError(f"{name}: grouping columns are not unique")
        counts.append((name, written.count()))
    marts = {name: spark.read.parquet(wh.path(name, attempt)) for name in MART_TABLES}
    check = mt.reconciliation(
        marts["dm_rendimiento_contenido"], wh.read("hechos_interacciones"),
        marts["dm_adquisicion_usuarios"], wh.read("hechos_adquisicion"),
        marts["dm_simulaciones_estrategicas"], wh.read("hechos_simulaciones"))
    bad = [r["chequeo"] for r in check.collect() if not r["cuadra"]]
    if bad:
        raise ValueError(f"mart totals differ from fact totals: {bad}")
    wh.commit(attempt, as_of, wh.high_water_mark(), list(MART_TABLES))
    return spark.createDataFrame(counts, "nombre string, filas bigint")


# ------------------------------------------------------------- marts from the sources

def _content_from_facts(facts: DataFrame) -> DataFrame:
    # The first day of a month stands for all its days, which the mart does not tell apart.
    monthly = facts.withColumn("fecha", F.trunc("fecha", "month"))
    return mt.content_mart(mt.content_partials(
        monthly, ["fecha", "continente", "pais", *star.SONG_KEY]))


def _acquisition_rows(src: SourceTables, as_of: dt.date) -> DataFrame:
    acq = star.acquisition_facts(src.usuario, src.ubicacion, star.calendar_days(src.fecha, as_of))
    return (acq.withColumn("sistema_operativo", F.lit(star.SENTINEL_DEVICE[1]))
            .join(src.usuario.select("id_usuario", "tipo_membresia", "rango_edad"), "id_usuario"))


def _projection_rows(src: SourceTables, as_of: dt.date, facts: DataFrame | None = None
                     ) -> DataFrame:
    work_dir(src.spark)
    daily = star.daily_counts(star.interaction_facts(src) if facts is None else facts)
    proj = star.scenario_projection(star.monthly_baseline(daily), as_of)
    members = star.user_members(src.usuario).select("id_usuario", "tipo_membresia")
    return proj.join(members, "id_usuario")


def content_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    return _content_from_facts(star.facts_with_song(SourceTables(spark, base_dir)))


def acquisition_mart(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                     ) -> DataFrame:
    return mt.acquisition_mart(_acquisition_rows(SourceTables(spark, base_dir), as_of))


def scenario_mart(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                  ) -> DataFrame:
    return mt.scenario_mart(_projection_rows(SourceTables(spark, base_dir), as_of))


def listening_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays, listeners, seconds and likes at every level of time, place and genre."""
    src = SourceTables(spark, base_dir)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     src.interacciones.count() // CUBE_EVENTS + 1)
    facts = star.facts_with_song(src).select(
        F.year("fecha").alias("anio"), F.quarter("fecha").alias("trimestre"),
        F.month("fecha").alias("mes"), "continente", "pais", "genero", "id_usuario",
        F.col("tiempo_reproduccion").alias("segundos"), F.col("dio_like").alias("likes"))
    return cube(facts, [["anio", "trimestre", "mes"], ["continente", "pais"], ["genero"]],
                "id_usuario", ["segundos", "likes"], "reproducciones", "oyentes", partitions)


def mart_reconciliation(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                        ) -> DataFrame:
    """Totals of the marts and of the facts, which are resolved once and stored."""
    src = SourceTables(spark, base_dir)
    facts = stored(star.facts_with_song(src).select(
        "fecha", *star.LOCATION_KEY, *star.SONG_KEY, "tiempo_reproduccion", "dio_like",
        "dio_dislike", "descargada"), "facts")
    acq_rows = _acquisition_rows(src, as_of)
    proj_rows = _projection_rows(src, as_of, facts)
    return mt.reconciliation(_content_from_facts(facts), facts, mt.acquisition_mart(acq_rows), acq_rows,
                             mt.scenario_mart(proj_rows), proj_rows)


# ------------------------------------------------------------- reference SQL (DuckDB)

_FACTS_WITH_SONG_SQL = sq.INTERACTION_FACTS_SQL.replace(
    "SELECT id_interaccion, fecha, id_usuario", "SELECT id_interaccion, tema, genero, idioma, "
    "duracion, id_autor, fecha, id_usuario", 1)
CONTENT_MART_SQL = """
SELECT year(fecha) AS anio, quarter(fecha) AS trimestre, month(fecha) AS mes, continente, pais,
       genero, idioma, tema, duracion, id_autor,
       CAST(COUNT(*) AS BIGINT) AS total_reproducciones,
       CAST(SUM(tiempo_reproduccion) AS BIGINT) AS tiempo_total_segundos,
       CAST(SUM(dio_like) AS BIGINT) AS total_likes,
       CAST(SUM(dio_dislike) AS BIGINT) AS total_dislikes,
       CAST(SUM(descargada) AS BIGINT) AS total_descargas
FROM (""" + _FACTS_WITH_SONG_SQL + """) GROUP BY ALL
"""

_WEEKDAY_SQL = ("(['Domingo','Lunes','Martes','Miércoles','Jueves','Viernes','Sábado'])"
                "[dayofweek(fecha) + 1]")

ACQUISITION_MART_SQL = """
SELECT year(a.fecha) AS anio, month(a.fecha) AS mes, """ + _WEEKDAY_SQL.replace(
    "fecha", "a.fecha") + """ AS dia_semana,
       a.continente, a.pais, a.tipo_dispositivo, 'N/A' AS sistema_operativo,
       u.tipo_membresia, u.rango_edad,
       CAST(SUM(a.usuario_registrado) AS BIGINT) AS nuevos_usuarios_registrados
FROM (""" + sq.ACQUISITION_FACTS_SQL + """) a JOIN usuario u ON a.id_usuario = u.id_usuario
GROUP BY ALL
"""

LISTENING_CUBE_SQL = """
SELECT anio, trimestre, mes, continente, pais, genero, COUNT(*) AS reproducciones,
       COUNT(DISTINCT id_usuario) AS oyentes, CAST(SUM(tiempo_reproduccion) AS BIGINT) AS segundos,
       CAST(SUM(dio_like) AS BIGINT) AS likes
FROM (SELECT *, year(fecha) AS anio, quarter(fecha) AS trimestre, month(fecha) AS mes
      FROM (""" + _FACTS_WITH_SONG_SQL + """))
GROUP BY ROLLUP (anio, trimestre, mes), ROLLUP (continente, pais), ROLLUP (genero)
"""

SCENARIO_MART_SQL = """
SELECT nombre_escenario, year(fecha) AS anio, quarter(fecha) AS trimestre, continente, pais,
       metodo_proyeccion, 'sistema' AS tipo_membresia,
       CAST(COUNT(DISTINCT id_usuario) AS BIGINT) AS usuarios_simulados_impactados,
       CAST(SUM(kpi_proyectado_valor) AS DECIMAL(25,2)) AS valor_kpi_total_proyectado,
       CAST(ROUND(AVG(kpi_proyectado_valor), 6) AS DECIMAL(19,6)) AS promedio_kpi_proyectado
FROM (""" + sq.SCENARIO_PROJECTION_SQL + """) GROUP BY ALL
"""
