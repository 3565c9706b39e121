"""Table-level jobs over the source tables of one folder: facts, rejects, dimensions,
key maps, projections and the friction report, computed without writing a warehouse.

Each function takes (spark, base_dir) and returns a DataFrame; parameters such as
the load date have defaults a caller can override.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import calendar_attributes

from cadenza.operators import charts
from cadenza.operators import friction as fr
from cadenza.operators import keys
from cadenza.operators import star
from cadenza.plans.warehouse import Warehouse
from cadenza.session import fresh_dir, work_dir
from cadenza.sources import files, pages
from cadenza.sources.tables import SourceTables

# Default load date: the day after the event history ends.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _src(spark: SparkSession, base_dir: str) -> SourceTables:
    return SourceTables(spark, base_dir)


# ------------------------------------------------------------- facts and rejects

def interaction_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.interaction_facts(_src(spark, base_dir))


def reject_log(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, base_dir)
    resolved = star.resolve_events(s.interacciones, s.fecha, s.usuario, s.ubicacion,
                                   s.cancion, s.dispositivo)
    return star.reject_rows(resolved, as_of)


def song_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most played songs of every country and month; identical songs are one."""
    s = _src(spark, base_dir)
    plays = star.interaction_facts(s).groupBy(
        "pais", F.trunc("fecha", "month").alias("mes"), "id_cancion_origen").count()
    merged = plays.join(star.representative_songs(s.cancion, s.usuario), "id_cancion_origen")
    return charts.monthly_charts(merged.groupBy("pais", "mes", "id_cancion").agg(
        F.sum("count").alias("reproducciones")))


def consumption_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a country's use departs from its level of the four weeks before."""
    work_dir(spark)
    daily = star.interaction_facts(_src(spark, base_dir)).groupBy("pais", "fecha").agg(
        F.count(F.lit(1)).alias("eventos")).checkpoint()
    return charts.unusual_days(daily)


def sentinel_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user that projections refer to and the device that sign-up facts refer to."""
    s = _src(spark, base_dir)
    user = star.user_members(s.usuario).where(F.col("id_usuario") == star.SENTINEL_USER[0])
    same = [F.col(c) == value for c, value in zip(star.DEVICE_KEY, star.SENTINEL_DEVICE)]
    device = star.device_members(s.dispositivo).where(same[0] & same[1] & same[2])
    return user.withColumn("dimension", F.lit("dim_usuario")).unionByName(
        device.withColumn("dimension", F.lit("dim_dispositivo")), allowMissingColumns=True).select(
        "dimension", *user.columns, *star.DEVICE_KEY)


def event_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.event_flags(_src(spark, base_dir).interacciones)


def incremental_event_scan(spark: SparkSession, base_dir: str, after: int | None = None
                           ) -> DataFrame:
    """Events with id above ``after`` (all events when null); the filter reaches the scan."""
    ev = _src(spark, base_dir).interacciones
    return ev if after is None else ev.where(F.col("id_interaccion") > F.lit(after))


def high_water_mark(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = _src(spark, base_dir).interacciones
    return ev.agg(F.max("id_interaccion").alias("max_id"), F.count(F.lit(1)).alias("filas"))


def latest_events(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` events with the largest ids (a top-n; the limit is the feature)."""
    ev = _src(spark, base_dir).interacciones
    top = ev.orderBy(F.desc("id_interaccion")).limit(n)
    order = Window.orderBy(F.desc("id_interaccion"))
    return top.select(F.row_number().over(order).cast("int").alias("posicion"), *ev.columns)


def event_pages(spark: SparkSession, base_dir: str, size: int = 500_000,
                folder: str | None = None) -> DataFrame:
    """All events in id order, written as pages of ``size`` rows that can be read alone."""
    events = _src(spark, base_dir).interacciones
    folder = folder or fresh_dir(spark, "event_pages")
    pages.write_pages(events, "id_interaccion", size, folder, page="pagina", position="posicion")
    return pages.read_pages(spark, folder).select(
        "id_interaccion", "pagina", "posicion", *events.columns[1:])


# ------------------------------------------------------------- dimensions and maps

# With ``root``, the folder of a warehouse, a dimension keeps the members and keys that the
# warehouse has, and its new members are added there. Without it, keys count from 1.

def _dimension(spark: SparkSession, root: str | None, table: str,
               new_members: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    if root is None:
        return new_members(None)
    warehouse = Warehouse(spark, root)
    attempt = uuid.uuid4().hex
    warehouse.write(new_members(warehouse.read(table)), table, attempt)
    warehouse.commit(attempt, None, None, [table])
    return warehouse.read(table)


def location_dimension(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    members = star.location_members(_src(spark, base_dir).ubicacion)
    return _dimension(spark, root, "dim_ubicacion", lambda existing: keys.insert_missing(
        existing, members, star.LOCATION_KEY, "id_ubicacion"))


def calendar_dimension(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                       root: str | None = None) -> DataFrame:
    days = star.calendar_days(_src(spark, base_dir).fecha, as_of)
    return _dimension(spark, root, "dim_fecha_hora", lambda existing: keys.insert_missing(
        existing, days, ["fecha"], "id_fecha_hora").select(
            "id_fecha_hora", "fecha", *calendar_attributes("fecha")))


def user_dimension(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Signed-up users; one that the warehouse has already keeps its first version."""
    members = star.user_members(_src(spark, base_dir).usuario)
    return _dimension(spark, root, "dim_usuario", lambda existing: members if existing is None
                      else members.join(existing.select("id_usuario"), "id_usuario", "left_anti"))


def device_dimension(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    members = star.device_members(_src(spark, base_dir).dispositivo)
    return _dimension(spark, root, "dim_dispositivo", lambda existing: keys.insert_missing(
        existing, members, star.DEVICE_KEY, "id_dispositivo"))


def song_dimension(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Songs with the number of source songs behind each, 0 for one that has left the sources."""
    s = _src(spark, base_dir)
    members = star.song_members(s.cancion, s.usuario)
    if root is None:
        return keys.insert_missing(None, members, star.SONG_KEY, "id_cancion").select(
            "id_cancion", *star.SONG_KEY, "n_canciones_origen")
    songs = _dimension(spark, root, "dim_cancion", lambda existing: keys.insert_missing(
        existing, members.drop("n_canciones_origen"), star.SONG_KEY, "id_cancion"))
    return keys.attach_id(songs, members, star.SONG_KEY, "n_canciones_origen", how="left").fillna(
        0, ["n_canciones_origen"])


def date_key_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.date_key_map(_src(spark, base_dir).fecha)


def device_key_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return star.device_key_map(_src(spark, base_dir).dispositivo)


def song_key_map(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _src(spark, base_dir)
    return star.song_key_map(s.cancion, s.usuario)


def user_key_map(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _src(spark, base_dir)
    return star.user_key_map(s.usuario, s.ubicacion)


# ------------------------------------------------------------- acquisition, projections

def acquisition_facts(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                      ) -> DataFrame:
    s = _src(spark, base_dir)
    calendar = star.calendar_days(s.fecha, as_of)
    return star.acquisition_facts(s.usuario, s.ubicacion, calendar)


def monthly_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    work_dir(spark)
    facts = star.interaction_facts(_src(spark, base_dir))
    return star.monthly_baseline(star.daily_counts(facts)).drop("total_eventos")


def scenario_projection(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                        ) -> DataFrame:
    work_dir(spark)
    facts = star.interaction_facts(_src(spark, base_dir))
    return star.scenario_projection(star.monthly_baseline(star.daily_counts(facts)), as_of)


# ------------------------------------------------------------- friction report

def skip_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.skip_flags(star.facts_with_song(_src(spark, base_dir)))


def segment_skip_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.segment_skip_rates(skip_flags(spark, base_dir))


def friction_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Skip rates by segment; also written as CSV to ``out_dir``: all segments in ``reporte``,
    those that listeners skip unusually often in ``puntos_friccion``, worst first."""
    own_dir = fresh_dir(spark, "friction-report")
    out_dir = out_dir or own_dir
    report = fr.friction_report(star.facts_with_song(_src(spark, base_dir))).checkpoint()
    files.write_report_csv(report, f"{out_dir}/reporte")
    files.write_report_csv(fr.friction_points(report), f"{out_dir}/puntos_friccion")
    return report


def friction_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.friction_points(fr.friction_report(star.facts_with_song(_src(spark, base_dir))))


# ------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the queries above return, over the source tables
# registered as views under their own names, with the default load date.

_MAPS_SQL = """
umap AS (SELECT u.id_usuario, l.continente, l.pais, l.estado
         FROM usuario u JOIN ubicacion l ON u.id_ubicacion = l.id_ubicacion),
smap AS (SELECT CAST(c.id_cancion AS VARCHAR) AS id_cancion_origen, c.*
         FROM cancion c WHERE c.id_autor IN (SELECT id_usuario FROM usuario)),
dmap AS (SELECT * FROM dispositivo WHERE tipo_dispositivo IS NOT NULL
         AND sistema_operativo IS NOT NULL AND idioma_dispositivo IS NOT NULL)
"""

_FACTS_SQL = "WITH " + _MAPS_SQL + """,
facts AS (
  SELECT i.id_interaccion, f.fecha, i.id_usuario, um.continente, um.pais, um.estado,
         sm.id_cancion AS id_cancion_origen, dm.tipo_dispositivo, dm.sistema_operativo,
         dm.idioma_dispositivo, COALESCE(i.tiempo_reproduccion, 0) AS tiempo_reproduccion,
         CAST(CASE WHEN i.dio_like THEN 1 ELSE 0 END AS SMALLINT) AS dio_like,
         CAST(CASE WHEN i.dio_dislike THEN 1 ELSE 0 END AS SMALLINT) AS dio_dislike,
         CAST(CASE WHEN i.descargada THEN 1 ELSE 0 END AS SMALLINT) AS descargada,
         sm.tema, sm.genero, sm.duracion, sm.idioma, sm.id_autor
  FROM interacciones i
  JOIN fecha f ON i.id_fecha = f.id_fecha
  JOIN umap um ON i.id_usuario = um.id_usuario
  JOIN smap sm ON i.id_cancion = sm.id_cancion_origen
  JOIN dmap dm ON i.id_dispositivo = dm.id_dispositivo)
"""

INTERACTION_FACTS_SQL = _FACTS_SQL + """
SELECT id_interaccion, fecha, id_usuario, continente, pais, estado, id_cancion_origen,
       tipo_dispositivo, sistema_operativo, idioma_dispositivo, tiempo_reproduccion,
       dio_like, dio_dislike, descargada FROM facts
"""

SKIP_FLAGS_SQL = _FACTS_SQL + """
SELECT id_interaccion, tema, genero, duracion, tiempo_reproduccion, dio_dislike,
       CASE WHEN 10 * tiempo_reproduccion < 3 * duracion OR dio_dislike = 1
            THEN 1.0 ELSE 0.0 END::DOUBLE AS skip
FROM facts
"""

SEGMENT_SKIP_RATES_SQL = "SELECT tema, genero, AVG(skip) AS skip_rate, " \
    "CAST(COUNT(*) AS BIGINT) AS total_reproducciones FROM (" + SKIP_FLAGS_SQL + \
    ") GROUP BY tema, genero"

FRICTION_REPORT_SQL = """
WITH seg AS (""" + SEGMENT_SKIP_RATES_SQL + """),
st AS (SELECT AVG(skip_rate) AS m,
              COALESCE(NULLIF(STDDEV_SAMP(skip_rate), 0), 0.0001) AS s FROM seg),
z AS (SELECT seg.*, (skip_rate - m) / s AS Z_Score FROM seg, st)
SELECT tema, genero, skip_rate, total_reproducciones, Z_Score,
       CASE WHEN Z_Score > 2 THEN 'Críticamente mal alineado '
            WHEN Z_Score < -2 THEN 'Alta Retención ' ELSE 'Normal' END AS Estatus
FROM z
"""

FRICTION_POINTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Z_Score DESC, tema, genero) AS INTEGER) AS orden, *
FROM (""" + FRICTION_REPORT_SQL + """) WHERE Z_Score > 2
"""

REJECT_LOG_SQL = "WITH " + _MAPS_SQL + """
SELECT i.id_interaccion, DATE '2025-01-01' AS fecha_log,
       'hechos_interacciones' AS entidad_afectada,
       CASE WHEN f.id_fecha IS NULL THEN 'fecha_no_encontrada'
            WHEN um.id_usuario IS NULL THEN 'usuario_no_encontrado'
            WHEN sm.id_cancion_origen IS NULL THEN 'cancion_no_encontrada'
            ELSE 'dispositivo_no_encontrado' END AS tipo_error,
       'id=' || i.id_interaccion || ' f=' || COALESCE(CAST(i.id_fecha AS VARCHAR), '')
         || ' u=' || COALESCE(i.id_usuario, '') || ' c=' || COALESCE(i.id_cancion, '')
         || ' d=' || COALESCE(CAST(i.id_dispositivo AS VARCHAR), '') AS detalle_error,
       3 AS severidad
FROM interacciones i
LEFT JOIN fecha f ON i.id_fecha = f.id_fecha
LEFT JOIN umap um ON i.id_usuario = um.id_usuario
LEFT JOIN smap sm ON i.id_cancion = sm.id_cancion_origen
LEFT JOIN dmap dm ON i.id_dispositivo = dm.id_dispositivo
WHERE f.id_fecha IS NULL OR um.id_usuario IS NULL OR sm.id_cancion_origen IS NULL
   OR dm.id_dispositivo IS NULL
"""

EVENT_FLAGS_SQL = """
SELECT id_interaccion, tipo_evento,
  CAST(CASE WHEN tipo_evento = 'like' THEN 1 ELSE 0 END AS SMALLINT) AS like_derivado,
  CAST(CASE WHEN tipo_evento = 'dislike' THEN 1 ELSE 0 END AS SMALLINT) AS dislike_derivado,
  CAST(CASE WHEN tipo_evento = 'descarga' THEN 1 ELSE 0 END AS SMALLINT) AS descarga_derivada,
  CAST(CASE WHEN dio_like THEN 1 ELSE 0 END AS SMALLINT) AS dio_like,
  CAST(CASE WHEN dio_dislike THEN 1 ELSE 0 END AS SMALLINT) AS dio_dislike,
  CAST(CASE WHEN descargada THEN 1 ELSE 0 END AS SMALLINT) AS descargada,
  (tipo_evento = 'like') IS NOT DISTINCT FROM COALESCE(dio_like, false)
  AND (tipo_evento = 'dislike') IS NOT DISTINCT FROM COALESCE(dio_dislike, false)
  AND (tipo_evento = 'descarga') IS NOT DISTINCT FROM COALESCE(descargada, false) AS consistente,
  COALESCE(tiempo_reproduccion, 0) AS tiempo_reproduccion
FROM interacciones
"""

HIGH_WATER_MARK_SQL = """
SELECT MAX(id_interaccion) AS max_id, CAST(COUNT(*) AS BIGINT) AS filas FROM interacciones
"""

LATEST_EVENTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id_interaccion DESC) AS INTEGER) AS posicion, *
FROM interacciones ORDER BY id_interaccion DESC LIMIT 5
"""

DATE_KEY_MAP_SQL = "SELECT id_fecha, fecha FROM fecha"

DEVICE_KEY_MAP_SQL = """
SELECT id_dispositivo AS id_dispositivo_origen, tipo_dispositivo, sistema_operativo,
       idioma_dispositivo FROM dispositivo
WHERE tipo_dispositivo IS NOT NULL AND sistema_operativo IS NOT NULL
  AND idioma_dispositivo IS NOT NULL
"""

SONG_KEY_MAP_SQL = """
SELECT CAST(id_cancion AS VARCHAR) AS id_cancion_origen, id_autor, duracion, idioma, genero, tema
FROM cancion WHERE id_autor IN (SELECT id_usuario FROM usuario)
"""

USER_KEY_MAP_SQL = """
SELECT u.id_usuario, l.continente, l.pais, l.estado
FROM usuario u JOIN ubicacion l ON u.id_ubicacion = l.id_ubicacion
"""

USER_DIMENSION_SQL = """
SELECT id_usuario, nombre, edad, rango_edad, tipo_membresia FROM usuario
UNION ALL SELECT 'SYSTEM_DSS', 'Motor de Simulación DSS', 0, 'N/A', 'sistema'
"""

_CALENDAR_SQL = """
cal AS (SELECT DISTINCT fecha FROM fecha
        UNION SELECT CAST(d AS DATE) FROM range(DATE '2025-01-01',
              DATE '2025-07-01' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
"""

ACQUISITION_FACTS_SQL = "WITH " + _CALENDAR_SQL + """
SELECT u.id_usuario,
       COALESCE(c.fecha, (SELECT MIN(fecha) FROM cal)) AS fecha,
       c.fecha IS NULL AS fecha_sustituta,
       l.continente, l.pais, l.estado, 'Agregado' AS tipo_dispositivo, 1 AS usuario_registrado
FROM usuario u JOIN ubicacion l ON u.id_ubicacion = l.id_ubicacion
LEFT JOIN cal c ON CAST(u.created_at AS DATE) = c.fecha
"""

MONTHLY_BASELINE_SQL = _FACTS_SQL + """,
kept AS (SELECT * FROM facts WHERE fecha >= (SELECT MAX(fecha) FROM facts) - INTERVAL 3 MONTH),
monthly AS (SELECT continente, pais, estado, date_trunc('month', fecha) AS mes, COUNT(*) AS n
            FROM kept GROUP BY ALL)
SELECT continente, pais, estado, CAST(COUNT(*) AS INTEGER) AS meses, AVG(n) AS kpi_base
FROM monthly GROUP BY ALL
"""

_BASELINE_TOTALS_SQL = MONTHLY_BASELINE_SQL.replace(
    "AVG(n) AS kpi_base", "AVG(n) AS kpi_base, CAST(SUM(n) AS HUGEINT) AS total")

SCENARIO_PROJECTION_SQL = """
WITH base AS (""" + _BASELINE_TOTALS_SQL + """),
sc AS (SELECT * FROM (VALUES ('Base', 1.00), ('Optimista', 1.15), ('Pesimista', 0.90))
       t(nombre_escenario, factor)),
m AS (SELECT * FROM (VALUES (DATE '2025-02-01', 1), (DATE '2025-03-01', 2),
       (DATE '2025-04-01', 3)) t(fecha, k))
SELECT nombre_escenario, continente, pais, estado, fecha,
       CAST(CAST((2 * total * CAST(ROUND(POW(factor * 100, k)) AS HUGEINT) * 100
                  + meses * CAST(POW(100, k) AS HUGEINT))
                 // (2 * meses * CAST(POW(100, k) AS HUGEINT)) AS DECIMAL(17, 0)) * 0.01
            AS DECIMAL(15,2)) AS kpi_proyectado_valor,
       'SYSTEM_DSS' AS id_usuario, 'Agregado' AS tipo_dispositivo,
       'tasa_crecimiento_simple' AS metodo_proyeccion
FROM base, sc, m
"""
