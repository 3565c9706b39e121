"""Star-schema building blocks: dimension members, key maps, fact resolution, the
reject log, acquisition facts, the monthly baseline and scenario projections.

All functions take and return DataFrames. Dimensions are keyed by their natural
attributes; surrogate ids are assigned by ``keys.with_new_ids`` when a load writes
them. Facts keep the source event id as their key, so no global numbering is needed
for the largest table.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import calendar_attributes
from cadenza.functions.text import packed_id, unpacked_id
from cadenza.operators.joins import hot_keys, paired_lookup
from cadenza.operators.keys import attach_id

SENTINEL_USER = ("SYSTEM_DSS", "Motor de Simulación DSS", 0, "N/A", "sistema")
SENTINEL_DEVICE = ("Agregado", "N/A", "N/A")
# Growth scenarios: name, monthly growth factor, description.
SCENARIOS = [
    ("Base", Decimal("1.00"), "Tendencia actual sin cambios"),
    ("Optimista", Decimal("1.15"), "Crecimiento acelerado de la base de usuarios"),
    ("Pesimista", Decimal("0.90"), "Contracción de la actividad"),
]
PROJECTION_METHOD = "tasa_crecimiento_simple"
REJECT_ENTITY = "hechos_interacciones"
REJECT_SEVERITY = 3
# Rejection reasons, in the order references are checked.
REJECT_REASONS = ["fecha_no_encontrada", "usuario_no_encontrado", "cancion_no_encontrada",
                  "ubicacion_no_encontrada", "dispositivo_no_encontrado"]
LOCATION_KEY = ["continente", "pais", "estado"]
DEVICE_KEY = ["tipo_dispositivo", "sistema_operativo", "idioma_dispositivo"]
SONG_KEY = ["id_autor", "duracion", "idioma", "genero", "tema"]


# ---------------------------------------------------------------- dimensions

def location_members(ubicacion: DataFrame) -> DataFrame:
    """Distinct (continente, pais, estado); exact comparison, nulls equal."""
    return ubicacion.select(*LOCATION_KEY).dropDuplicates(LOCATION_KEY)


def calendar_days(fecha: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Every source event day plus each day from as_of to as_of + ``months`` months."""
    spark = fecha.sparkSession
    horizon = spark.range(1).select(F.explode(F.sequence(
        F.lit(as_of), F.add_months(F.lit(as_of), months))).alias("fecha"))
    return fecha.select("fecha").where(F.col("fecha").isNotNull()).unionByName(horizon).distinct()


def with_calendar_attributes(days: DataFrame) -> DataFrame:
    return days.select("*", *calendar_attributes("fecha"))


def user_members(usuario: DataFrame) -> DataFrame:
    """Source users as stored (one per id, the earliest created wins) plus the sentinel.

    A source user with the sentinel's id takes its place.
    """
    columns = ["id_usuario", "nombre", "edad", "rango_edad", "tipo_membresia"]
    known = usuario.select(*columns, "created_at", F.lit(0).alias("rank"))
    sentinel = usuario.sparkSession.createDataFrame([(*SENTINEL_USER, None, 1)], known.schema)
    return known.unionByName(sentinel).groupBy("id_usuario").agg(
        F.min_by(F.struct(*columns[1:]), F.struct("rank", "created_at", "nombre")).alias("v")
    ).select("id_usuario", "v.*")


def device_members(dispositivo: DataFrame) -> DataFrame:
    """Distinct (type, OS, locale), nulls equal, plus the aggregate sentinel device."""
    spark = dispositivo.sparkSession
    members = dispositivo.select(*DEVICE_KEY)
    sentinel = spark.createDataFrame([SENTINEL_DEVICE], members.schema)
    return members.unionByName(sentinel).dropDuplicates(DEVICE_KEY)


def songs_with_author(cancion: DataFrame, usuario: DataFrame) -> DataFrame:
    """Songs whose author is a known user (semi join; others are left out silently)."""
    return cancion.join(usuario.select(F.col("id_usuario").alias("id_autor")), "id_autor",
                        "left_semi")


def song_members(cancion: DataFrame, usuario: DataFrame) -> DataFrame:
    """Distinct song attribute tuples of songs with a known author, with source counts."""
    return (songs_with_author(cancion, usuario)
            .groupBy(*SONG_KEY).agg(F.count(F.lit(1)).alias("n_canciones_origen")))


def scenario_members(spark: SparkSession, created: dt.datetime) -> DataFrame:
    rows = [(name, desc, created) for name, _, desc in SCENARIOS]
    return spark.createDataFrame(
        rows, "nombre_escenario string, descripcion string, fecha_creacion timestamp_ntz")


# ---------------------------------------------------------------- key maps

def date_key_map(fecha: DataFrame) -> DataFrame:
    """Per-second source time id -> calendar day."""
    return fecha.select("id_fecha", "fecha").where(F.col("fecha").isNotNull())


def device_key_map(dispositivo: DataFrame) -> DataFrame:
    """Source device id -> (type, OS, locale); rows with a null attribute never match."""
    return (dispositivo.where(F.col("tipo_dispositivo").isNotNull()
                              & F.col("sistema_operativo").isNotNull()
                              & F.col("idioma_dispositivo").isNotNull())
            .select(F.col("id_dispositivo").alias("id_dispositivo_origen"), *DEVICE_KEY))


def song_key_map(cancion: DataFrame, usuario: DataFrame) -> DataFrame:
    """Source song id as decimal text -> song attributes (known authors only)."""
    return (songs_with_author(cancion, usuario)
            .select(F.col("id_cancion").cast("string").alias("id_cancion_origen"), *SONG_KEY))


def user_key_map(usuario: DataFrame, ubicacion: DataFrame) -> DataFrame:
    """Source user -> location triple of the user's current location id."""
    return (usuario.select("id_usuario", "id_ubicacion")
            .join(ubicacion.select("id_ubicacion", *LOCATION_KEY), "id_ubicacion")
            .select("id_usuario", *LOCATION_KEY))


# ---------------------------------------------------------------- fact resolution

def natural_maps(fecha: DataFrame, usuario: DataFrame, ubicacion: DataFrame,
                 cancion: DataFrame, dispositivo: DataFrame) -> dict[str, DataFrame]:
    """The four key maps in the shape ``resolve_with_maps`` expects."""
    smap = song_key_map(cancion, usuario)
    return {
        "fecha": date_key_map(fecha),
        "usuario": user_key_map(usuario, ubicacion),
        "cancion": smap.select("id_cancion_origen",
                               F.col("id_cancion_origen").cast("long").alias("id_cancion_num"),
                               *SONG_KEY),
        "dispositivo": device_key_map(dispositivo),
    }


def resolve_with_maps(events: DataFrame, maps: dict[str, DataFrame],
                      skew_share: float = 0.01, omit: list[str] | None = None) -> DataFrame:
    """Left-join every event to the four key maps, keeping misses.

    Adds the maps' columns plus ``tipo_error`` (null when all five references
    resolve, else the first failure). Two maps at a time are joined by ``paired_lookup``, which
    also handles hot and null keys, so events move between tasks twice; the hot lists come from
    one pass over the event keys. Columns of the first two maps travel with each event to the
    others: ``omit`` lists those that nobody reads. User ids travel in a shorter form.
    """
    ev = events.select("id_interaccion", "id_fecha", "id_dispositivo", "id_usuario",
                       "id_cancion", "tiempo_reproduccion", "dio_like", "dio_dislike",
                       "descargada")
    hot = hot_keys(ev, ["id_fecha", "id_usuario", "id_cancion", "id_dispositivo"], skew_share)

    def lookup(name: str, map_key: str, ev_key: str) -> tuple:
        found = F.col("continente").isNotNull() if name == "usuario" else F.lit(True)
        m = maps[name].withColumn(f"_{name}", found).drop(*(omit or []))
        values = [F.lit(value).cast(ev.schema[ev_key].dataType) for value in hot[ev_key]]
        if name == "usuario":
            m = m.withColumn(map_key, packed_id(map_key))
            values = [packed_id(value) for value in values]
        return m, map_key, ev_key, values

    reason = {name: F.lit(i).cast("tinyint") for i, name in enumerate(
        ["fecha", "usuario", "cancion", "ubicacion", "dispositivo"])}
    # One small number for all misses so far: the position of the first reason.
    r = paired_lookup(ev.withColumn("id_usuario", packed_id("id_usuario")),
                      lookup("fecha", "id_fecha", "id_fecha"),
                      lookup("dispositivo", "id_dispositivo_origen", "id_dispositivo"),
                      "id_interaccion")
    r = r.withColumn("_miss", F.when(F.col("_fecha").isNull(), reason["fecha"]).when(
        F.col("_dispositivo").isNull(), reason["dispositivo"])).drop("_fecha", "_dispositivo")
    r = paired_lookup(r, lookup("usuario", "id_usuario", "id_usuario"),
                      lookup("cancion", "id_cancion_origen", "id_cancion"), "id_interaccion")
    miss = F.least("_miss", F.when(F.col("_usuario").isNull(), reason["usuario"]),
                   F.when(~F.col("_usuario"), reason["ubicacion"]),
                   F.when(F.col("_cancion").isNull(), reason["cancion"]))
    reasons = F.array(*[F.lit(text) for text in REJECT_REASONS])
    return r.withColumn("id_usuario", unpacked_id("id_usuario")).withColumn(
        "tipo_error", F.get(reasons, miss.cast("int"))).drop("_miss", "_usuario", "_cancion")


def resolve_events(events: DataFrame, fecha: DataFrame, usuario: DataFrame,
                   ubicacion: DataFrame, cancion: DataFrame, dispositivo: DataFrame,
                   skew_share: float = 0.01) -> DataFrame:
    """Resolve events against maps built from the source tables."""
    return resolve_with_maps(events, natural_maps(fecha, usuario, ubicacion, cancion,
                                                  dispositivo), skew_share)


def _flag(c: str):
    return F.coalesce(F.col(c).cast("smallint"), F.lit(0).cast("smallint"))


FACT_COLUMNS = ["id_interaccion", "fecha", "id_usuario", "continente", "pais", "estado",
                "id_cancion_origen", "tipo_dispositivo", "sistema_operativo",
                "idioma_dispositivo", "tiempo_reproduccion", "dio_like", "dio_dislike",
                "descargada"]


def accepted_facts(resolved: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Fully resolved events in fact form (flags as 0/1, null seconds as 0)."""
    return (resolved.where(F.col("tipo_error").isNull())
            .select("id_interaccion", "fecha", "id_usuario", *LOCATION_KEY,
                    F.col("id_cancion_num").alias("id_cancion_origen"), *DEVICE_KEY,
                    F.coalesce(F.col("tiempo_reproduccion"), F.lit(0)).alias("tiempo_reproduccion"),
                    _flag("dio_like").alias("dio_like"), _flag("dio_dislike").alias("dio_dislike"),
                    _flag("descargada").alias("descargada"), *(extra or [])))


def _txt(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def reject_rows(resolved: DataFrame, as_of: dt.date) -> DataFrame:
    """One reject-log row per event with an unresolved reference."""
    detail = F.format_string("id=%s f=%s u=%s c=%s d=%s", _txt("id_interaccion"),
                             _txt("id_fecha"), _txt("id_usuario"), _txt("id_cancion"),
                             _txt("id_dispositivo"))
    return (resolved.where(F.col("tipo_error").isNotNull())
            .select("id_interaccion", F.lit(as_of).alias("fecha_log"),
                    F.lit(REJECT_ENTITY).alias("entidad_afectada"), "tipo_error",
                    detail.alias("detalle_error"),
                    F.lit(REJECT_SEVERITY).cast("int").alias("severidad")))


def interaction_facts(src, skew_share: float = 0.01) -> DataFrame:
    """Accepted facts straight from the source tables (``src`` is a SourceTables)."""
    resolved = resolve_events(src.interacciones, src.fecha, src.usuario, src.ubicacion,
                              src.cancion, src.dispositivo, skew_share)
    return accepted_facts(resolved)


def facts_with_song(src, skew_share: float = 0.01) -> DataFrame:
    """Accepted facts plus their song's five attributes."""
    resolved = resolve_events(src.interacciones, src.fecha, src.usuario, src.ubicacion,
                              src.cancion, src.dispositivo, skew_share)
    return accepted_facts(resolved, extra=SONG_KEY)


def representative_songs(cancion: DataFrame, usuario: DataFrame) -> DataFrame:
    """Every source song with a known author and the smallest id among its identical ones."""
    songs = songs_with_author(cancion, usuario)
    members = songs.groupBy(*SONG_KEY).agg(F.min("id_cancion").alias("id_cancion"))
    return attach_id(songs.withColumnRenamed("id_cancion", "id_cancion_origen"), members, SONG_KEY,
                     "id_cancion").select("id_cancion_origen", "id_cancion")


def event_flags(events: DataFrame) -> DataFrame:
    """Flags derived from the event type (exact text) next to the stored booleans."""
    def derived(value):
        return F.coalesce((F.col("tipo_evento") == value).cast("smallint"),
                          F.lit(0).cast("smallint"))
    out = events.select(
        "id_interaccion", "tipo_evento",
        derived("like").alias("like_derivado"), derived("dislike").alias("dislike_derivado"),
        derived("descarga").alias("descarga_derivada"),
        _flag("dio_like").alias("dio_like"), _flag("dio_dislike").alias("dio_dislike"),
        _flag("descargada").alias("descargada"),
        F.coalesce(F.col("tiempo_reproduccion"), F.lit(0)).alias("tiempo_reproduccion"))
    consistent = ((F.col("like_derivado") == F.col("dio_like"))
                  & (F.col("dislike_derivado") == F.col("dio_dislike"))
                  & (F.col("descarga_derivada") == F.col("descargada")))
    return out.withColumn("consistente", consistent).select(
        "id_interaccion", "tipo_evento", "like_derivado", "dislike_derivado",
        "descarga_derivada", "dio_like", "dio_dislike", "descargada", "consistente",
        "tiempo_reproduccion")


# ---------------------------------------------------------------- acquisition

def acquisition_facts(usuario: DataFrame, ubicacion: DataFrame, calendar: DataFrame,
                      already: DataFrame | None = None) -> DataFrame:
    """One sign-up fact per located user without one yet.

    The fact is dated by the day of ``created_at`` when that day is in the calendar,
    else by the earliest calendar day (``fecha_sustituta`` true). The calendar has
    one row per day.
    """
    users = usuario.select("id_usuario", "created_at", "id_ubicacion")
    if already is not None:
        users = users.join(already.select("id_usuario"), "id_usuario", "left_anti")
    located = users.join(ubicacion.select("id_ubicacion", *LOCATION_KEY), "id_ubicacion")
    days = calendar.select(F.col("fecha").alias("_dia")).distinct()
    earliest = days.agg(F.min("_dia")).collect()[0][0]
    signup_day = F.to_date("created_at")
    joined = located.join(days, signup_day == F.col("_dia"), "left")
    return joined.select(
        "id_usuario",
        F.coalesce(F.col("_dia"), F.lit(earliest)).alias("fecha"),
        F.col("_dia").isNull().alias("fecha_sustituta"),
        *LOCATION_KEY,
        F.lit(SENTINEL_DEVICE[0]).alias("tipo_dispositivo"),
        F.lit(1).alias("usuario_registrado"))


# ---------------------------------------------------------------- projections

def daily_counts(facts: DataFrame) -> DataFrame:
    """Facts per location and day (``n``): a small table that stands for them in projections."""
    return facts.groupBy(*LOCATION_KEY, "fecha").agg(F.count(F.lit(1)).alias("n")).checkpoint()


def monthly_baseline(daily: DataFrame, months: int = 3, latest: dt.date | None = None) -> DataFrame:
    """Mean monthly fact count per location since (latest fact day - ``months``).

    ``daily`` has counts ``n`` per location and day; ``latest`` is its last day if known.
    """
    if latest is None:
        latest = daily.agg(F.max("fecha")).first()[0]
    start = F.add_months(F.lit(latest).cast("date"), -months)
    monthly = (daily.where(F.col("fecha") >= start)
               .groupBy(*LOCATION_KEY, F.trunc("fecha", "month").alias("mes"))
               .agg(F.sum("n").alias("n")))
    return (monthly.groupBy(*LOCATION_KEY)
            .agg(F.count(F.lit(1)).cast("int").alias("meses"),
                 F.avg("n").alias("kpi_base"),
                 F.sum("n").alias("total_eventos")))


def next_month_starts(as_of: dt.date, n: int) -> list[dt.date]:
    """The first ``n`` first-of-month days strictly after ``as_of``."""
    out, y, m = [], as_of.year, as_of.month
    for _ in range(n):
        m += 1
        if m > 12:
            y, m = y + 1, 1
        out.append(dt.date(y, m, 1))
    return out


def scenario_projection(baseline: DataFrame, as_of: dt.date, months: int = 3) -> DataFrame:
    """Each location's monthly activity projected ``months`` ahead per scenario.

    Value = round(kpi_base x factor^k, 2) in exact decimal arithmetic, with k the
    month distance from as_of. The (scenario, month, factor^k) grid has
    3 x ``months`` rows and is attached to each location by ``explode`` of a literal.
    """
    if months > 6:
        raise ValueError("projections are limited to the six-month calendar horizon")
    grid = []
    for name, factor, _ in SCENARIOS:
        for day in next_month_starts(as_of, months):
            k = 12 * (day.year - as_of.year) + (day.month - as_of.month)
            grid.append(F.struct(F.lit(name).alias("nombre_escenario"),
                                 F.lit(day).alias("fecha"),
                                 F.lit(factor ** k).cast("decimal(20,12)").alias("potencia")))
    exploded = baseline.select("*", F.explode(F.array(*grid)).alias("g")).select("*", "g.*")
    numerator = (F.col("total_eventos").cast("decimal(15,0)") * F.col("potencia")
                 ).cast("decimal(38,18)")
    value = F.round(numerator / F.col("meses").cast("decimal(2,0)"), 2).cast("decimal(15,2)")
    return exploded.select(
        "nombre_escenario", *LOCATION_KEY, "fecha", value.alias("kpi_proyectado_valor"),
        F.lit(SENTINEL_USER[0]).alias("id_usuario"),
        F.lit(SENTINEL_DEVICE[0]).alias("tipo_dispositivo"),
        F.lit(PROJECTION_METHOD).alias("metodo_proyeccion"))
