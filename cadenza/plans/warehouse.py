"""Incremental, restart-safe warehouse load on plain Parquet.

Layout under the warehouse root::

    <table>/attempt=<id>/...     rows written by one load attempt
    _log/                        one JSON record per committed load (written last)

A load attempt writes every table into folders of its own and then appends its
commit record to ``_log``; that record names the attempt and the new high-water
mark. Readers only look at committed attempts, so an attempt stopped at any point
is simply ignored, and rerunning recomputes from the committed state. Nothing is
ever overwritten or deleted. Append tables (dimensions, facts, rejects, acquisition
facts) are the union of all committed attempts; replace tables (projections, marts,
audit) are the latest committed attempt that wrote them. A reset is a record, too: it
names the tables that start anew, and readers ignore what was committed before it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from cadenza.operators import keys, star
from cadenza.functions.dates import calendar_attributes
from cadenza.schemas import WAREHOUSE_SCHEMAS
from cadenza.session import stored
from cadenza.sources.tables import SourceTables

APPEND_TABLES = ["dim_ubicacion", "dim_fecha_hora", "dim_usuario", "dim_dispositivo",
                 "dim_cancion", "dim_escenario", "hechos_interacciones",
                 "hechos_data_quality", "hechos_adquisicion"]
REPLACE_TABLES = ["hechos_simulaciones", "auditoria_carga", "dm_rendimiento_contenido",
                  "dm_adquisicion_usuarios", "dm_simulaciones_estrategicas"]
PARTITION_COLUMNS = {"hechos_interacciones": "mes_particion"}
# Events that one task writes as facts when there are more than all cores can take at once.
FACTS_IN_TASK = 1_000_000
LOG_SCHEMA = ("secuencia bigint, intento string, as_of date, max_id bigint, "
              "tablas array<string>, confirmado_en timestamp, ultimo_dia date, "
              "vaciadas array<string>")


class EmptyDimensionError(RuntimeError):
    """A dimension or key map is empty; facts must not be loaded."""


def at_once(*jobs: Callable) -> list:
    """Results of independent Spark jobs, which share the cluster while they run."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(job) for job in jobs]]


class Warehouse:
    """Committed state of a warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list | None = None

    # -- commit log
    def commits(self) -> list:
        """Committed loads, oldest first (read once, refreshed after each commit)."""
        if self._commits is None:
            try:
                log = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/_log")
                self._commits = sorted(log.collect(), key=lambda r: r["secuencia"])
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._commits = []
        return self._commits

    def since_reset(self, table: str) -> list:
        """The commits after the last one that emptied ``table``, that one included."""
        commits = self.commits()
        resets = [i for i, r in enumerate(commits) if table in (r["vaciadas"] or [])]
        return commits[resets[-1]:] if resets else commits

    def _latest(self, column: str):
        values = [r[column] for r in self.since_reset("hechos_interacciones")]
        return max((v for v in values if v is not None), default=None)

    def high_water_mark(self) -> int | None:
        return self._latest("max_id")

    def latest_day(self) -> dt.date | None:
        """The last day with a fact."""
        return self._latest("ultimo_dia")

    def commit(self, attempt: str, as_of: dt.date | None, max_id: int | None, tables: list[str],
               latest_day: dt.date | None = None, emptied: list[str] | None = None):
        seq = len(self.commits()) + 1
        rec = self.spark.createDataFrame(
            [(seq, attempt, as_of, max_id, tables, dt.datetime.now(dt.timezone.utc), latest_day,
              emptied)], LOG_SCHEMA)
        rec.coalesce(1).write.mode("append").json(f"{self.root}/_log")
        self._commits = None

    # -- tables
    def path(self, table: str, attempt: str) -> str:
        return f"{self.root}/{table}/attempt={attempt}"

    def attempts(self, table: str) -> list[str]:
        """Attempts whose rows make up the table now."""
        found = [r["intento"] for r in self.since_reset(table) if table in (r["tablas"] or [])]
        return found[-1:] if table in REPLACE_TABLES else found

    def read(self, table: str, extra_attempt: str | None = None, with_attempt: bool = False
             ) -> DataFrame | None:
        """Committed rows, and those of ``extra_attempt``; None if the table was never written."""
        attempts = self.attempts(table)
        if extra_attempt:
            attempts = ([] if table in REPLACE_TABLES else attempts) + [extra_attempt]
        paths = [self.path(table, a) for a in attempts]
        if not paths:
            return None
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if table in WAREHOUSE_SCHEMAS:
            reader = reader.schema(StructType(
                [*WAREHOUSE_SCHEMAS[table], StructField("attempt", StringType())]))
        rows = reader.parquet(*paths)
        return rows if with_attempt else rows.drop("attempt")

    def write(self, df: DataFrame, table: str, attempt: str):
        """Write rows of one attempt; tables with a declared schema take its types or fail."""
        if table in WAREHOUSE_SCHEMAS:
            df = df.to(WAREHOUSE_SCHEMAS[table])
        w = df.write.mode("errorifexists")
        if table in PARTITION_COLUMNS:
            w = w.partitionBy(PARTITION_COLUMNS[table])
        w.parquet(self.path(table, attempt))

    def create_tables(self, recreate: bool = False) -> list[str]:
        """Create the typed tables that are absent, all of them anew with ``recreate``.

        Returns the names of the tables created; existing ones are left as they are.
        """
        names = [t for t in WAREHOUSE_SCHEMAS if recreate or not self.attempts(t)]
        if names:
            attempt = uuid.uuid4().hex
            at_once(*[lambda t=t: self.write(
                self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[t]), t, attempt) for t in names])
            self.commit(attempt, None, None, names, emptied=names if recreate else None)
        return names

    def reset(self, keep: tuple[str, ...] = ("dim_escenario",)) -> None:
        """Empty the dimensions and fact tables but ``keep``; the next load starts from nothing.

        Keys count from 1 again and no event counts as loaded. Marts stay until the next refresh.
        """
        emptied = [t for t in WAREHOUSE_SCHEMAS if t not in keep]
        self.commit(uuid.uuid4().hex, None, None, [], emptied=emptied)

    def row_counts(self) -> dict[str, int]:
        """Rows of each typed table."""
        found = {t: self.read(t) for t in WAREHOUSE_SCHEMAS}
        counts = at_once(*[lambda df=df: df.count() if df is not None else 0
                           for df in found.values()])
        return dict(zip(found, counts))


@dataclass
class LoadResult:
    warehouse: Warehouse
    attempt: str
    audit: list[tuple[str, int]]
    preconditions: list[tuple[str, int]]


def check_preconditions(counts: list[tuple[str, int]]):
    empty = [n for n, c in counts if c == 0]
    if empty:
        raise EmptyDimensionError(f"empty dimension or key map: {', '.join(empty)}")


# ------------------------------------------------------------- steps of a load

def add_members(wh: Warehouse, src: SourceTables, as_of: dt.date, attempt: str
                ) -> dict[str, DataFrame]:
    """Write the dimension members that the warehouse lacks; return all dimensions."""
    def insert(table: str, members: DataFrame, natural_key: list[str], id_col: str):
        known = wh.read(table)
        new = keys.missing_members(known, members, natural_key)
        if id_col not in natural_key:
            new = keys.with_new_ids(known, new, id_col)
        if table == "dim_fecha_hora":
            new = new.select(id_col, "fecha", *calendar_attributes("fecha"))
        wh.write(new, table, attempt)

    created = dt.datetime.combine(as_of, dt.time())
    members = {
        "dim_ubicacion": (star.location_members(src.ubicacion), star.LOCATION_KEY, "id_ubicacion"),
        "dim_fecha_hora": (star.calendar_days(src.fecha, as_of), ["fecha"], "id_fecha_hora"),
        "dim_usuario": (star.user_members(src.usuario), ["id_usuario"], "id_usuario"),
        "dim_dispositivo": (star.device_members(src.dispositivo), star.DEVICE_KEY,
                            "id_dispositivo"),
        "dim_cancion": (star.song_members(src.cancion, src.usuario).drop("n_canciones_origen"),
                        star.SONG_KEY, "id_cancion"),
        "dim_escenario": (star.scenario_members(wh.spark, created), ["nombre_escenario"],
                          "id_escenario"),
    }
    at_once(*[lambda t=table, m=member: insert(t, *m) for table, member in members.items()])
    return {table: wh.read(table, extra_attempt=attempt) for table in members}


def key_maps(src: SourceTables, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The source keys of every reference with their warehouse keys."""
    natural = star.natural_maps(src.fecha, src.usuario, src.ubicacion, src.cancion,
                                src.dispositivo)
    days = dims["dim_fecha_hora"].select("id_fecha_hora", "fecha")
    return {
        "fecha": natural["fecha"].join(F.broadcast(days), "fecha"),
        "usuario": keys.attach_id(natural["usuario"], dims["dim_ubicacion"], star.LOCATION_KEY,
                                  "id_ubicacion", "id_ubicacion_dim"),
        "cancion": keys.attach_id(natural["cancion"], dims["dim_cancion"], star.SONG_KEY,
                                  "id_cancion", "id_cancion_dim"),
        "dispositivo": keys.attach_id(natural["dispositivo"], dims["dim_dispositivo"],
                                      star.DEVICE_KEY, "id_dispositivo", "id_dispositivo_dim"),
    }


def resolve(events: DataFrame, src: SourceTables, dims: dict[str, DataFrame]) -> DataFrame:
    """Events with the warehouse keys of their references; attributes stay in the dimensions."""
    return star.resolve_with_maps(events, key_maps(src, dims), omit=[
        *star.LOCATION_KEY, *star.SONG_KEY, *star.DEVICE_KEY, "id_cancion_num"])


def write_facts(wh: Warehouse, resolved: DataFrame, attempt: str, events: int) -> None:
    """Write the events with all references as facts, by month.

    Events are written where they are. Each task writes one file a month, so ``events``, their
    number, sets how many tasks there are.
    """
    tasks = max(wh.spark.sparkContext.defaultParallelism, events // FACTS_IN_TASK)
    facts = resolved.where(F.col("tipo_error").isNull()).select(
        "id_interaccion", "id_fecha_hora", "id_usuario",
        F.col("id_cancion_dim").alias("id_cancion"),
        F.col("id_cancion").try_cast("long").alias("id_cancion_origen"),
        F.col("id_ubicacion_dim").alias("id_ubicacion"),
        F.col("id_dispositivo_dim").alias("id_dispositivo"),
        F.coalesce("tiempo_reproduccion", F.lit(0)).alias("tiempo_reproduccion"),
        *[F.coalesce(F.col(c).cast("smallint"), F.lit(0).cast("smallint")).alias(c)
          for c in ["dio_like", "dio_dislike", "descargada"]],
        (F.year("fecha") * 100 + F.month("fecha")).alias("mes_particion"))
    wh.write(facts.coalesce(tasks), "hechos_interacciones", attempt)


def load(spark: SparkSession, src: SourceTables, root: str, as_of: dt.date,
         stop_after: str | None = None) -> LoadResult:
    """Run one incremental load of ``src`` into the warehouse at ``root``.

    ``stop_after`` names a step after which the attempt stops without committing
    (used to exercise restarts).
    """
    wh = Warehouse(spark, root)
    attempt = uuid.uuid4().hex
    after = wh.high_water_mark()

    def stop(step: str):
        if stop_after == step:
            raise InterruptedError(f"load stopped after {step}")

    # 1. dimensions: insert missing members only
    dims = add_members(wh, src, as_of, attempt)
    stop("dimensions")

    # 2. abort when any dimension or key map is empty
    counts = precondition_counts(dims, src)
    check_preconditions(counts)

    # 3. events above the high-water mark -> facts and rejects (one shared plan)
    events = src.interacciones
    if after is not None:
        events = events.where(F.col("id_interaccion") > F.lit(after))
    resolved = resolve(events, src, dims).persist(StorageLevel.MEMORY_AND_DISK)
    device = sentinel_device(dims["dim_dispositivo"])
    try:
        outcome = resolved.groupBy("tipo_error").agg(
            F.count(F.lit(1)).alias("n"), F.max("id_interaccion").alias("last"),
            F.max("fecha").alias("day")).collect()
        total = sum(r["n"] for r in outcome)
        at_once(lambda: write_facts(wh, resolved, attempt, total),
                lambda: write_rejects(wh, resolved, dims["dim_fecha_hora"], as_of, attempt),
                lambda: write_acquisition(wh, src, dims, device, attempt))
    finally:
        resolved.unpersist()
    stop("facts")
    days = [wh.latest_day(), *[r["day"] for r in outcome if r["tipo_error"] is None]]
    latest = max((day for day in days if day), default=None)

    # 4. projections over all loaded facts (replaced on every run), and the audit counts
    written = wh.read("hechos_adquisicion", extra_attempt=attempt, with_attempt=True)
    substituted = at_once(
        lambda: written.where((F.col("attempt") == attempt) & F.col("fecha_sustituta")).count(),
        lambda: write_projections(wh, dims, device, as_of, latest, attempt))[0]
    stop("projections")
    rejects = {r["tipo_error"]: r["n"] for r in outcome if r["tipo_error"]}
    rejected = sum(rejects.values())
    audit = [("leidos", total), ("aceptados", total - rejected), ("rechazados", rejected),
             *[(f"rechazo:{reason}", n) for reason, n in sorted(rejects.items())],
             ("adquisicion_fecha_sustituta", substituted)]
    wh.write(spark.createDataFrame(audit, "metrica string, valor bigint").coalesce(1),
             "auditoria_carga", attempt)
    stop("audit")

    # 5. publish the high-water mark last
    wh.commit(attempt, as_of, max((r["last"] for r in outcome), default=after),
              [*APPEND_TABLES, "hechos_simulaciones", "auditoria_carga"], latest)
    return LoadResult(wh, attempt, audit, counts)


def replay_rejects(spark: SparkSession, src: SourceTables, root: str, as_of: dt.date) -> DataFrame:
    """Resolve all rejected events again, now that the sources may know what they refer to.

    Recovered events are appended to the facts, each of them once however often this is repeated;
    the reject log stays as it is. Returns, for each logged event, its first error
    (``tipo_error``), whether it is recovered, and what is wrong with it now.
    """
    wh = Warehouse(spark, root)
    attempt = uuid.uuid4().hex
    # Only replays add events that were rejected before; they move no high-water mark.
    replays = [r["intento"] for r in wh.since_reset("hechos_interacciones")
               if r["max_id"] is None and "hechos_interacciones" in (r["tablas"] or [])]
    logged = wh.read("hechos_data_quality").select("id_interaccion", "tipo_error")
    dims = add_members(wh, src, as_of, attempt)
    # Stored, because the lookups read them twice and finding them moves all events.
    events = stored(src.interacciones.join(logged, "id_interaccion", "left_semi"),
                    "rejected-events")
    resolved = resolve(events, src, dims).checkpoint()
    recovered = wh.read("hechos_interacciones", with_attempt=True).where(
        F.col("attempt").isin(replays)).select("id_interaccion")
    fresh = resolved.join(recovered, "id_interaccion", "left_anti")
    write_facts(wh, fresh, attempt, events.count())
    days = [wh.latest_day(), fresh.where("tipo_error is null").agg(F.max("fecha")).first()[0]]
    wh.commit(attempt, as_of, None, [*dims, "hechos_interacciones"],
              max((day for day in days if day), default=None))
    now = resolved.select("id_interaccion", F.col("tipo_error").alias("tipo_error_actual"))
    return logged.join(now, "id_interaccion").select(
        "id_interaccion", "tipo_error", F.col("tipo_error_actual").isNull().alias("recuperado"),
        "tipo_error_actual")


def sentinel_device(devices: DataFrame):
    """Key of the device that stands for all devices together."""
    same = [F.col(c) == value for c, value in zip(star.DEVICE_KEY, star.SENTINEL_DEVICE)]
    return devices.where(same[0] & same[1] & same[2]).select("id_dispositivo").first()[0]


def write_rejects(wh: Warehouse, resolved: DataFrame, calendar: DataFrame, as_of: dt.date,
                  attempt: str) -> None:
    load_day = calendar.where(F.col("fecha") == F.lit(as_of)).select("id_fecha_hora").first()[0]
    rejects = star.reject_rows(resolved, as_of)
    wh.write(rejects.select(
        F.col("id_interaccion").alias("id_log"), F.lit(load_day).alias("id_fecha_hora"),
        "entidad_afectada", "tipo_error", "detalle_error", "severidad", "id_interaccion"),
        "hechos_data_quality", attempt)


def write_acquisition(wh: Warehouse, src: SourceTables, dims: dict[str, DataFrame], device: int,
                      attempt: str) -> None:
    """One sign-up fact for each located user who has none yet."""
    known = wh.read("hechos_adquisicion")
    days = dims["dim_fecha_hora"].select("id_fecha_hora", "fecha")
    signups = star.acquisition_facts(src.usuario, src.ubicacion, days, already=known)
    located = keys.attach_id(signups.join(F.broadcast(days), "fecha"), dims["dim_ubicacion"],
                             star.LOCATION_KEY, "id_ubicacion")
    wh.write(keys.with_new_ids(known, located.select(
        "id_fecha_hora", "id_usuario", "id_ubicacion", F.lit(device).alias("id_dispositivo"),
        "usuario_registrado", "fecha_sustituta"), "id_adquisicion"), "hechos_adquisicion", attempt)


def write_projections(wh: Warehouse, dims: dict[str, DataFrame], device: int, as_of: dt.date,
                      latest: dt.date | None, attempt: str, months: int = 3) -> None:
    """Scenario projections; only facts of the last ``months`` before ``latest`` are read.

    Facts are counted per day and location key before the small dimensions join them.
    """
    days = F.broadcast(dims["dim_fecha_hora"].select("id_fecha_hora", "fecha"))
    first_day = F.add_months(F.lit(latest).cast("date"), -months)
    recent = wh.read("hechos_interacciones", extra_attempt=attempt).where(
        F.col("mes_particion") >= F.year(first_day) * 100 + F.month(first_day))
    daily = recent.groupBy("id_fecha_hora", "id_ubicacion").agg(
        F.count(F.lit(1)).alias("n")).join(days, "id_fecha_hora").join(
        dims["dim_ubicacion"], "id_ubicacion")
    projected = star.scenario_projection(
        star.monthly_baseline(daily, months, latest), as_of, months)
    rows = keys.attach_id(projected.join(days, "fecha"), dims["dim_ubicacion"],
                          star.LOCATION_KEY, "id_ubicacion").join(
        F.broadcast(dims["dim_escenario"].select("id_escenario", "nombre_escenario")),
        "nombre_escenario")
    wh.write(keys.with_new_ids(None, rows.select(
        "id_escenario", "id_ubicacion", "id_fecha_hora", "id_usuario",
        F.lit(device).alias("id_dispositivo"), "kpi_proyectado_valor", "metodo_proyeccion"),
        "id_simulacion"), "hechos_simulaciones", attempt)


def precondition_counts(dims: dict[str, DataFrame], src: SourceTables) -> list[tuple[str, int]]:
    """Row counts of every dimension and key map."""
    maps = star.natural_maps(src.fecha, src.usuario, src.ubicacion, src.cancion, src.dispositivo)
    named = {**dims, **{f"map_{name}": maps[name]
                        for name in ("fecha", "dispositivo", "cancion", "usuario")}}
    return list(zip(named, at_once(*[df.count for df in named.values()])))


def facts_view(wh: Warehouse, attempt: str | None = None) -> DataFrame:
    """Facts with natural attributes; those of one load only if ``attempt`` is given."""
    facts = wh.read("hechos_interacciones", with_attempt=True)
    if attempt:
        facts = facts.where(F.col("attempt") == attempt)
    cal = wh.read("dim_fecha_hora").select("id_fecha_hora", "fecha")
    return facts.join(F.broadcast(cal), "id_fecha_hora").join(
        wh.read("dim_ubicacion"), "id_ubicacion").join(
        wh.read("dim_dispositivo"), "id_dispositivo").select(*star.FACT_COLUMNS)


def keyed_facts(wh: Warehouse) -> DataFrame:
    """All facts with their warehouse keys, attributes and the number of the load (``carga``).

    Users are by far the largest dimension, so they are joined while the facts are narrow.
    """
    loads = F.array(*[F.lit(a) for a in wh.attempts("hechos_interacciones")])
    return wh.read("hechos_interacciones", with_attempt=True).withColumn(
        "carga", F.array_position(loads, F.col("attempt")).cast("int")).join(
        F.broadcast(wh.read("dim_fecha_hora").select("id_fecha_hora", "fecha")), "id_fecha_hora"
    ).join(wh.read("dim_usuario").select("id_usuario", "nombre", "tipo_membresia"), "id_usuario"
           ).join(wh.read("dim_ubicacion"), "id_ubicacion").join(
        wh.read("dim_dispositivo"), "id_dispositivo")
