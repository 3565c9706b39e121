"""Raw telemetry as a stream into the event store.

Each micro-batch is validated once; valid payloads become event rows, new time rows
and new device rows, invalid ones go to the quarantine. Every output is written
under a ``batch_id=<n>`` partition with dynamic partition overwrite, so a batch that
is replayed after a restart replaces exactly its own rows: with the checkpointed
source offsets this gives each row exactly once. "Insert if absent" compares against
the existing table and the partitions of earlier batches only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cadenza.operators import keys, telemetry
from cadenza.schemas import SOURCE_SCHEMAS

BATCH_SHIFT = 36  # event id = batch_id * 2^36 + position within the batch


def _earlier(spark: SparkSession, path: str, batch_id: int, id_col: str) -> DataFrame | None:
    """Ids written by earlier batches; None before the first. A batch may have written no row."""
    try:
        return spark.read.schema(f"{id_col} bigint, batch_id bigint").parquet(path).where(
            F.col("batch_id") < batch_id)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write
       .mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").parquet(path))


class TelemetryIngest:
    """foreachBatch handler writing under ``out_root``."""

    def __init__(self, out_root: str, existing_times: DataFrame | None = None,
                 existing_devices: DataFrame | None = None):
        self.root = out_root.rstrip("/")
        self.existing_times = existing_times
        self.existing_devices = existing_devices

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One file is one task to read; parsing takes far longer and is spread over the cluster.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        parsed = telemetry.parse_bodies(batch.repartition(tasks)).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            _write(parsed.where(F.col("motivo").isNotNull())
                   .select("recibido_en", "cuerpo", "motivo"), self.path("cuarentena"), batch_id)
            valid = parsed.where(F.col("motivo").isNull()).select(
                "recibido_en", *telemetry.REQUIRED, *telemetry.CONTEXT, "segundos_escuchados")
            rows = telemetry.event_rows(valid)
            numbered = keys.dense_index(rows, ["recibido_en", "id_usuario", "id_cancion",
                                               "tipo_evento", "id_dispositivo"], "_pos")
            events = numbered.select(
                (F.lit(batch_id).cast("long") * F.lit(1 << BATCH_SHIFT) + F.col("_pos"))
                .alias("id_interaccion"), *[c for c in rows.columns])
            _write(events, self.path("eventos"), batch_id)

            stored = T.StructType([*events.schema.fields, T.StructField("batch_id", T.LongType())])
            written = spark.read.schema(stored).parquet(self.path("eventos")).where(
                F.col("batch_id") == batch_id)
            times = (written.groupBy("id_fecha").agg(F.min("recibido_en").alias("t"))
                     .select("id_fecha", F.to_date("t").alias("fecha"),
                             F.date_format("t", "HH:mm:ss.SSSSSS").alias("hora"),
                             F.dayofmonth("t").alias("dia"), F.month("t").alias("mes"),
                             F.year("t").alias("anio")))
            for known in (self.existing_times,
                          _earlier(spark, self.path("fecha"), batch_id, "id_fecha")):
                if known is not None:
                    times = times.join(known.select("id_fecha"), "id_fecha", "left_anti")
            _write(times, self.path("fecha"), batch_id)

            devices = written.select("id_dispositivo", "tipo_dispositivo", "sistema_operativo",
                                     "idioma_dispositivo", "tipo_conexion"
                                     ).dropDuplicates(["id_dispositivo"])
            for known in (self.existing_devices,
                          _earlier(spark, self.path("dispositivo"), batch_id,
                                   "id_dispositivo")):
                if known is not None:
                    devices = devices.join(known.select("id_dispositivo"), "id_dispositivo",
                                           "left_anti")
            _write(devices, self.path("dispositivo"), batch_id)
        finally:
            parsed.unpersist()


def run_ingest(spark: SparkSession, source_path: str, out_root: str, checkpoint: str,
               existing_times: DataFrame | None = None,
               existing_devices: DataFrame | None = None,
               max_files_per_trigger: int | None = None) -> None:
    """Process everything available in ``source_path`` and stop (restartable)."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["telemetria"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    handler = TelemetryIngest(out_root, existing_times, existing_devices)
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingested_events(spark: SparkSession, out_root: str) -> DataFrame:
    """The event rows written so far, with their device context."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/eventos").drop("batch_id")
