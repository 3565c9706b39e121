"""Data-quality jobs over the source tables of one folder, and approximate
distinct listeners for large histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import quality, star
from cadenza.sources.tables import SourceTables

TABLES = ["interacciones", "fecha", "dispositivo", "usuario", "cancion", "ubicacion"]
# Base-2 logarithm of the sketch's registers: small groups are counted exactly, and the error of
# large ones stays near 1 %.
LISTENER_LG_K = 14


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    src = SourceTables(spark, base_dir)
    return {t: getattr(src, t) for t in TABLES}


def column_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_rule_violations(_tables(spark, base_dir))


def key_uniqueness_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.key_uniqueness_violations(_tables(spark, base_dir))


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_references(_tables(spark, base_dir))


def approx_distinct_listeners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct listeners per song member and month (mergeable sketches,
    so the estimate does not depend on partitioning)."""
    facts = star.facts_with_song(SourceTables(spark, base_dir))
    return (facts.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
                          *star.SONG_KEY)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_usuario", LISTENER_LG_K)).alias("oyentes")))
