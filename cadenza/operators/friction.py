"""Skip-rate anomaly report: which (topic, genre) segments are skipped unusually often.

A fact is a skip when 10 x seconds < 3 x duration (under 30 % played, compared in
integers so it stays exact) or it is a dislike. Segment rates are aggregated with a
partial-then-final aggregate; the Z-score runs over the aggregated segments only
(one row per segment), never over the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CRITICAL = "Críticamente mal alineado "
HIGH_RETENTION = "Alta Retención "
NORMAL = "Normal"
MIN_DEVIATION = 0.0001


def skip_flags(facts_with_song: DataFrame) -> DataFrame:
    """One row per fact with its song's duration and the 0.0/1.0 skip flag."""
    played = F.col("tiempo_reproduccion").cast("long")
    skip = F.when((played * 10 < F.col("duracion").cast("long") * 3)
                  | (F.col("dio_dislike") == 1), 1.0).otherwise(0.0)
    return facts_with_song.select(
        "id_interaccion", "tema", "genero", "duracion", "tiempo_reproduccion",
        F.col("dio_dislike").cast("smallint").alias("dio_dislike"), skip.alias("skip"))


def segment_skip_rates(flags: DataFrame) -> DataFrame:
    return (flags.groupBy("tema", "genero")
            .agg(F.avg("skip").alias("skip_rate"),
                 F.count(F.lit(1)).alias("total_reproducciones")))


def segment_zscores(rates: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Unweighted Z-score of each segment's rate against all segments.

    The window has no partition key on purpose: its input is one row per segment
    (bounded by topics x genres), not the facts.
    """
    everything = Window.partitionBy()
    mean = F.avg("skip_rate").over(everything)
    sd = F.stddev_samp("skip_rate").over(everything)
    sd = F.coalesce(F.when(sd != 0, sd), F.lit(MIN_DEVIATION))
    z = (F.col("skip_rate") - mean) / sd
    status = (F.when(F.col("Z_Score") > threshold, CRITICAL)
              .when(F.col("Z_Score") < -threshold, HIGH_RETENTION).otherwise(NORMAL))
    return (rates.withColumn("Z_Score", z).withColumn("Estatus", status)
            .select("tema", "genero", "skip_rate", "total_reproducciones", "Z_Score", "Estatus"))


def friction_report(facts_with_song: DataFrame) -> DataFrame:
    return segment_zscores(segment_skip_rates(skip_flags(facts_with_song)))


def friction_points(report: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Segments with Z above the threshold (one-sided), worst first, numbered."""
    critical = report.where(F.col("Z_Score") > threshold)
    order = Window.orderBy(F.desc("Z_Score"), "tema", "genero")
    return critical.select(F.row_number().over(order).cast("int").alias("orden"), *report.columns)
