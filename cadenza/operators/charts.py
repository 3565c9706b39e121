"""Song charts by country, and days on which a country's use departs from its usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days that a day is compared with, and the deviation that a level without any is given.
HISTORY_DAYS = 28
LEAST_DEVIATION = 0.0001


def monthly_charts(plays: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` songs of each country and month, with their run on the chart.

    ``plays`` has one count ``reproducciones`` per (pais, mes, id_cancion), with the first day of
    the month as ``mes``. Ties go to the smaller song id. A month without a chart ends every run.
    """
    chart = Window.partitionBy("pais", "mes").orderBy(F.desc("reproducciones"), "id_cancion")
    charted = plays.withColumn("posicion", F.row_number().over(chart)).where(
        F.col("posicion") <= top)
    song = Window.partitionBy("pais", "id_cancion").orderBy("mes")
    # Months in a row minus their number in the song's history stay the same within a run.
    month = F.year("mes") * 12 + F.month("mes")
    numbered = charted.withColumn("racha", month - F.row_number().over(song))
    run = Window.partitionBy("pais", "id_cancion", "racha").orderBy("mes")
    return numbered.select(
        "pais", "mes", "posicion", "id_cancion", "reproducciones",
        F.lag("posicion").over(run).alias("posicion_anterior"),
        F.row_number().over(run).alias("meses_seguidos"))


def unusual_days(daily: DataFrame, limit: float = 2.0) -> DataFrame:
    """Every country's days with their deviation from the ``HISTORY_DAYS`` before.

    ``daily`` has one count ``eventos`` per (pais, fecha); missing days count as 0. The calendar
    spans all countries, and its first ``HISTORY_DAYS`` days have no history to compare with.
    """
    first, last = (F.lit(day).cast("date") for day in daily.agg(F.min("fecha"), F.max("fecha")).first())
    days = daily.select("pais").distinct().select(
        "pais", first.alias("first"), F.explode(F.sequence(first, last)).alias("fecha"))
    filled = days.join(daily, ["pais", "fecha"], "left").withColumn(
        "eventos", F.coalesce("eventos", F.lit(0).cast("long")))
    before = Window.partitionBy("pais").orderBy("fecha").rowsBetween(-HISTORY_DAYS, -1)
    n = HISTORY_DAYS
    total, squares = F.sum("eventos").over(before), F.sum(
        (F.col("eventos") * F.col("eventos")).cast("decimal(38,0)")).over(before)
    # Whole numbers up to the root, so that a level without deviation gives exactly 0.
    spread = (squares * n - total.cast("decimal(19,0)") * total).cast("double")
    scored = filled.select(
        "pais", "first", "fecha", "eventos", (total / n).alias("media"),
        F.sqrt(spread / (n * (n - 1))).alias("desviacion")).where(
        F.date_diff("fecha", "first") >= n)
    divisor = F.when(F.col("desviacion") == 0, LEAST_DEVIATION).otherwise(F.col("desviacion"))
    return scored.withColumn("Z_Score", (F.col("eventos") - F.col("media")) / divisor).select(
        "pais", "fecha", "eventos", "media", "desviacion", "Z_Score",
        (F.abs("Z_Score") > limit).alias("anomalia"))
