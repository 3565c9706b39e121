"""Recommendation graph jobs over one table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import graph, recommend, star
from cadenza.session import work_dir
from cadenza.sources.tables import SourceTables


def _nodes(src: SourceTables) -> DataFrame:
    return graph.nodes(star.user_members(src.usuario), star.song_members(src.cancion, src.usuario))


def graph_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _nodes(SourceTables(spark, base_dir))


def graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    src = SourceTables(spark, base_dir)
    node_table = _nodes(src).checkpoint(eager=True)
    return graph.edges(star.facts_with_song(src), star.song_members(src.cancion, src.usuario),
                       node_table)


def song_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten songs for each user that they have not heard, liked by users who share their likes."""
    work_dir(spark)
    src = SourceTables(spark, base_dir)
    songs = star.representative_songs(src.cancion, src.usuario)
    taste = star.interaction_facts(src).groupBy("id_usuario", "id_cancion_origen").agg(
        F.max("dio_like").alias("liked")).join(songs, "id_cancion_origen").groupBy(
        F.col("id_usuario").alias("user"), F.col("id_cancion").alias("song")).agg(
        (F.max("liked") == 1).alias("liked")).checkpoint()
    return recommend.recommend(taste).select(
        F.col("user").alias("id_usuario"), F.col("place").alias("posicion"),
        F.col("song").alias("id_cancion"), F.col("score").alias("puntaje"))
