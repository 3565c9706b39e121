"""Recommendation graph tables: typed nodes with JSON properties and weighted
directed edges between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import hot_keys, lookup_join
from cadenza.operators.keys import dense_index
from cadenza.operators.star import SONG_KEY
from cadenza.session import stored

USER = "usuario"
SONG = "cancion"
USER_PROPS = ["id_usuario", "nombre", "edad", "rango_edad", "tipo_membresia"]
RELATIONS = ["reprodujo", "le_gusta", "no_le_gusta", "descargo", "es_autor"]
JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def song_key(*cols) -> F.Column:
    """A song member's node key: its five attributes as text joined by '|'."""
    return F.array_join(F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]),
                        "|")


def nodes(users: DataFrame, songs: DataFrame) -> DataFrame:
    """(id_nodo, tipo, clave, propiedades) for user and song members."""
    u = users.select(F.lit(USER).alias("tipo"), F.col("id_usuario").alias("clave"),
                     F.to_json(F.struct(*USER_PROPS), JSON_WITH_NULLS).alias("propiedades"))
    s = songs.select(F.lit(SONG).alias("tipo"), song_key(*SONG_KEY).alias("clave"),
                     F.to_json(F.struct(*SONG_KEY), JSON_WITH_NULLS).alias("propiedades"))
    both = u.unionByName(s).dropDuplicates(["tipo", "clave"])
    return dense_index(both, ["tipo", "clave"], "id_nodo", start=1).select(
        "id_nodo", "tipo", "clave", "propiedades")


def edges(facts_with_song: DataFrame, songs: DataFrame, node_table: DataFrame,
          skew_share: float = 0.01) -> DataFrame:
    """Weighted user->song edges (plays, likes, dislikes, downloads) and author->song.

    Facts are first aggregated per (user, song member); one hot song then has one
    row per distinct listener, and its node id is broadcast by ``lookup_join``. A pair's weights
    stay in one row until both node ids are found, and pairs are stored, as they are read twice.
    """
    pairs = (facts_with_song.groupBy("id_usuario", *SONG_KEY)
             .agg(F.count(F.lit(1)).cast("double").alias("reprodujo"),
                  F.sum("dio_like").cast("double").alias("le_gusta"),
                  F.sum("dio_dislike").cast("double").alias("no_le_gusta"),
                  F.sum("descargada").cast("double").alias("descargo")))
    listened = pairs.select(
        F.col("id_usuario").alias("origen_clave"), song_key(*SONG_KEY).alias("destino_clave"),
        "reprodujo", "le_gusta", "no_le_gusta", "descargo")
    authored = songs.select(F.col("id_autor").alias("origen_clave"),
                            song_key(*SONG_KEY).alias("destino_clave"),
                            F.lit(1.0).alias("es_autor")).dropDuplicates(
        ["origen_clave", "destino_clave"])
    linked = stored(listened.unionByName(authored, allowMissingColumns=True), "linked-nodes")
    user_ids = node_table.where(F.col("tipo") == USER).select(
        F.col("clave").alias("origen_clave"), F.col("id_nodo").alias("id_origen"))
    song_ids = node_table.where(F.col("tipo") == SONG).select(
        F.col("clave").alias("destino_clave"), F.col("id_nodo").alias("id_destino"))
    hot = hot_keys(linked, ["origen_clave", "destino_clave"], skew_share)
    with_src = lookup_join(linked, user_ids, "origen_clave", "origen_clave",
                           hot["origen_clave"])
    with_dst = lookup_join(with_src, song_ids, "destino_clave", "destino_clave",
                           hot["destino_clave"])
    return with_dst.where(F.col("id_origen").isNotNull() & F.col("id_destino").isNotNull()
                          ).select(
        "id_origen", "id_destino", "origen_clave", "destino_clave", F.inline(F.array(*[
            F.struct(F.lit(k).alias("tipo_relacion"), F.col(k).alias("peso"))
            for k in RELATIONS]))).where(F.col("peso") > 0)
