"""Text objects stored as an object table (key, bytes) and the lyric fetch.

An object table has one row per object key with its raw bytes; the files of a
bucket listed with Spark's ``binaryFile`` source have the same shape. Bytes are
decoded on the JVM: invalid UTF-8 is detected with ``is_valid_utf8`` rather than
by decoding in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import has_text, strip_leading_slashes, strip_ws

LYRICS_PREFIX = "letras/"
CORPUS_PREFIX = "entrenamiento/"


def decoded(objects: DataFrame) -> DataFrame:
    """Objects whose bytes are valid UTF-8 and hold a non-white-space character,
    with ``texto`` = the decoded text."""
    text = F.col("contenido").cast("string")
    return (objects.where(F.is_valid_utf8(text) & has_text(text))
            .withColumn("texto", text))


def lyric_objects(objects: DataFrame) -> DataFrame:
    """Readable, non-blank objects under the lyrics prefix: (ruta, texto)."""
    return decoded(objects.where(F.col("ruta").startswith(LYRICS_PREFIX))).select("ruta", "texto")


def corpus_objects(objects: DataFrame) -> DataFrame:
    """Readable, non-blank labelled training texts."""
    return decoded(objects.where(F.col("ruta").startswith(CORPUS_PREFIX))).select(
        "ruta", "texto", "genero_etiqueta", "tema_etiqueta", "idioma_etiqueta")


def clean_object_key(c) -> F.Column:
    """A manifest path as an object key: white space and leading slashes removed."""
    return strip_leading_slashes(strip_ws(c))


def fetch_lyrics(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """(fila, ruta, texto) for manifest rows whose lyric object exists and is readable.

    The join is on the exact, case-sensitive key; repeated manifest rows each get a row.
    """
    wanted = (manifest.select("fila", clean_object_key("ruta_letra").alias("ruta"))
              .where(F.col("ruta").isNotNull() & (F.length("ruta") > 0)))
    texts = decoded(objects.select("ruta", "contenido")).select("ruta", "texto")
    return wanted.join(texts, "ruta").select("fila", "ruta", "texto")


def read_binary_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """An object table from files under ``root``: (ruta relative to root, contenido)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    prefix = root.rstrip("/").split(":", 1)[-1] + "/"
    return files.select(
        F.regexp_replace(F.col("path"), r"^.*?\Q" + prefix + r"\E", "").alias("ruta"),
        F.col("content").alias("contenido"))
