"""Song artifacts: audio listings, storage keys, position labels, lyric archives,
page assembly, transcript alignment and prompt filling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import display_title, file_stem, fill_template, format_duration

OUTPUT_PREFIX = "outputs/"
SEGMENT_SECONDS = 1.2349
MAX_SEGMENTS = 10


def media_listing(keys: DataFrame, prefix: str = OUTPUT_PREFIX) -> DataFrame:
    """Distinct audio keys under ``prefix`` (.mp3/.wav, any case) with display titles."""
    k = F.col("clave")
    audio = (keys.select(F.col("ruta_s3").alias("clave")).where(k.isNotNull()).distinct()
             .where(k.startswith(prefix) & (k != prefix) & F.lower(k).rlike(r"\.(mp3|wav)$")))
    return audio.select("clave", display_title(k).alias("titulo"))


def artifact_keys(paths: DataFrame) -> DataFrame:
    """Storage keys of every artifact derived from a generated song's path."""
    stem = file_stem(F.col("ruta_s3"))
    return (paths.select("ruta_s3").where(F.col("ruta_s3").isNotNull()).distinct()
            .select("ruta_s3", stem.alias("stem"))
            .select("ruta_s3", "stem",
                    F.concat(F.lit("letras/"), "stem", F.lit("_letra.txt")).alias("clave_letra"),
                    F.concat(F.lit("outputs/"), "stem", F.lit(".mp3")).alias("clave_salida"),
                    F.concat(F.lit("results/"), "stem", F.lit("/vocals.mp3")).alias("clave_voces"),
                    F.concat(F.lit("results/"), "stem", F.lit("/no_vocals.mp3")).alias(
                        "clave_instrumental")))


def duration_labels(positions: DataFrame) -> DataFrame:
    return (positions.select("position_ms").where(F.col("position_ms").isNotNull()).distinct()
            .select("position_ms", format_duration(F.col("position_ms")).alias("etiqueta")))


def lyric_archive(fetched: DataFrame, manifest: DataFrame) -> DataFrame:
    """(clave, texto): one lyric per song stem; the smallest manifest row wins."""
    rows = fetched.join(manifest.select("fila", "ruta_s3"), "fila")
    by_stem = (rows.where(F.col("ruta_s3").isNotNull())
               .groupBy(file_stem(F.col("ruta_s3")).alias("stem"))
               .agg(F.min_by("texto", "fila").alias("texto")))
    return by_stem.select(F.concat(F.lit("letras/"), "stem", F.lit("_letra.txt")).alias("clave"),
                          "texto")


def assemble_pages(pages: DataFrame, doc: str = "ruta", page: str = "posicion",
                   text: str = "linea") -> DataFrame:
    """One text per document: non-empty page texts in page order, each followed by a
    newline; documents without such pages give ''. The group is one document."""
    kept = F.when(F.col(text).isNotNull() & (F.length(text) > 0), F.struct(page, text))
    grouped = pages.groupBy(doc).agg(F.collect_list(kept).alias("_p"))
    texts = F.transform(F.array_sort(F.col("_p")), lambda p: p[text])
    body = F.when(F.size(texts) > 0, F.concat(F.array_join(texts, "\n"), F.lit("\n"))
                  ).otherwise(F.lit(""))
    return grouped.select(doc, body.alias("texto"))


def build_transcripts(lines: DataFrame, seconds: float = SEGMENT_SECONDS,
                      max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """A transcript per document from its first lines: segment i starts at
    i x ``seconds`` and carries line i (at most ``max_segments``)."""
    seg = F.struct(
        (F.col("posicion") * F.lit(seconds)).alias("start"),
        ((F.col("posicion") + 1) * F.lit(seconds)).alias("end"),
        F.col("linea").alias("text"))
    first = lines.where(F.col("posicion") < max_segments)
    grouped = first.groupBy("ruta").agg(
        F.array_sort(F.collect_list(F.struct("posicion", seg.alias("s")))).alias("_s"))
    segments = F.transform(F.col("_s"), lambda x: x["s"])
    return grouped.select("ruta", segments.alias("segmentos"),
                          F.array_join(F.transform(segments, lambda s: s["text"]), " ")
                          .alias("texto_completo"))


def align_lines(lines: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Pair line i with segment i; the shorter list decides, nothing is padded."""
    segs = transcripts.select("ruta", F.posexplode("segmentos").alias("posicion", "seg"))
    return (lines.join(segs, ["ruta", "posicion"])
            .select("ruta", F.col("posicion").cast("int"), "linea",
                    F.floor(F.col("seg.start") * 1000).cast("long").alias("start_ms")))


def prompt_table(documents: DataFrame, transcripts: DataFrame, template: str,
                 idioma: str = "es") -> DataFrame:
    """Fill ``template`` per song with its document text, transcript lines, segment
    count and language."""
    joined = transcripts.join(documents.select("ruta", F.col("texto").alias("_doc")), "ruta", "left")
    values = {
        "texto_pdf": F.coalesce(F.col("_doc"), F.lit("")),
        "letra_original": F.array_join(F.transform("segmentos", lambda s: s["text"]), "\n"),
        "num_lines": F.size("segmentos").cast("string"),
        "idioma": F.lit(idioma),
    }
    return joined.select("ruta", fill_template(template, values).alias("prompt"))
