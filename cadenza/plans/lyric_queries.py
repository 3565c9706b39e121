"""Lyric, media and file-exchange jobs over one table folder, including the song
features load (language, lexicon genre and predicted topic per manifest row)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.text import strip_ws
from cadenza.operators import keys, lyrics, media, models
from cadenza.plans.warehouse import Warehouse
from cadenza.session import fresh_dir
from cadenza.sources import files, objects
from cadenza.sources.tables import SourceTables

# Prompt used when a caller supplies none.
DEFAULT_TEMPLATE = (
    "Escribe una canción en {idioma} inspirada en este documento:\n{texto_pdf}\n"
    "Conserva el ritmo de la letra original de {num_lines} líneas:\n{letra_original}\n")
DURATION_BASE = 180
DURATION_STEP = 10


def _src(spark, base_dir) -> SourceTables:
    return SourceTables(spark, base_dir)


def _lyrics(spark, base_dir) -> DataFrame:
    return objects.lyric_objects(_src(spark, base_dir).letras)


def lyric_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return lyrics.lyric_lines(_lyrics(spark, base_dir))


def lyric_sentiment_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return lyrics.lyric_sentiment(_lyrics(spark, base_dir))


def lyric_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = objects.decoded(_src(spark, base_dir).letras).select("ruta", "texto")
    return lyrics.tfidf(docs)


def lyric_language(spark: SparkSession, base_dir: str) -> DataFrame:
    letras = _src(spark, base_dir).letras
    model = lyrics.LanguageModel.fit(objects.corpus_objects(letras))
    return model.predict(objects.lyric_objects(letras))


def _train(spark, base_dir, label: str, predicted: str, kind: str, model_dir: str | None):
    corpus = models.split_corpus(objects.corpus_objects(_src(spark, base_dir).letras))
    model = models.train_text_classifier(corpus.where(F.col("conjunto") == "train"),
                                         label, predicted, kind)
    path = models.save(model, model_dir or fresh_dir(spark, f"model-{kind}"))
    reloaded = models.load(path)
    return models.predict(reloaded, corpus.select("ruta", "texto", label), predicted).select(
        "ruta", label, predicted), path


def genre_model_train(spark: SparkSession, base_dir: str, model_dir: str | None = None
                      ) -> DataFrame:
    """Train on 80 % of the corpus, save, and predict every corpus text."""
    return _train(spark, base_dir, "genero_etiqueta", "genero_predicho", "logistic", model_dir)[0]


def topic_model_train(spark: SparkSession, base_dir: str, model_dir: str | None = None
                      ) -> DataFrame:
    return _train(spark, base_dir, "tema_etiqueta", "tema_predicho", "svm", model_dir)[0]


def predict_topics(lyric_docs: DataFrame, model_path: str) -> DataFrame:
    """(ruta, tema) from the saved topic model; a missing model raises."""
    model = models.load(model_path)
    return models.predict(model, lyric_docs.select("ruta", "texto"), "tema_predicho").select(
        "ruta", F.col("tema_predicho").alias("tema"))


def topic_predict(spark: SparkSession, base_dir: str, model_path: str | None = None
                  ) -> DataFrame:
    """Label lyric objects with a saved topic model (trained here when none is given)."""
    if model_path is None:
        model_path = _train(spark, base_dir, "tema_etiqueta", "tema_predicho", "svm", None)[1]
    return predict_topics(_lyrics(spark, base_dir), model_path)


def song_features(spark: SparkSession, src: SourceTables, topic_model_path: str) -> DataFrame:
    """Per readable manifest row: (fila, duracion, idioma, tema, genero, id_autor).

    duracion is a placeholder, 180 + 10 x the row's position by ``fila`` counted
    before unreadable rows are dropped. Labels are computed once per distinct lyric
    object and joined back to the manifest rows.
    """
    manifest = src.manifiesto
    positioned = keys.dense_index(manifest.select("fila", "cognito_id"), ["fila"], "pos")
    fetched = objects.fetch_lyrics(manifest, src.letras)
    # Distinct lyric objects are materialised once; each label set is computed from
    # them and materialised too, so the three labelling plans stay independent.
    docs = fetched.select("ruta", "texto").dropDuplicates(["ruta"]).checkpoint(eager=True)
    language = lyrics.LanguageModel.fit(objects.corpus_objects(src.letras)).predict(docs)
    genre = lyrics.lyric_sentiment(docs).select("ruta", "genero")
    topic = predict_topics(docs, topic_model_path)
    labels = (language.checkpoint(eager=True).join(genre, "ruta")
              .join(topic.checkpoint(eager=True), "ruta"))
    return (fetched.select("fila", "ruta").join(labels, "ruta").join(positioned, "fila")
            .select("fila",
                    (F.lit(DURATION_BASE) + F.lit(DURATION_STEP) * F.col("pos")).cast("int")
                    .alias("duracion"),
                    "idioma", "tema", "genero", strip_ws("cognito_id").alias("id_autor")))


def song_features_load(spark: SparkSession, base_dir: str, topic_model_path: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Label manifest songs and append them to the song table with new serial ids."""
    src = _src(spark, base_dir)
    if topic_model_path is None:
        topic_model_path = _train(spark, base_dir, "tema_etiqueta", "tema_predicho", "svm",
                                  None)[1]
    rows = song_features(spark, src, topic_model_path)
    store = Warehouse(spark, out_dir or fresh_dir(spark, "songs"))
    attempt = uuid.uuid4().hex
    existing = src.cancion
    loaded = store.read("cancion")
    if loaded is not None:
        existing = existing.unionByName(loaded.select(*existing.columns))
    start = keys.max_key(existing, "id_cancion") + 1
    numbered = keys.dense_index(rows, ["fila"], "id_cancion", start=start)
    store.write(numbered, "cancion", attempt)
    store.commit(attempt, None, None, ["cancion"])
    return spark.read.parquet(store.path("cancion", attempt)).select(
        "fila", "duracion", "idioma", "tema", "genero", "id_autor")


def lyric_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _src(spark, base_dir)
    return objects.fetch_lyrics(s.manifiesto, s.letras)


def lyric_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write (ruta, contenido) objects keyed by song stem; return (clave, texto)."""
    s = _src(spark, base_dir)
    archive = media.lyric_archive(objects.fetch_lyrics(s.manifiesto, s.letras), s.manifiesto)
    path = f"{out_dir or fresh_dir(spark, 'lyric-archive')}/letras"
    archive.select(F.col("clave").alias("ruta"), F.col("texto").cast("binary").alias("contenido")
                   ).write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return objects.decoded(stored).select(F.col("ruta").alias("clave"), "texto")


def assemble_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return media.assemble_pages(lyric_lines(spark, base_dir))


def lyric_line_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lyric_lines(spark, base_dir)
    return media.align_lines(lines, media.build_transcripts(lines))


def prompt_table(spark: SparkSession, base_dir: str, template: str = DEFAULT_TEMPLATE,
                 idioma: str = "es") -> DataFrame:
    lines = lyric_lines(spark, base_dir)
    return media.prompt_table(media.assemble_pages(lines), media.build_transcripts(lines),
                              template, idioma)


def media_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return media.media_listing(_src(spark, base_dir).manifiesto)


def artifact_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return media.artifact_keys(_src(spark, base_dir).manifiesto)


def duration_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return media.duration_labels(_src(spark, base_dir).eventos_reproductor)


def manifest_csv_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Append the manifest to a headed CSV folder and read it back."""
    path = f"{out_dir or fresh_dir(spark, 'manifest-csv')}/manifiesto"
    files.append_manifest_csv(_src(spark, base_dir).manifiesto, path)
    back = files.read_manifest_csv(spark, path)
    return back.select("fila", "ruta_s3", "ruta_letra", "cognito_id")


def event_bulk_export(spark: SparkSession, base_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Export events as headerless TSV and read them back."""
    path = f"{out_dir or fresh_dir(spark, 'bulk-tsv')}/interacciones"
    files.write_bulk_tsv(_src(spark, base_dir).interacciones, path)
    return files.read_bulk_tsv(spark, path, files.EVENT_SCHEMA)
