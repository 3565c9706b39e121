"""Text models: held-out quality, identical predictions after reload, fatal missing model."""

import os

import pytest
from pyspark.sql import functions as F

from cadenza.operators import lyrics, models
from cadenza.plans import lyric_queries
from cadenza.sources import objects
from cadenza.sources.tables import SourceTables


@pytest.fixture(scope="module")
def corpus(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    src = SourceTables(spark, base)
    return models.split_corpus(objects.corpus_objects(src.letras)).checkpoint(eager=True)


def accuracy(df, a, b):
    return df.select(F.avg((F.col(a) == F.col(b)).cast("double"))).first()[0]


def test_language_held_out(corpus):
    train, test = corpus.where("conjunto = 'train'"), corpus.where("conjunto = 'test'")
    pred = lyrics.LanguageModel.fit(train).predict(test.select("ruta", "texto"))
    scored = pred.join(test.select("ruta", "idioma_etiqueta"), "ruta")
    assert accuracy(scored, "idioma", "idioma_etiqueta") >= 0.9


@pytest.mark.parametrize("label,predicted,kind,floor", [
    ("tema_etiqueta", "tema_predicho", "svm", 0.8),
    ("genero_etiqueta", "genero_predicho", "logistic", 0.5)])
def test_classifier_held_out_and_reload(corpus, scratch, label, predicted, kind, floor):
    train, test = corpus.where("conjunto = 'train'"), corpus.where("conjunto = 'test'")
    model = models.train_text_classifier(train, label, predicted, kind)
    first = models.predict(model, test.select("ruta", "texto", label), predicted)
    assert accuracy(first, label, predicted) >= floor
    path = models.save(model, f"{scratch}/model")
    again = models.predict(models.load(path), test.select("ruta", "texto", label), predicted)
    assert sorted(first.collect()) == sorted(again.collect())


def test_training_does_not_depend_on_the_number_of_files(spark, monkeypatch):
    texts = spark.range(100).select(F.col("id").cast("string").alias("texto")).repartition(40)
    assert models.in_few_partitions(texts, 100).rdd.getNumPartitions() == 1
    monkeypatch.setattr(models, "TEXTS_IN_PARTITION", 30)
    spread = models.in_few_partitions(texts, 100)
    assert spread.rdd.getNumPartitions() == 4 and spread.count() == 100


def test_languages_are_scored_without_a_row_for_each_letter(corpus, monkeypatch):
    model = lyrics.LanguageModel.fit(corpus)
    # Texts without letters and with characters outside the basic plane, made up for the test.
    odd = corpus.sparkSession.createDataFrame(
        [("a", "12 !"), ("b", ""), ("c", None), ("d", "\U0001d4d0\U0001d4d1\U0001d4d2 the"), ("e", "Ñ")],
        "ruta string, texto string")
    docs = corpus.select("ruta", "texto").unionByName(odd)
    found = model.predict(docs)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(lyrics, "BROADCAST_FEATURES", 0)
    assert sorted(found.collect()) == sorted(model.predict(docs).collect())


def test_missing_model_is_fatal(spark, small_dir, scratch):
    with pytest.raises(Exception):
        lyric_queries.topic_predict(spark, small_dir, model_path=f"{scratch}/absent").collect()
