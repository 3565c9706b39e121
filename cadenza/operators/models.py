"""Genre and topic classifiers on TF-IDF features, saved with their vectorizer.

The feature stages reproduce the TF-IDF of ``lyrics.tfidf``: terms of 2+ word
characters, raw counts, idf = ln((1+n)/(1+df)) + 1 (MLlib's IDF lacks the + 1, so the
weights go into an ``ElementwiseProduct``), then L2 normalisation. Vectorizer and
classifier are saved together as one ``PipelineModel``; predicting loads that model
and fails when it is missing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.feature import (CountVectorizer, ElementwiseProduct, IDF, IndexToString,
                                Normalizer, RegexTokenizer, StringIndexer)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.hashing import split_label
from cadenza.operators.lyrics import TERM_PATTERN

SPLIT_SEED = 42
TEST_FRACTION = 0.2
# Texts of one partition in training, which passes over all texts thousands of times.
TEXTS_IN_PARTITION = 20_000


def split_corpus(corpus: DataFrame, seed: int = SPLIT_SEED, fraction: float = TEST_FRACTION
                 ) -> DataFrame:
    """Add ``conjunto`` ('train' or 'test'), fixed by the object key and seed."""
    return corpus.withColumn("conjunto", split_label(F.col("ruta"), seed, fraction))


def _feature_stages(train: DataFrame):
    tokenizer = RegexTokenizer(inputCol="texto", outputCol="_tokens", pattern=TERM_PATTERN,
                               gaps=False, toLowercase=True, minTokenLength=2)
    tokens = tokenizer.transform(train)
    terms = tokens.select(F.explode("_tokens")).distinct().count()
    cv = CountVectorizer(inputCol="_tokens", outputCol="_tf", minDF=1.0,
                         vocabSize=max(terms, 1)).fit(tokens)
    tf = cv.transform(tokens)
    idf = IDF(inputCol="_tf", outputCol="_idf").fit(tf).idf.toArray()
    scale = ElementwiseProduct(inputCol="_tf", outputCol="_tfidf",
                               scalingVec=Vectors.dense([x + 1.0 for x in idf]))
    norm = Normalizer(inputCol="_tfidf", outputCol="features", p=2.0)
    return [tokenizer, cv, scale, norm]


def in_few_partitions(texts: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows in partitions that depend on their number, not on the files they come from."""
    return texts.repartition(n // TEXTS_IN_PARTITION + 1, "texto").sortWithinPartitions("texto")


def train_text_classifier(train: DataFrame, label: str, predicted: str, kind: str
                          ) -> PipelineModel:
    """Fit vectorizer + classifier on ``train`` (texto, label column).

    ``kind`` is 'logistic' (multinomial, L2, C = 1) or 'svm' (one linear SVM per
    class against the rest). The penalty C = 1 of the usual formulation is
    regParam = 1 / n in MLlib's averaged loss.
    """
    labelled = train.where(F.col(label).isNotNull()).select("texto", label).persist()
    try:
        return _fitted(labelled, label, predicted, kind)
    finally:
        labelled.unpersist()


def _fitted(labelled: DataFrame, label: str, predicted: str, kind: str) -> PipelineModel:
    n = labelled.count()
    classes = labelled.select(label).distinct().count()
    if classes < 2:
        raise ValueError(f"need at least two classes of {label}, got {classes}")
    stages = _feature_stages(labelled)
    features = PipelineModel(stages).transform(labelled)
    indexer = StringIndexer(inputCol=label, outputCol="label",
                            stringOrderType="alphabetAsc").fit(features)
    indexed = in_few_partitions(indexer.transform(features), n).select("label", "features")
    if kind == "logistic":
        clf = LogisticRegression(family="multinomial", regParam=1.0 / n, elasticNetParam=0.0,
                                 standardization=False, maxIter=100, tol=1e-6)
    elif kind == "svm":
        clf = OneVsRest(classifier=LinearSVC(regParam=1.0 / n, maxIter=50, tol=1e-6,
                                             standardization=False),
                        parallelism=min(classes, 8))
    else:
        raise ValueError(kind)
    model = clf.fit(indexed)
    back = IndexToString(inputCol="prediction", outputCol=predicted, labels=indexer.labels)
    return PipelineModel(stages + [model, back])


def save(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load(path: str) -> PipelineModel:
    """Load a saved vectorizer + classifier; a missing model raises."""
    return PipelineModel.load(path)


def predict(model: PipelineModel, docs: DataFrame, predicted: str) -> DataFrame:
    out = model.transform(docs)
    return out.select(*docs.columns, predicted)
