"""Lyric text features: lines, lexicon sentiment, TF-IDF and language detection.

Everything runs as DataFrame operations; per-document work is bounded by the document itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.text import split_clean_lines, whitespace_tokens
from cadenza.operators.joins import hot_keys, lookup_join
from cadenza.session import work_dir

# Sentiment lexicon: word -> weight (lower-case, accents kept).
LEXICON = {
    "alegría": 2, "amor": 2, "gol": 2,
    "feliz": 1, "fiesta": 1, "bailar": 1, "ganar": 1,
    "triste": -1, "dolor": -1, "ira": -1, "perder": -1,
    "llorar": -2, "soledad": -2,
}
POSITIVE = "Positivo / Energético"
NEGATIVE = "Negativo / Melancólico"
NEUTRAL = "Neutro / Académico"
# A term is a maximal run of 2+ letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Language models of up to this many features are sent to every task; larger ones are shuffled.
BROADCAST_FEATURES = 500_000
UNKNOWN_LANGUAGE = "unknown"


def lyric_lines(lyrics: DataFrame) -> DataFrame:
    """(ruta, posicion, linea): stripped, non-empty lines numbered from 0."""
    return lyrics.select("ruta", F.posexplode(split_clean_lines("texto")).alias("posicion", "linea")
                         ).select("ruta", F.col("posicion").cast("int"), "linea")


def sentiment_score(text, lexicon: dict[str, int] | None = None) -> Column:
    """Sum of lexicon weights over lower-cased white-space tokens (punctuation kept)."""
    lexicon = lexicon or LEXICON
    mapping = F.create_map(*[F.lit(x) for kv in lexicon.items() for x in kv])
    tokens = whitespace_tokens(F.lower(F.col(text) if isinstance(text, str) else text))
    return F.aggregate(tokens, F.lit(0),
                       lambda acc, t: acc + F.coalesce(F.try_element_at(mapping, t), F.lit(0)))


def sentiment_label(score: Column) -> Column:
    return F.when(score > 1, POSITIVE).when(score < -1, NEGATIVE).otherwise(NEUTRAL)


def lyric_sentiment(lyrics: DataFrame, lexicon: dict[str, int] | None = None) -> DataFrame:
    scored = lyrics.select("ruta", sentiment_score("texto", lexicon).cast("int").alias("puntaje"))
    return scored.withColumn("genero", sentiment_label(F.col("puntaje")))


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def tfidf(docs: DataFrame, skew_share: float = 0.01) -> DataFrame:
    """L2-normalised TF-IDF weights (ruta, termino, peso) with idf = ln((1+n)/(1+df)) + 1.

    Term document frequencies are joined back with ``lookup_join`` so that very
    common terms are broadcast rather than piled onto one reducer.
    """
    tf = (docs.select("ruta", F.explode(terms(F.col("texto"))).alias("termino"))
          .groupBy("ruta", "termino").agg(F.count(F.lit(1)).alias("tf")))
    n = docs.count()
    df = tf.groupBy("termino").agg(F.count(F.lit(1)).alias("df"))
    hot = hot_keys(tf, ["termino"], skew_share)["termino"]
    joined = lookup_join(tf, df, "termino", "termino", hot, spread_seed="ruta")
    weight = F.col("tf") * (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0)
    weighted = joined.withColumn("w", weight)
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("ruta")))
    return (weighted.withColumn("peso", F.col("w") / norm)
            .where(F.col("peso") > 0).select("ruta", "termino", "peso"))


# ----------------------------------------------------------------- language detection

def language_text(text: Column) -> Column:
    """Lower-cased letters only, word boundaries as single spaces, padded at both ends."""
    letters = F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")
    return F.concat(F.lit(" "), F.trim(letters), F.lit(" "))


def language_features(padded: Column) -> Column:
    """Character trigrams plus whole words of a ``language_text`` column.

    Trigrams are found by a pattern that moves on by one character, in time proportional to the
    text; taking substrings by position would count from the start of the text for each.
    """
    grams = F.transform(F.regexp_extract_all(padded, F.lit("(?s)(?=(...))."), 1),
                        lambda g: F.concat(F.lit("c:"), g))
    words = F.transform(F.filter(F.split(F.trim(padded), " "), lambda w: F.length(w) > 0),
                        lambda w: F.concat(F.lit("w:"), w))
    return F.concat(F.filter(grams, lambda g: g != "c:   "), words)


def _features(df: DataFrame, key: str) -> DataFrame:
    """(key, g) rows: one per feature occurrence of each text."""
    padded = df.select(key, language_text(F.col("texto")).alias("_t"))
    return padded.select(key, F.explode(language_features(F.col("_t"))).alias("g"))


class LanguageModel:
    """Multinomial naive Bayes over language features, with add-one smoothing.

    ``weights`` holds one row per (feature, language) seen in training with
    log P(feature | language) minus the language's unseen-feature log probability;
    ``languages`` holds each language's log prior and unseen-feature log probability;
    ``features`` is the number of distinct features.
    """

    def __init__(self, weights: DataFrame, languages: list[tuple[str, float, float]],
                 features: int):
        self.weights = weights
        self.features = features
        self.languages = languages

    @staticmethod
    def fit(corpus: DataFrame, label: str = "idioma_etiqueta") -> "LanguageModel":
        labelled = corpus.where(F.col(label).isNotNull())
        feats = _features(labelled.select(F.col(label).alias("idioma"), "texto"), "idioma")
        work_dir(corpus.sparkSession)
        counts = feats.groupBy("idioma", "g").agg(F.count(F.lit(1)).alias("c")).checkpoint()
        vocab = counts.select("g").distinct().count()
        totals = counts.groupBy("idioma").agg(F.sum("c").alias("total"))
        docs = labelled.groupBy(F.col(label).alias("idioma")).count()
        n_docs = labelled.count()
        stats = totals.join(docs, "idioma").collect()
        languages = [(r["idioma"], math.log(r["count"] / n_docs),
                      math.log(1.0 / (r["total"] + vocab))) for r in stats]
        default = F.create_map(*[F.lit(x) for l, _, d in languages for x in (l, d)])
        size = F.create_map(*[F.lit(x) for r in stats for x in (r["idioma"], r["total"] + vocab)])
        weights = counts.select(
            "g", "idioma",
            (F.log((F.col("c") + 1.0) / F.element_at(size, F.col("idioma")))
             - F.element_at(default, F.col("idioma"))).alias("delta"))
        return LanguageModel(weights, languages, vocab)

    def sums_in_place(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Number of features and their added weights for each text, found text by text."""
        rows = weights.toPandas()
        # Row 0 stands for features that the model does not know.
        table = np.vstack([np.zeros(len(self.languages)), rows.drop(columns="g").to_numpy()])
        known = {kind: {g[2:]: i for i, g in enumerate(rows["g"], 1) if g.startswith(kind)}
                 for kind in ("c:", "w:")}
        shared = docs.sparkSession.sparkContext.broadcast((known["c:"], known["w:"], table))
        columns = ["total", *[c for c in weights.columns if c != "g"]]

        @F.pandas_udf(", ".join(f"{c} double" for c in columns))
        def added(texts: pd.Series) -> pd.DataFrame:
            grams, words, table = shared.value
            sums = np.zeros((len(texts), len(columns)))
            for total, text in zip(sums, texts):
                found = [grams.get(text[i:i + 3], 0) for i in range(len(text) - 2)]
                found += [words.get(word, 0) for word in text.split()]
                total[0] = len(found)
                if found:
                    total[1:] = table[found].sum(axis=0)
            return pd.DataFrame(sums, columns=columns)

        padded = F.coalesce(language_text(F.col("texto")), F.lit(""))
        return docs.select("ruta", added(padded).alias("_s")).select("ruta", "_s.*")

    def predict(self, docs: DataFrame) -> DataFrame:
        """(ruta, idioma) for every document; 'unknown' when it has no features."""
        names = sorted(name for name, _, _ in self.languages)
        weights = self.weights.groupBy("g").agg(*[
            F.sum(F.when(F.col("idioma") == name, F.col("delta")).otherwise(0.0)).alias(f"_d{i}")
            for i, name in enumerate(names)])
        if self.features <= BROADCAST_FEATURES:
            base = self.sums_in_place(docs, weights)
        else:
            # One row per feature holds all languages, so texts are added up where they are read.
            sums = _features(docs, "ruta").join(weights, "g", "left").groupBy("ruta").agg(
                F.count(F.lit(1)).alias("total"), *[
                    F.coalesce(F.sum(f"_d{i}"), F.lit(0.0)).alias(f"_d{i}")
                    for i in range(len(names))])
            base = docs.select("ruta").join(sums, "ruta", "left")
        scored = F.array_max(F.array(*[
            F.struct((F.lit(p) + F.col("total") * d + F.col(f"_d{i}")).alias("score"),
                     F.lit(name).alias("l"))
            for i, (name, p, d) in enumerate(sorted(self.languages))]))
        return base.select("ruta", F.when(F.coalesce(F.col("total"), F.lit(0)) > 0,
                                          scored["l"]).otherwise(F.lit(UNKNOWN_LANGUAGE))
                           .alias("idioma"))
