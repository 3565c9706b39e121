"""Language identification: known words first, character n-grams for the rest.

A word that the model knows adds its log frequency in each language. An unseen word backs off
to its longest character n-grams that the model knows, then to shorter ones. The language with
the largest sum wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.staging import prepare_python, worker_table

WORD = r"\p{L}+"
UNDETERMINED = "und"
LONGEST_GRAM = 4
REMEMBERED_WORDS = 400_000


@dataclass
class LanguageModel:
    """Log frequencies, one row a word or n-gram and one column a language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    word_scores: np.ndarray
    gram_scores: np.ndarray


def log_frequencies(counts: DataFrame, key: str, languages: list[str]) -> tuple[dict, np.ndarray]:
    """Collect (language, key, n) counts as a smoothed matrix of log frequencies."""
    rows = counts.toPandas()
    keys = {k: i for i, k in enumerate(sorted(rows[key].unique()))}
    table = np.full((len(keys), len(languages)), 0.5)
    column = {name: i for i, name in enumerate(languages)}
    table[rows[key].map(keys).to_numpy(dtype=int),
          rows["lang"].map(column).to_numpy(dtype=int)] += rows["n"].to_numpy(dtype=float)
    return keys, np.log(table / table.sum(axis=0)) if keys else table


def train_language_model(labelled: DataFrame, rows_per_language: int = 1500,
                         min_count: int = 3) -> LanguageModel:
    """Fit on (doc_id, text, lang) rows; rows with a null text or language teach nothing.

    The classifier is fitted on about ``rows_per_language`` rows of each language, chosen by a
    hash of the id, so the fit and its model stay small however many rows are labelled. Words
    and n-grams seen fewer than ``min_count`` times are left to the back-off.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.empty((0, 0)), np.empty((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    words = (labelled.where(draw < share[F.col("lang")])
             .select("lang", F.explode(F.expr(
                 f"regexp_extract_all(lower(text), r'{WORD}', 0)")).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")).persist())
    marked = F.concat(F.lit("<"), F.col("word"), F.lit(">"))
    grams = words.select("lang", "n", marked.alias("word")).select("lang", "n", F.explode(F.expr(
        f"flatten(transform(sequence(1, {LONGEST_GRAM}), size -> transform("
        "sequence(1, greatest(length(word) - size + 1, 1)), at -> substr(word, at, size))))")
    ).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    word_rows, word_scores = log_frequencies(
        words.where(F.col("n") >= min_count), "word", languages)
    gram_rows, gram_scores = log_frequencies(
        grams.where(F.col("n") >= min_count), "gram", languages)
    words.unpersist()
    return LanguageModel(languages, word_rows, gram_rows, word_scores, gram_scores)


class WordScores(dict):
    """Maps a word to its row of scores, adding rows for unseen words as they turn up."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model = model
        known = len(model.words)
        self.table = np.zeros((known + REMEMBERED_WORDS, len(model.languages)))
        self.table[:known] = model.word_scores
        self.used = known

    def __missing__(self, word: str) -> int:
        row = self.used
        self[word] = row
        self.table[row] = self.backed_off(f"<{word}>")
        self.used += 1
        return row

    def backed_off(self, word: str) -> np.ndarray | float:
        """Mean score of the longest n-grams that the model knows; 0 if it knows none."""
        grams = self.model.grams
        for size in range(LONGEST_GRAM, 0, -1):
            known = [grams[g] for at in range(len(word) - size + 1)
                     if (g := word[at:at + size]) in grams and g not in "<>"]
            if known:
                return self.model.gram_scores[known].mean(axis=0)
        return 0.0

    def room_for(self, words: list[str]) -> None:
        """Forget the unseen words when those of the next text may not fit any more."""
        if self.used + len(words) > len(self.table):
            self.clear()
            self.update(self.model.words)
            self.used = len(self.model.words)
            if self.used + len(words) > len(self.table):
                more = np.zeros((len(words), self.table.shape[1]))
                self.table = np.concatenate([self.table, more])


def scores_of(shared: Broadcast) -> WordScores:
    scores = WordScores(shared.value)
    # The worker would keep the model as long as it lives. If it is needed again, it is read again.
    vars(shared).pop("_value", None)
    return scores


def identify(text: str | None, scores: WordScores, word: regex.Pattern) -> tuple[str, float]:
    """Most probable language and its probability; a tie goes to the first language by name."""
    words = word.findall(text.lower()) if text else []
    languages = scores.model.languages
    if not words or not languages:
        return UNDETERMINED, 0.0
    scores.room_for(words)
    total = scores.table[list(map(scores.__getitem__, words))].sum(axis=0)
    best = int(total.argmax())
    return languages[best], 1 / math.fsum(np.exp(total - total[best]))


def language_of(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for a column of whole texts.

    A text that is null or has no letter gets ``und`` and score 0; one in a script that the
    model has never seen gets equal probabilities, hence a low score.
    """
    prepare_python(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores, word = worker_table(scores_of, shared), regex.compile(WORD)
        for texts in batches:
            yield pd.DataFrame([identify(text, scores, word) for text in texts],
                               columns=["lang_pred", "score"])

    return predicted(text)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Language and score of every row of ``docs``, as ``language_of`` gives them.

    Repeated rows are scored row by row; columns other than the id and the text are ignored.
    """
    predicted = language_of(F.col(text_col), model, docs.sparkSession)
    return docs.select(F.col(id_col), predicted.alias("p")).select(id_col, "p.*")


def drop_unidentified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5,
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the texts whose language cannot be told with ``min_score``."""
    predicted = language_of(F.col(text_col), model, docs.sparkSession)
    return docs.where(predicted["score"] >= min_score)
