"""Text quality as an ordinal grade: a cumulative-link regression on hashed words and word stems.

All grades share one weight per hashed feature; ordered thresholds cut the score of a text into
grades. The model gives the expected grade and the probability of reaching a wanted grade, by
which texts are selected.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.staging import prepare_python

BUCKETS = 1 << 18
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")

# Lengths in bytes of the word beginnings that count as stems, and the shares of a text's tokens
# that a repeated stem can reach. Each share reached is a feature of its own.
STEM_LENGTHS = (5, 6, 7, 8)
STEM_SHARES = (0.0025, 0.005, 0.01)


@dataclass
class GradeModel:
    """P(grade > j) = sigmoid(weights . text - thresholds[j])."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: float) -> np.ndarray:
        """P(grade > j) for every grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -40, 40)))


def repeated_stems(counts: Counter, total: int) -> set[bytes]:
    """The stems that a text repeats, with each share of its tokens that they reach."""
    found = set()
    for length in STEM_LENGTHS:
        stems = Counter()
        for token, n in counts.items():
            if len(token) >= length:
                stems[token[:length]] += n
        for stem, n in stems.items():
            if n > 1:
                found.update(b"\0%d " % i + stem for i, share in enumerate(STEM_SHARES)
                             if n >= share * total)
    return found


def hashed_words(text: bytes | None) -> np.ndarray:
    """Buckets of the distinct tokens of a text, of its repeated stems and of its odd tokens.

    Every sixteenth of the tokens that are odd adds a feature, so texts with many odd tokens
    share the weights of those with few.
    """
    tokens = TOKEN.findall(text) if text else []
    counts = Counter(map(bytes.lower, tokens))
    features = set(counts)
    if tokens:
        features |= repeated_stems(counts, len(tokens))
        for name, odd in ((b"\0symbols", sum(not t[:1].isalnum() and t[0] < 128 for t in tokens)),
                          (b"\0capitals", sum(t.isupper() and len(t) > 1 for t in tokens)),
                          (b"\0repeated", len(tokens) - len(counts))):
            features.update(name + b"%d" % i for i in range(16 * odd // len(tokens)))
    found = np.fromiter(map(zlib.crc32, features), np.int64, len(features)) % BUCKETS
    return np.unique(found)


def train_grades(rated: DataFrame, max_rows: int = 12_000, min_rows: int = 5, steps: int = 200,
                 penalty: float = 1e-2, id_col: str = "doc_id",
                 text_col: str = "text", grade_col: str = "grade") -> GradeModel:
    """Fit on about ``max_rows`` rated rows, chosen by a hash of the id; null grades are skipped.

    The bound keeps the fit small however many rows are rated. Features found in fewer than
    ``min_rows`` of them keep weight 0, since they would only tell the texts apart. Needs two
    grades or more.
    """
    prepare_python(rated.sparkSession)

    @F.arrow_udf("array<long>")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([hashed_words(t) for t in texts.to_pylist()], pa.list_(pa.int64()))

    rated = rated.where(F.col(grade_col).isNotNull())
    share = min(1.0, max_rows / max(1, rated.count()))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    rows = rated.where(draw < share).select(
        F.col(grade_col).alias("grade"),
        buckets(F.col(text_col).cast("binary")).alias("buckets")).toPandas()
    grades = sorted(int(g) for g in rows["grade"].unique())
    if len(grades) < 2:
        raise ValueError("ratings need two different grades or more")
    grade = np.searchsorted(grades, rows["grade"].to_numpy())
    sizes = np.array([len(b) for b in rows["buckets"]])
    column = np.concatenate(rows["buckets"].to_list()).astype(np.int64)
    known = np.bincount(column, minlength=BUCKETS)[column] >= min_rows
    row = np.repeat(np.arange(len(rows)), sizes)
    return fitted(grades, grade, row[known], column[known], steps, penalty)


def fitted(grades: list[int], grade: np.ndarray, row: np.ndarray, column: np.ndarray, steps: int,
           penalty: float) -> GradeModel:
    """Minimise the mean log loss of "above threshold j" over all j by adaptive gradient steps."""
    above = grade[:, None] > np.arange(len(grades) - 1)
    rate = above.mean(axis=0).clip(1e-6, 1 - 1e-6)
    model = GradeModel(grades, np.zeros(BUCKETS), -np.log(rate / (1 - rate)))
    seen_w, seen_t = np.full(BUCKETS, 1e-8), np.full(len(grades) - 1, 1e-8)
    for _ in range(steps):
        score = np.bincount(row, model.weights[column], len(grade))
        error = 1 / (1 + np.exp(np.clip(model.thresholds - score[:, None], -40, 40))) - above
        slope = np.bincount(column, error.sum(axis=1)[row], BUCKETS) / len(grade)
        slope += penalty * model.weights
        shift = -error.mean(axis=0)
        seen_w += slope ** 2
        seen_t += shift ** 2
        model.weights -= 0.1 * slope / np.sqrt(seen_w)
        model.thresholds = np.maximum.accumulate(
            model.thresholds - 0.1 * shift / np.sqrt(seen_t))
    return model


def grade_of(text: Column, model: GradeModel, spark: SparkSession, wanted: int) -> Column:
    """A struct of ``expected_grade`` and ``p_wanted``, the probability of ``wanted`` or better."""
    prepare_python(spark)
    shared = spark.sparkContext.broadcast(model)
    level = model.grades.index(wanted) - 1

    @F.arrow_udf("expected_grade double, p_wanted double")
    def graded(texts: pa.Array) -> pa.Array:
        model = shared.value
        gaps = np.diff(model.grades)
        tails = np.array([model.tails(model.weights[hashed_words(t)].sum())
                          for t in texts.to_pylist()]).reshape(-1, len(gaps))
        wanted_tail = tails[:, level] if level >= 0 else np.ones(len(tails))
        return pa.StructArray.from_arrays(
            [pa.array(model.grades[0] + tails @ gaps, pa.float64()), pa.array(wanted_tail)],
            ["expected_grade", "p_wanted"])

    return graded(text.cast("binary"))


def predict_grades(docs: DataFrame, model: GradeModel, wanted: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Expected grade and probability of ``wanted`` or better for every whole text.

    A null or empty text has no words and gets what the thresholds alone say. Repeated rows are
    graded row by row; columns other than the id and the text are ignored.
    """
    graded = grade_of(F.col(text_col), model, docs.sparkSession, wanted)
    return docs.select(F.col(id_col), graded.alias("g")).select(id_col, "g.*")
