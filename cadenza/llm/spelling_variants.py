"""Words that differ in one letter, and the commonest spelling that each leads to.

A word is near another one if both consist of the same beginning and the same end around one
replaced, added or missing letter. Beginnings are nodes of a trie, ends are nodes of the trie of
the reversed words, and both have numbers. Each word lists a pair of numbers for each letter it
can skip and for each place where a letter could be added. Two words that list the same pair are
near, and no other words are. At most one word for each letter of the alphabet can list one pair,
so no group grows with the corpus.

The tries are numbered in ranges of sorted words side by side. A node that two ranges share lies on
the path of the word that parts them, and all such paths are numbered first.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.staging import prepare_python, written

# Runs of Latin letters in UTF-8, after A-Z have become small.
LETTERS = re.compile(rb"(?:[a-z]+|(?:\xc3[\x80-\xbf])+)+")

# Words of one range of a trie on average, and different words counted by a task before it
# passes them on.
RANGE_WORDS = 50_000
COUNTED_WORDS = 300_000

# Words whose rows a task makes before it passes them on; a word can have a row for each letter.
PASSED_WORDS = 2_000

# What a word lists a pair for: a skipped letter that repeats the one before, any other skipped
# letter, or a place between letters. A word can lose a letter of "ll" in one way only.
REPEATED, SKIPPED, BETWEEN = 0, 1, 2


def count_words(docs: DataFrame, text_col: str, min_letters: int, min_count: int) -> DataFrame:
    """Words of at least ``min_letters`` with their number ``n`` of occurrences in all texts."""
    def counted(seen: Counter) -> Iterator[pd.DataFrame]:
        rows = iter(seen.items())
        while some := list(islice(rows, PASSED_WORDS)):
            yield pd.DataFrame(some, columns=["word", "n"])

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(LETTERS.findall(text.encode().lower()))
                if len(seen) > COUNTED_WORDS:
                    yield from counted(seen)
                    seen.clear()
        yield from counted(seen)

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    return texts.mapInPandas(counts, "word binary, n long").select(
        F.col("word").cast("string").alias("word"), "n").where(
        F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count)


def common_letters(a: str, b: str) -> int:
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    return next(i for i, (x, y) in enumerate(zip(a, b)) if x != y)


def node_paths(words: list[str], first_number: int, below: tuple[str, list[int]],
               above: tuple[str, list[int]]) -> Iterator[list[int]]:
    """For each of the sorted ``words``, the nodes of those beginnings that other words share.

    ``below`` and ``above`` are the words next to this range, with the nodes on their paths. New
    nodes get numbers from ``first_number`` on. A path starts at the root, the empty beginning.
    """
    word, path = below
    shared = common_letters(word, words[0])
    for word, following in zip(words, [*words[1:], above[0]]):
        path = path[:shared + 1]
        known = common_letters(word, above[0])
        path += above[1][len(path):known + 1]
        before, shared = shared, common_letters(word, following)
        new = max(before, shared) + 1 - len(path)
        if new > 0:
            path += range(first_number, first_number + new)
            first_number += new
        yield path


def number_nodes(words: DataFrame, column: str, extend: Callable[[pd.DataFrame, list], pd.DataFrame],
                 schema: str) -> DataFrame:
    """Sorts ``words`` into ranges of ``column`` and numbers the nodes of its trie.

    ``extend`` gets some words of a sorted range at a time, with its number and their node paths,
    and returns rows of ``schema``. The words that part two ranges, one in ``RANGE_WORDS``, pass through the driver.
    """
    chosen = words.where(F.pmod(F.xxhash64(column), F.lit(RANGE_WORDS)) == 0)
    parting = sorted(row[0] for row in chosen.select(column).collect())
    # Outside all ranges stand the empty word and nothing, which share only the root.
    paths = [[0], *(node_paths(parting, 1, ("", [0]), ("", [0])) if parting else []), [0]]
    outer = ["", *parting, ""]
    for i, word in enumerate(outer):
        # Beginnings that no other parting word shares still part two ranges.
        missing = len(word) + 1 - len(paths[i])
        paths[i] = paths[i] + [-(i << 32) - j for j in range(missing)]

    @F.pandas_udf("int")
    def range_of(column: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(parting, word) for word in column], dtype="int32")

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = pd.concat(batches).sort_values(column, ignore_index=True)
        number = int(part["range"].iloc[0])
        found = node_paths(part[column].tolist(), (number + 1) << 40,
                           (outer[number], paths[number]), (outer[number + 1], paths[number + 1]))
        for start in range(0, len(part), PASSED_WORDS):
            some = part.iloc[start:start + PASSED_WORDS]
            yield extend(some, list(islice(found, len(some))))

    return words.withColumn("range", range_of(column)).groupBy("range").applyInPandas(
        numbered, schema)


def with_beginnings(part: pd.DataFrame, paths: list[list[int]]) -> pd.DataFrame:
    """Words with a number in code-point order and the nodes of their beginnings."""
    number = (int(part["range"].iloc[0]) << 40) + part.index
    return pd.DataFrame({"id": number, "word": part["word"], "n": part["n"], "beginnings": paths,
                         "reversed": part["word"].str[::-1]})


def letter_pairs(part: pd.DataFrame, paths: list[list[int]]) -> pd.DataFrame:
    """The pairs of nodes around each letter and each gap of the words.

    A beginning or end that no other word has cannot lead to a near word, so it has no node.
    """
    prefix, suffix, kind, size = [], [], [], []
    for word, beginnings, ends in zip(part["word"], part["beginnings"], paths):
        beginnings = beginnings.tolist()
        before = len(prefix)
        for letters, whole in ((len(word) - 1, False), (len(word), True)):
            first, last = max(letters - len(ends) + 1, 0), min(letters, len(beginnings) - 1)
            if first > last:
                continue
            prefix += beginnings[first:last + 1]
            suffix += ends[letters - last:letters - first + 1][::-1]
            kind += [BETWEEN] * (last + 1 - first) if whole else [
                REPEATED if i and word[i] == word[i - 1] else SKIPPED
                for i in range(first, last + 1)]
        size.append(len(prefix) - before)
    return pd.DataFrame({"prefix": prefix, "suffix": suffix, "kind": kind,
                         "id": np.repeat(part["id"].to_numpy(), size),
                         "n": np.repeat(part["n"].to_numpy(), size)})


def near_words(pairs: DataFrame) -> DataFrame:
    """For each word with near ones: their number, and the commonest (``n`` and ``id``)."""
    group = Window.partitionBy("prefix", "suffix")
    ranked = group.orderBy(F.desc("n"), "id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    word = F.struct("n", (-F.col("id")).alias("last"))

    def number(condition: Column) -> Column:
        return F.sum(F.when(condition, 1).otherwise(0)).over(ranked)

    listed = pairs.select(
        "id", "kind", F.first("id").over(ranked).alias("first_id"),
        F.first(word).over(ranked).alias("first"), F.nth_value(word, 2).over(ranked).alias("second"),
        number(F.col("kind") != BETWEEN).alias("letters"),
        number(F.col("kind") == SKIPPED).alias("longer"),
        number(F.col("kind") == BETWEEN).alias("shorter")).where("second is not null")
    n_near = F.when(F.col("kind") == BETWEEN, F.col("longer")).otherwise(
        F.col("letters") - 1 + F.when(F.col("kind") == SKIPPED, F.col("shorter")).otherwise(0))
    best = F.when(F.col("id") == F.col("first_id"), F.col("second")).otherwise(F.col("first"))
    return listed.groupBy("id").agg(F.sum(n_near).alias("n_near"), F.max(best).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follows ``form`` from each ``id`` to the last word, twice as far in every pass.

    Each form is at least twice as common as the word before it, so chains are short.
    """
    roots = written(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        joined = written(roots.join(ahead, "root", "left"), "roots")
        roots = joined.select("id", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5,
                      min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the texts, with the commoner spelling that it seems to stand for.

    Words are runs of Latin letters (A-Z count as small), of at least ``min_letters`` and found at
    least ``min_count`` times. ``n_near`` counts the words that differ in exactly one replaced,
    added or missing letter. The commonest of them (of equally common ones the first in code-point
    order) is the word's ``form`` if it occurs at least ``ratio`` times as often; ``form_n`` is its
    count. ``root`` is the word at the end of the chain of forms, the word itself if it has none.

    Null and empty texts have no words, repeated rows count each time, other columns are ignored,
    and an empty table gives no words.
    """
    prepare_python(docs.sparkSession)
    words = written(count_words(docs, text_col, min_letters, min_count), "words")
    words = written(number_nodes(
        words, "word", with_beginnings,
        "id long, word string, n long, beginnings array<long>, reversed string"), "numbered_words")
    pairs = number_nodes(words, "reversed", letter_pairs,
                         "prefix long, suffix long, kind int, id long, n long")
    near = written(near_words(pairs), "near_words")
    forms = words.select("id", "n").join(near, "id").where(
        F.col("best.n") >= ratio * F.col("n")).select(
        "id", (-F.col("best.last")).alias("form"), F.col("best.n").alias("form_n"))
    roots = last_forms(forms)
    names = words.select("id", "word")
    named = forms.join(roots, "id").join(
        names.select(F.col("id").alias("form"), F.col("word").alias("form_word")), "form").join(
        names.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select(
        "id", "form_word", "root_word", "form_n")
    return words.join(near.select("id", "n_near"), "id", "left").join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"),
        F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
