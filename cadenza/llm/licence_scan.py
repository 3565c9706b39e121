"""Licence notices in texts, by a positional index of rare licence words.

Each template is posted in the index under the two rarest words of its mandatory phrase, with
their positions; how rare a word is, is counted over the whole corpus. A text's words are looked
up there. Where both postings agree on a start, the mandatory phrase is compared word by word,
and the score tells how much of the whole template stands at that place.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import prepare_python

# Phrases that name a licence wherever they stand, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of notices and their labels; the part before the bar is mandatory.
NOTICES = {
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge | to any person obtaining a copy of this "
    "software and associated documentation files": "mit-notice",
    "redistribution and use in source and binary forms | with or without modification are "
    "permitted provided that the following conditions are met": "bsd-notice",
    "permission to use copy modify | and or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc-notice",
}

POSTINGS_A_TEMPLATE = 2

# Bytes that separate words become blanks, A to Z become a to z, all others stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


@dataclass(frozen=True)
class Template:
    """A phrase to find: its words, how many of the first are mandatory, and its label."""

    words: list[bytes]
    mandatory: int
    label: str
    is_name: bool


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def templates() -> list[Template]:
    found = []
    for phrases, is_name in ((NAMES, True), (NOTICES, False)):
        for phrase, label in phrases.items():
            mandatory = len(words_of(phrase.split("|")[0].encode()))
            found.append(Template(words_of(phrase.encode()), mandatory, label, is_name))
    return found


def document_frequencies(texts: DataFrame, text_col: str) -> dict[bytes, int]:
    """In how many texts each licence word occurs; absent words are left out."""
    vocabulary = {w for t in templates() for w in t.words[:t.mandatory]}

    @F.arrow_udf("array<string>")
    def licence_words(batch: pa.Array) -> pa.Array:
        return pa.array([[w.decode() for w in vocabulary.intersection(words_of(text))]
                         for text in batch.to_pylist()], pa.list_(pa.string()))

    words = texts.select(F.explode(licence_words(F.col(text_col).cast("binary"))).alias("word"))
    return {r["word"].encode(): r["count"] for r in words.groupBy("word").count().collect()}


def rare_word_index(frequencies: dict[bytes, int], rows: int) -> dict[bytes, list]:
    """word -> [(template, position)], for the words of highest idf in each mandatory phrase."""
    def idf(word: bytes) -> float:
        return math.log((1 + rows) / (1 + frequencies.get(word, 0)))

    index = defaultdict(list)
    for number, template in enumerate(templates()):
        places = sorted(range(template.mandatory), key=lambda at: (-idf(template.words[at]), at))
        for at in places[:POSTINGS_A_TEMPLATE]:
            index[template.words[at]].append((number, at))
    return dict(index)


def places_in(words: list[bytes], index: dict[bytes, list], known: list[Template]) -> list[tuple]:
    """(label, start, is_name, score) of every place where a template's mandatory phrase stands."""
    agreed = defaultdict(int)
    for at, word in enumerate(words):
        if word in index:
            for number, offset in index[word]:
                agreed[number, at - offset] += 1
    found = []
    for (number, start), postings in agreed.items():
        template = known[number]
        if postings < min(POSTINGS_A_TEMPLATE, template.mandatory) or start < 0:
            continue
        if words[start:start + template.mandatory] != template.words[:template.mandatory]:
            continue
        there = words[start:start + len(template.words)]
        same = sum(a == b for a, b in zip(there, template.words))
        found.append((template.label, start, template.is_name, same / len(template.words)))
    return sorted(found, key=lambda place: (place[1], place[0]))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: ``n_words`` and ``places``, an array of (label, start,
    is_name, score) in order of the word positions.

    Words are runs of letters and digits with A to Z lower-cased. A null or empty text has no
    words and no places. Repeated rows are scanned row by row; columns other than the id and the
    text are ignored.
    """
    prepare_python(docs.sparkSession)
    index = rare_word_index(document_frequencies(docs, text_col), docs.count())
    known = templates()
    kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct(
        [("label", pa.string()), ("start", pa.int64()), ("is_name", pa.bool_()),
         ("score", pa.float64())])))])

    @F.arrow_udf("n_words long, places array<struct<label:string, start:long, is_name:boolean, "
                 "score:double>>")
    def scanned(batch: pa.Array) -> pa.Array:
        rows = []
        for text in batch.to_pylist():
            words = words_of(text)
            places = [dict(zip(("label", "start", "is_name", "score"), place))
                      for place in places_in(words, index, known)]
            rows.append({"n_words": len(words), "places": places})
        return pa.array(rows, kind)

    return docs.select(F.col(id_col), scanned(F.col(text_col).cast("binary")).alias("s")).select(
        id_col, "s.*")


def label_list(places: Column) -> Column:
    """The distinct labels of ``places``, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
