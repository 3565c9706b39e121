"""Token counts of a byte-level BPE vocabulary, without building token ids.

A text falls into pieces (words with their leading space, numbers, punctuation). Within a
piece the adjacent pair of lowest rank is merged again and again: a heap holds the candidate
pairs, a linked list the symbols still standing. The count is the number of bytes less the
number of merges. Pieces repeat, so each worker remembers the counts of those it has seen.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import prepare_python

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED_PIECES = 1_000_000


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for code points from 256 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merged_length(piece: bytes, ranks: dict[tuple[bytes, bytes], int]) -> int:
    """Number of symbols left when no adjacent pair of ``piece`` can be merged any more."""
    size = len(piece)
    symbols: list[bytes | None] = [piece[i:i + 1] for i in range(size)]
    following = list(range(1, size + 1))
    preceding = list(range(-1, size - 1))
    heap = [(ranks[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:]))
            if pair in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = following[left]
        if symbols[left] is None or right >= size:
            continue
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue  # one of the two has been merged since the pair was queued
        symbols[left] += symbols[right]
        symbols[right] = None
        merges += 1
        following[left] = after = following[right]
        if after < size:
            preceding[after] = left
            rank = ranks.get((symbols[left], symbols[after]))
            if rank is not None:
                heapq.heappush(heap, (rank, left))
        before = preceding[left]
        if before >= 0:
            rank = ranks.get((symbols[before], symbols[left]))
            if rank is not None:
                heapq.heappush(heap, (rank, before))
    return size - merges


class TokenCounter(dict):
    """Maps a piece to its number of tokens, counting it on first sight."""

    def __init__(self, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        letters = printable_bytes()
        self.ranks = {}
        for rank, merge in enumerate(vocabulary["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[bytes(map(letters.__getitem__, left)),
                       bytes(map(letters.__getitem__, right))] = rank
        special = sorted((t["content"] for t in vocabulary["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        count = merged_length(piece.encode(), self.ranks)
        if len(piece) < 100:
            self[piece] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a special token written out in it counts as one."""
        if not text:
            return 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        return sum(map(self.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=2)
def token_counter(vocabulary_path: str) -> TokenCounter:
    """One counter for each worker process and vocabulary."""
    return TokenCounter(vocabulary_path)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    ``vocabulary_path`` is a byte-level BPE file that every executor can open. A null text
    counts as empty (0 tokens). Repeated rows are counted row by row; columns other than the
    id and the text are ignored; an empty table gives an empty result.
    """
    prepare_python(docs.sparkSession)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(vocabulary_path)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                          tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
