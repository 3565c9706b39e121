"""Byte-level BPE as a stream: ids come out as soon as no later text can change them.

Text goes in slice by slice. What follows a text changes its last tokens at most, and the merge
list bounds how far back: its *lookahead*. A token that ends further back is final and leaves at
once, so that a piece of any length (a word, a run of blanks) takes constant memory. Decoding
keeps at most the bytes of one unfinished character between two calls.

Token ids are held as binary values: unsigned 32-bit numbers, little-endian.
"""

from __future__ import annotations

import codecs
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import prepare_python
from cadenza.llm.token_counts import PIECES, printable_bytes

REMEMBERED_PIECES = 200_000

# Characters (and four times as many id bytes) handed over at once, and the length from which a
# piece is merged while it is still arriving.
SLICE = 1 << 16
LONG_PIECE = 1024

# What a long piece goes on with, by its last character.
BLANKS = regex.compile(r"\s*")
RUNS = [regex.compile(r"\p{L}*"), regex.compile(r"\p{N}*"), BLANKS,
        regex.compile(r"[^\s\p{L}\p{N}]*")]


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of a text its tokens may still change, at most.

    Say that the last symbol of the text merges with what follows. Its left neighbour then lacks
    the partner of a later merge and may take part in another one, and so on to the left. Every
    such merge ranks after the one before it, and its right half begins with the left half of
    that one. The longest chain of left halves is the bound.
    """
    freed = defaultdict(int)      # longest chain that ends in a merge with this left half
    beginning = defaultdict(int)  # the same over all symbols that this one grew from
    longest = 0
    for left, right in merges:
        chain = len(left) + max(freed[right], beginning[right])
        longest = max(longest, chain)
        freed[left] = max(freed[left], chain)
        beginning[left + right] = max(beginning[left + right], beginning[left], freed[left])
    return longest


class TokenBytes(dict):
    """The bytes of each token id; an id outside the vocabulary has none."""

    def __missing__(self, token: int) -> bytes:
        return b""


class Vocabulary(dict):
    """A byte-level BPE file; as a mapping, it gives the packed ids of a piece of text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = printable_bytes()
        number = {bytes(map(letters.__getitem__, token)): i
                  for token, i in content["model"]["vocab"].items() if letters.keys() >= set(token)}
        merges = []
        for merge in content["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merges.append((bytes(map(letters.__getitem__, left)),
                           bytes(map(letters.__getitem__, right))))
        self.single = [number[bytes([b])] for b in range(256)]
        self.ranks = {(number[left], number[right]): rank
                      for rank, (left, right) in enumerate(merges)}
        self.made = [number[left + right] for left, right in merges]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes = TokenBytes({i: token for token, i in number.items()})
        self.bytes.update({i: token.encode() for token, i in self.special.items()})
        self.lookahead = sufficient_lookahead(merges)
        self.window = self.lookahead + 2 * max(map(len, number))

    def merged(self, data: bytes) -> list[int]:
        """Ids of ``data``: the leftmost pair of lowest rank is merged until none is left."""
        ids = [self.single[b] for b in data]
        never = len(self.made)
        ranks = [self.ranks.get(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < never:
            at = ranks.index(rank)
            ids[at:at + 2] = [self.made[rank]]
            del ranks[at]
            for left in (at - 1, at):
                if 0 <= left < len(ranks):
                    ranks[left] = self.ranks.get((ids[left], ids[left + 1]), never)
        return ids

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(self.merged(piece.encode()), "<u4").tobytes()
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = packed
        return packed


class Encoder:
    """Turns the slices of one text into ids; ``finish`` ends the text."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.rest = ""      # characters whose piece may still change
        self.run = None     # what the long piece that is being merged goes on with
        self.pending = b""  # bytes of that piece whose tokens may still change

    def feed(self, text: str) -> bytes:
        text = self.rest + text
        out = b""
        if self.run:
            end = self.run.match(text).end()
            # The last blank before a word belongs to the word.
            cut = max(end - (self.run is BLANKS), 0)
            out = self.stable(text[:cut])
            self.rest = text[cut:]
            if end == len(text):
                return out
            out += self.ended()
            text = self.rest
        pieces = PIECES.findall(text)
        unfinished = len(pieces[-1]) if pieces else 0
        unsure = 0
        while pieces and unsure < 2:  # two more characters settle where a piece ends
            unsure += len(pieces.pop())
        out += b"".join(map(self.vocabulary.__getitem__, pieces))
        self.rest = text[len(text) - unsure:]
        if unsure == unfinished > LONG_PIECE:
            self.run = next(run for run in RUNS if run.fullmatch(self.rest[-1]))
            cut = unsure - (self.run is BLANKS)
            out += self.stable(self.rest[:cut])
            self.rest = self.rest[cut:]
        return out

    def stable(self, text: str) -> bytes:
        """Goes on with the long piece and returns the ids that have become final."""
        data = self.pending + text.encode()
        final, start = [], 0
        while len(data) - start >= self.vocabulary.window:
            block = data[start:start + self.vocabulary.window]
            end = 0
            for token in self.vocabulary.merged(block):
                size = len(self.vocabulary.bytes[token])
                if end + size > len(block) - self.vocabulary.lookahead:
                    break
                final.append(token)
                end += size
            start += end
        self.pending = data[start:]
        return np.array(final, "<u4").tobytes()

    def ended(self) -> bytes:
        """The last ids of the long piece."""
        ids = self.vocabulary.merged(self.pending)
        self.run, self.pending = None, b""
        return np.array(ids, "<u4").tobytes()

    def finish(self) -> bytes:
        if self.run:
            out = self.stable(self.rest) + self.ended()
        else:
            out = b"".join(map(self.vocabulary.__getitem__, PIECES.findall(self.rest)))
        self.rest = ""
        return out


class Decoder:
    """Turns slices of ids into text; a character split between tokens waits for its end."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = vocabulary.bytes
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4").tolist()
        return self.characters.decode(b"".join(map(self.bytes.__getitem__, tokens)))

    def finish(self) -> str:
        return self.characters.decode(b"", final=True)


def slices(value: str | bytes, size: int) -> Iterator[str | bytes]:
    return (value[i:i + size] for i in range(0, len(value), size))


def encode_text(text: str | None, vocabulary: Vocabulary) -> bytes:
    """Ids of a whole text; a special token written out in it stands for itself."""
    for token, number in vocabulary.special.items():
        if text and token in text:
            return np.array([number], "<u4").tobytes().join(
                encode_text(part, vocabulary) for part in text.split(token))
    encoder = Encoder(vocabulary)
    return b"".join(map(encoder.feed, slices(text or "", SLICE))) + encoder.finish()


def decode_ids(ids: bytes | None, vocabulary: Vocabulary) -> str:
    decoder = Decoder(vocabulary)
    return "".join(map(decoder.feed, slices(ids or b"", 4 * SLICE))) + decoder.finish()


@lru_cache(maxsize=1)
def vocabulary_of(path: str) -> Vocabulary:
    """One vocabulary for each worker process."""
    return Vocabulary(path)


def encode(docs: DataFrame, vocabulary_path: str, text_col: str = "text",
           ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in ``ids_col``.

    ``vocabulary_path`` is a byte-level BPE file that every executor can open. A null or empty
    text has no ids (an empty value, never null). Rows are encoded one by one, so repeated ones
    repeat; an empty table stays empty. A column named ``ids_col`` is replaced.
    """
    prepare_python(docs.sparkSession)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = vocabulary_of(vocabulary_path)
        for texts in batches:
            yield pd.Series([encode_text(text, vocabulary) for text in texts], dtype="object")

    return docs.withColumn(ids_col, ids(text_col))


def decode(tokens: DataFrame, vocabulary_path: str, ids_col: str = "ids",
           text_col: str = "text") -> DataFrame:
    """``tokens`` with the text that the ids of every row stand for in ``text_col``.

    Null ids give an empty text. Bytes that form no character become U+FFFD, and an id outside
    the vocabulary stands for no text. A column named ``text_col`` is replaced.
    """
    prepare_python(tokens.sparkSession)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = vocabulary_of(vocabulary_path)
        for values in batches:
            yield pd.Series([decode_ids(ids, vocabulary) for ids in values], dtype="object")

    return tokens.withColumn(text_col, text(ids_col))
