"""Packing of token ids into training sequences with a controlled mixture of sources.

Every source has a queue of documents. Window after window, each queue in turn earns tokens by
its target share and sends whole documents while it is in credit. A document that overshoots
leaves a debt, which later windows settle. The corpus is packed in shards side by side. A document
goes to the shard in which its queue gets to it, so that every shard holds the target mixture.
Each shard starts at the exact end of the one before it, so sequences run on across shards and
only the last one needs padding.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from cadenza.llm.staging import BROADCAST_ROWS, prepare_python, worker_table, written

# Tokens after which the mixture should match its target, and tokens packed by one task.
WINDOW_TOKENS = 64 * 2048
SHARD_TOKENS = 4_000_000

REMEMBERED_WORDS = 500_000

# Texts with other letters, or with what may be a special token, are encoded as a whole.
NOT_SIMPLE = regex.compile(r"[^\x09-\x0D\x20-\x7E\xA1-ɏ]|<\|")


class WordIds(dict):
    """Maps a lower-cased word, with the marks around it, to its ids (16-bit or 32-bit numbers).

    No token of the vocabulary reaches across blanks, so most texts are looked up word by word.
    """

    def __init__(self, vocabulary_path: str):
        self.tokenizer = Tokenizer.from_file(vocabulary_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32

    def packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.kind).tobytes()

    def whole(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.whole(word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if NOT_SIMPLE.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


def token_ids(docs: DataFrame, vocabulary_path: str, separator: int) -> DataFrame:
    """``docs`` (id, row, source, text) with the ids of each text, followed by ``separator``.

    ``n`` is their number and ``before`` that of the same source earlier in the partition.
    """
    kept = docs.drop("text")
    names = kept.columns
    schema = StructType(kept.schema.fields).add("before", LongType()).add("n", LongType()).add(
        "ids", BinaryType())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_table(WordIds, vocabulary_path)
        end, width = words.packed([separator]), words.kind().itemsize
        sent = defaultdict(int)
        for batch in batches:
            ids = [words.encode(text) + end for text in batch.column("text").to_pylist()]
            sizes, before = [len(i) // width for i in ids], []
            for source, size in zip(batch.column("source").to_pylist(), sizes):
                before.append(sent[source])
                sent[source] += size
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in names], pa.array(before, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                [*names, "before", "n", "ids"])

    return docs.mapInArrow(encoded, schema)


def dealt(tokens: DataFrame, mixture: dict[str, float] | None) -> DataFrame:
    """``tokens`` with their ``shard``, the tokens it sends before their turn (``wait``) and the
    ``weight`` of their source.

    The turn of a document follows from the tokens of its source before it. Sources that
    ``mixture`` gives no weight come after all others, each weighing what it holds.
    """
    tokens = tokens.withColumn("part", F.shiftright("row", 33))
    sums = written(tokens.groupBy("part", "source").agg(F.sum("n").alias("n")), "source-tokens")
    weights = {name: float(weight) for name, weight in (mixture or {}).items() if weight > 0}
    held = dict(sums.where(F.col("source").isin(list(weights))).groupBy("source").agg(
        F.sum("n")).collect())
    rest = (sums.agg(F.sum("n")).first()[0] or 0) - sum(held.values())
    queue = Window.partitionBy("source")
    earlier = queue.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = sums.select("part", "source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(
        "earlier"), F.sum("n").over(queue).alias("held"))
    few = sums.count() <= BROADCAST_ROWS
    # Each source's turns are shifted by a part of a document, so that small sources spread out.
    shift = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    place = F.col("earlier") + F.col("before") + shift * F.col("n")
    turn = math.ceil(sum(held.values()) / SHARD_TOKENS) * SHARD_TOKENS + place * rest / F.col("held")
    weight = F.col("held").cast("double")
    if held:
        # When a source with a weight runs out, the turns of the others come sooner.
        ends = F.array(*[F.struct(F.lit(weights[name]).alias("weight"), F.lit(n).alias("held"))
                         for name, n in held.items()])
        given = F.create_map(*[F.lit(x) for name in held for x in (name, weights[name])])
        weighted = F.col("source").isin(list(held))
        sent = F.aggregate(ends, F.lit(0.0), lambda total, end: total + F.least(
            F.col("time") * end["weight"], end["held"].cast("double")))
        weight = F.coalesce(given[F.col("source")], weight)
        turn = F.when(weighted, sent).otherwise(turn)
    return tokens.join(F.broadcast(queues) if few else queues, ["part", "source"]).withColumn(
        "weight", weight).withColumn("time", place / F.col("weight")).withColumn(
        "turn", turn).withColumn("shard", F.floor(F.col("turn") / SHARD_TOKENS)).select(
        "id", "row", "source", "n", "ids", "shard", "weight",
        (F.col("turn") - F.col("shard") * SHARD_TOKENS).alias("wait"))


def round_robin(sizes: np.ndarray, sources: np.ndarray, shares: dict[str, float],
                credits: dict[str, float]) -> list[int]:
    """Order in which the documents of a shard are sent."""
    queues = {name: deque(np.flatnonzero(sources == name)) for name in sorted(set(sources))}
    earned = {name: max(shares[name], 1e-12) * WINDOW_TOKENS for name in queues}
    credit = dict(credits)
    order = []
    while queues:
        # Windows in which no queue gets into credit are passed over at once.
        windows = max(1, min(math.ceil(-credit[name] / earned[name]) for name in queues))
        for name in list(queues):
            credit[name] += windows * earned[name]
            while queues[name] and credit[name] > 0:
                order.append(queues[name].popleft())
                credit[name] -= sizes[order[-1]]
            if not queues[name]:
                del queues[name]
    return order


def pieces_of(docs: pd.DataFrame, at: int, length: int) -> pd.DataFrame:
    """Lay the documents of a shard end to end from position ``at``; cut where sequences end.

    A queue starts with the debt that it settles until the turn of its first document.
    """
    first = docs.drop_duplicates("source")
    share = first["weight"] / first["weight"].sum()
    shares = dict(zip(first["source"], share))
    credits = dict(zip(first["source"], -first["wait"] * share))
    sizes = docs["n"].to_numpy()
    rows = []
    for number in round_robin(sizes, docs["source"].to_numpy(), shares, credits):
        size, packed = int(sizes[number]), docs["ids"].iat[number]
        ids = np.frombuffer(packed, np.uint16 if len(packed) == 2 * size else np.uint32)
        start = 0
        while start < size:
            take = min(size - start, length - at % length)
            rows.append((docs["row"].iat[number], start, take, size, at // length, at % length,
                         ids[start:start + take].astype("<u4").tobytes()))
            start, at = start + take, at + take
    return pd.DataFrame(rows, columns=["row", "start", "length", "doc_tokens", "sequence_id",
                                       "offset", "ids"])


def pack(docs: DataFrame, vocabulary_path: str, length: int = 2048, separator: int = 1,
         mixture: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source") -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens, with their ids (32-bit numbers).

    ``mixture`` gives the sources' weights; by default each weighs what it holds. When a source
    runs out, the others go on; sources without a weight come last. Every token lies in exactly
    one piece. A null text is empty and takes one separator; rows without a source share a queue;
    rows that repeat an id are documents of their own. No rows give no sequences. Columns other
    than those named are ignored.
    """
    prepare_python(docs.sparkSession)
    tokens = dealt(written(token_ids(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")), vocabulary_path, separator),
        "token-ids"), mixture)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sums = written(tokens.groupBy("shard").agg(F.sum("n").alias("n")), "shard-tokens")
    start = sums.select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("position"))
    id_type = dict(tokens.dtypes)["id"]

    def packed(shard_docs: pd.DataFrame, opening: pd.DataFrame) -> pd.DataFrame:
        shard_docs = shard_docs.sort_values("row", ignore_index=True)
        pieces = pieces_of(shard_docs, int(opening["position"].iloc[0]), length)
        pieces.insert(0, "id", pieces["row"].map(shard_docs.set_index("row")["id"]))
        return pieces.drop(columns="row")

    schema = (f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
    pieces = tokens.groupBy("shard").cogroup(start.groupBy("shard")).applyInPandas(packed, schema)
    return pieces.withColumnRenamed("id", id_col)
