"""Benchmark decontamination: word windows of test items searched in training texts.

The distinct windows of all test items form a hash table that is broadcast. Every window of
every text is looked up in it by hash, and a hit counts only if its words are equal. All work on
a text happens while its row is scanned; only the hits are shuffled.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import without_rows, written

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10

# Windows broadcast at once, some 100 bytes each. A larger set is searched in several scans.
WINDOWS_A_SCAN = 1_000_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave all other letters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def normalised_words(text_col: str) -> Column:
    """The lower-cased words of a text: runs of letters and digits; none for null."""
    text = ascii_lower(F.coalesce(text_col, F.lit("")))
    return F.regexp_extract_all(text, F.lit(WORDS), F.lit(0))


def item_windows(items: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows of the items, each with its hash, its size and the ids it occurs in.

    An item shorter than a window is one window of its own size; an item without words has none.
    """
    words = items.select(F.col(item_col).cast("string").alias("item"),
                         normalised_words(text_col).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    return (words.where(F.size("words") > 0)
            .select("item", "words", size.alias("size"),
                    F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"))
            .select("item", "size", F.slice("words", F.col("at"), F.col("size")).alias("window"))
            .groupBy("window", "size").agg(F.collect_set("item").alias("items"))
            .withColumn("hash", F.xxhash64("window")))


def scan(docs: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Occurrences of ``windows`` in the texts, and each text's first position in any case."""
    at = docs.select("id", "row", "words", F.size("words").alias("n_words"),
                     F.posexplode_outer("words").alias("at", "word")).drop("word")
    if len(sizes) > 1:
        at = at.withColumn("window_size", F.explode(F.array(*map(F.lit, sizes))))
    else:
        at = at.withColumn("window_size", F.lit(sizes[0]))
    found = F.slice("words", F.coalesce("at", F.lit(0)) + 1, F.col("window_size"))
    looked_up = at.join(F.broadcast(windows), F.xxhash64(found) == F.col("hash"), "left")
    hit = F.coalesce(F.col("window") == found, F.lit(False))
    return looked_up.where(hit | (F.coalesce("at", F.lit(0)) == 0)).select(
        "id", "row", "n_words", F.when(hit, F.col("items")).alias("items"),
        F.when(hit, F.struct("at", (F.col("at") + F.col("size")).alias("end"))).alias("span"))


def covered_words(spans: str) -> Column:
    """Words inside any of the (at, end) spans of an array."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda seen, span: F.struct(
            (seen["words"] + F.greatest(span["end"] - F.greatest(span["at"], seen["upto"]),
                                        F.lit(0))).alias("words"),
            F.greatest(seen["upto"], span["end"]).alias("upto")),
        lambda seen: seen["words"].cast("long"))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: ``n_words``, ``n_hit`` (words inside a test window), ``items``
    (sorted ids of the test items found) and ``spans`` (word positions of the windows, end
    exclusive).

    A null or empty text has no words, and a null or empty item no windows. Rows that repeat an
    id are searched row by row. Columns other than those named are ignored.
    """
    windows = written(item_windows(items, item_col, item_text_col, window), "test-windows")
    counts = {r["size"]: r["count"] for r in windows.groupBy("size").count().collect()}
    scans = max(1, math.ceil(sum(counts.values()) / WINDOWS_A_SCAN))
    texts = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                        normalised_words(text_col).alias("words"))
    hits = scan(texts, windows.where(F.pmod("hash", F.lit(scans)) == 0), sorted(counts) or [window])
    for part in range(1, scans):
        hits = hits.union(scan(texts, windows.where(F.pmod("hash", F.lit(scans)) == part),
                               sorted(counts)))
    found = hits.groupBy("id", "row").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set("span").alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return found.select(F.col("id").alias(id_col), "n_words",
                        covered_words("spans").alias("n_hit"), "items", "spans")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a window of any test item.

    Rows that repeat an id are judged together: one hit removes them all.
    """
    found = find_contamination(docs, items, id_col=id_col, text_col=text_col)
    return without_rows(docs, found.where(F.col("n_hit") > 0), [id_col])
