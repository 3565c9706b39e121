"""Exact duplicates, with the most copied texts handled apart.

Texts are compared by the SHA-256 of their normalised form. A Misra-Gries sketch names every
digest that may hold a thousandth of all rows. Those few groups are counted exactly, and their
winners are broadcast, so that copies of a much repeated text never meet in one task. All other
digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import without_rows, written

BLANKS = r"[\x20\x09-\x0D]+"

# The sketch tracks 16,384 digests, which finds every one that holds 0.1 % of the rows: its
# error is at most 3.5 / 16,384 of them. At most 1,000 digests can hold that much.
HOT_SHARE = 0.001
TRACKED = 16_384


def text_digest(text_col: str = "text") -> Column:
    """SHA-256 of a text without its blanks; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text_col, F.lit("")), BLANKS, ""), 256))


def frequent_hashes(hashes: DataFrame, share: float = HOT_SHARE,
                    tracked: int = TRACKED) -> DataFrame:
    """Values of the column ``hash`` that may hold ``share`` of the rows: 1 / share at most."""
    top = hashes.agg(F.count("*").alias("total"),
                     F.expr(f"approx_top_k(hash, {round(1 / share)}, {tracked})").alias("top"))
    return (top.select("total", F.inline("top"))
            .where(F.col("count") >= F.greatest(F.lit(2), F.col("total") * share / 2))
            .select(F.col("item").alias("hash")))


def group_winners(digests: DataFrame) -> DataFrame:
    """For each digest its size and the row that stays: longest text, then smallest id."""
    return digests.groupBy("digest").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("shorter"), "id", "row")).alias("winner"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``keep_id`` (the id of the copy that stays), ``group_size``,
    ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without their blanks; a null text counts as empty,
    and all empty texts are copies of one another. The copy with the most characters stays,
    then the one with the smallest id (null first); of rows that also repeat the id, one stays.
    Columns other than the id and the text are ignored.
    """
    digests = written(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.length(F.coalesce(text_col, F.lit(""))).alias("n_chars"),
        text_digest(text_col).alias("digest")), "digests")
    suspects = F.broadcast(frequent_hashes(digests.select(F.xxhash64("digest").alias("hash"))))
    hot = written(group_winners(digests.join(
        suspects, F.xxhash64("digest") == F.col("hash"), "left_semi")), "hot-digests")
    hot_rows = digests.join(F.broadcast(hot), "digest")
    others = digests.join(F.broadcast(hot), "digest", "left_anti")
    return hot_rows.unionByName(others.join(group_winners(others), "digest")).select(
        F.col("id").alias(id_col), F.col("winner.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns."""
    marked = docs.withColumn("_digest", text_digest(text_col))
    texts = find_copies(docs, id_col, text_col).groupBy(
        F.col(id_col), F.unhex("text_sha256").alias("_digest")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows"))
    kept = without_rows(marked, texts.where(~F.col("kept")), [id_col, "_digest"])
    repeated = texts.where(F.col("kept") & (F.col("rows") > 1))
    if not repeated.isEmpty():
        once = without_rows(kept, repeated, [id_col, "_digest"])
        kept = once.unionByName(kept.join(repeated.select("_digest"), "_digest", "left_semi")
                                .dropDuplicates(["_digest"]))
    return kept.drop("_digest")
