"""Fixity audit of web archive replicas by hash trees over offset ranges.

Records are leaves. A node of the tree covers a range of offsets in one archive and hashes the
nodes of the ranges inside it, so equal roots mean equal archives. Only where two replicas
disagree does the audit go down, level by level, to the records that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadenza.llm.staging import written

LEAF_RANGE = 1 << 20
FANOUT = 16


def warc_records(pages: DataFrame, archive: Column, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Pages as WARC response records: ``archive``, ``offset`` in it and the record's bytes.

    ``archive`` names each page's file; files are of bounded size, and records lie in them in
    order of the id. A null page has an empty body.
    """
    body = F.coalesce(F.col(html_col), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(F.col(url_col), F.lit("")), F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    rows = pages.select(archive.alias("archive"), F.col(id_col).alias("id"),
                        record.cast("binary").alias("record"))
    before = Window.partitionBy("archive").orderBy("id", F.xxhash64("record")).rowsBetween(
        Window.unboundedPreceding, -1)
    size = F.octet_length("record").cast("long")
    return rows.select("archive", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("offset"),
                       "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves: one hash a record. Records that repeat an offset are hashed together."""
    return records.select("archive", "offset", F.sha2("record", 256).alias("hash")).groupBy(
        "archive", "offset").agg(F.array_join(F.array_sort(F.collect_list("hash")), "").alias("hash"))


def parents(nodes: DataFrame, width: int) -> DataFrame:
    """The nodes one level up, each over ``width`` bytes of offsets."""
    start = F.floor(F.col("offset") / width) * width
    children = F.array_sort(F.collect_list(F.struct("offset", "hash")))
    return nodes.groupBy("archive", start.alias("offset")).agg(
        F.sha2(F.to_json(children), 256).alias("hash"))


def hash_tree(records: DataFrame, name: str) -> list[DataFrame]:
    """All levels of the trees of all archives, from the records up to one root an archive."""
    levels, width = [written(record_hashes(records), f"{name}-leaves")], LEAF_RANGE
    last = levels[0].agg(F.max("offset")).first()[0] or 0
    while True:
        levels.append(written(parents(levels[-1], width), f"{name}-ranges"))
        if width > last:
            return levels
        width *= FANOUT


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes that differ, with the hash of each side; null where a side lacks the node."""
    one, other = [nodes.select([F.col(c).alias(f"{side}_{c}") for c in ("archive", "offset", "hash")])
                  for side, nodes in (("left", left), ("right", right))]
    archive, offset, same_hash = [F.col(f"left_{c}").eqNullSafe(F.col(f"right_{c}"))
                                  for c in ("archive", "offset", "hash")]
    return one.join(other, archive & offset, "full").where(~same_hash).select(
        F.coalesce("left_archive", "right_archive").alias("archive"),
        F.coalesce("left_offset", "right_offset").alias("offset"), "left_hash", "right_hash")


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas differ: ``archive``, ``offset`` and ``fault``.

    Both tables have ``archive``, ``offset`` and ``record``. The fault is ``changed``,
    ``missing`` (from the replica) or ``extra``. Null records hash alike; records without an
    archive or an offset are compared as those of one more archive or offset; other columns are
    ignored; two empty tables agree.
    """
    one, other = hash_tree(primary, "primary"), hash_tree(replica, "replica")
    while len(one) < len(other):
        one.append(written(parents(one[-1], LEAF_RANGE * FANOUT ** (len(one) - 1)), "primary-ranges"))
    while len(other) < len(one):
        other.append(written(parents(other[-1], LEAF_RANGE * FANOUT ** (len(other) - 1)),
                             "replica-ranges"))
    found = differing(one[-1], other[-1])
    for level in range(len(one) - 2, -1, -1):
        width = LEAF_RANGE * FANOUT ** level
        branch = found.select(F.col("archive").alias("branch_archive"),
                              F.col("offset").alias("branch")).distinct()
        inside = F.floor(F.col("offset") / width) * width
        below = (F.col("archive").eqNullSafe(F.col("branch_archive"))
                 & inside.eqNullSafe(F.col("branch")))
        found = differing(*[side[level].join(branch, below, "left_semi") for side in (one, other)])
    return found.select("archive", "offset", F.when(F.col("right_hash").isNull(), "missing").when(
        F.col("left_hash").isNull(), "extra").otherwise("changed").alias("fault"))
