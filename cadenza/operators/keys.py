"""Surrogate keys, dense positions and insert-missing merges.

A global ``row_number()`` runs in a single task. Here positions are computed the way
``zipWithIndex`` does it, but on DataFrames: range-partition and sort by the order
columns, checkpoint so every later read sees the same partitions, count the rows of
each partition (one small row per partition reaches the driver), and add each
partition's offset to the row's position within its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_index(df: DataFrame, order_cols, index_col: str, start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``index_col`` = start + 0-based position of the row in ``order_cols`` order.

    Ties in ``order_cols`` get distinct, arbitrary positions. Work is spread over
    ``partitions`` range partitions (default: the shuffle partition count).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order_cols)
    tagged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    stats = (tagged.groupBy("_pid")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("m"))
                   .collect())
    sizes = {r["_pid"]: (r["n"], r["m"]) for r in stats}
    offsets, base_mid, running = [], [], 0
    for pid in range(max(sizes) + 1 if sizes else 0):
        cnt, first = sizes.get(pid, (0, 0))
        offsets.append(running)
        base_mid.append(first)
        running += cnt
    if not offsets:
        return tagged.drop("_pid", "_mid").withColumn(index_col, F.lit(None).cast("long"))
    off = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    first = F.element_at(F.array(*[F.lit(m).cast("long") for m in base_mid]), F.col("_pid") + 1)
    return (tagged.withColumn(index_col, F.lit(start).cast("long") + off + (F.col("_mid") - first))
                  .drop("_pid", "_mid"))


def max_key(df: DataFrame, key: str) -> int:
    """Largest key of a table, or 0 when it is empty."""
    row = df.agg(F.max(key).alias("m")).collect()[0]
    return int(row["m"]) if row["m"] is not None else 0


def null_safe_match(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def distinct_members(df: DataFrame, key_cols) -> DataFrame:
    """Distinct tuples; nulls count as equal values."""
    return df.select(*key_cols).dropDuplicates(list(key_cols))


def insert_missing(existing: DataFrame | None, incoming: DataFrame, key_cols, id_col: str,
                   start: int | None = None) -> DataFrame:
    """New members only: distinct ``incoming`` rows (by ``key_cols``, nulls equal)
    absent from ``existing``, numbered from max(existing id) + 1 in key order.
    Existing ids never change; other incoming columns ride along.

    This is ``INSERT ... ON CONFLICT DO NOTHING`` on the natural key.
    """
    members = missing_members(existing, incoming, key_cols)
    if existing is not None and start is None:
        start = max_key(existing, id_col) + 1
    numbered = dense_index(members, list(key_cols), id_col, start=start or 1)
    return numbered.select(id_col, *incoming.columns)


def missing_members(existing: DataFrame | None, incoming: DataFrame, key_cols) -> DataFrame:
    """Distinct ``incoming`` rows (by ``key_cols``, nulls equal) that ``existing`` lacks."""
    members = incoming.dropDuplicates(list(key_cols))
    if existing is None:
        return members
    known = existing.select(*key_cols)
    return members.join(known, null_safe_match(members, known, key_cols), "left_anti")


def with_new_ids(existing: DataFrame | None, rows: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with ids above those of ``existing``, given without sorting or counting.

    The ids are unique but leave gaps, and another run of the same plan may deal them out
    differently. Write the result and read it from there.
    """
    last = F.lit(0) if existing is None else F.coalesce(
        existing.agg(F.max(id_col)).scalar(), F.lit(0))
    return rows.select((last + 1 + F.monotonically_increasing_id()).alias(id_col), *rows.columns)


def attach_id(df: DataFrame, dim: DataFrame, key_cols, id_col: str, as_name: str | None = None,
              how: str = "inner") -> DataFrame:
    """Add ``dim``'s ``id_col`` (as ``as_name``) by null-safe match on ``key_cols``.

    The dimension's columns are renamed first, so repeated lookups into the same
    dimension never produce ambiguous references.
    """
    key_cols = list(key_cols)
    as_name = as_name or id_col
    d = dim.select(F.col(id_col).alias(as_name), *[F.col(c).alias(f"_k_{c}") for c in key_cols])
    cond = None
    for c in key_cols:
        e = df[c].eqNullSafe(d[f"_k_{c}"])
        cond = e if cond is None else cond & e
    return df.join(d, cond, how).drop(*[f"_k_{c}" for c in key_cols])
