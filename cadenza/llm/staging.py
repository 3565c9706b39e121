"""Intermediate tables written to the shared work folder.

Writing cuts the lineage: a lost executor costs the tasks of one step, never the steps
before it, and a text that has been read and digested once is not read again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import fresh_dir, ship_package

# Keys broadcast at most, some 100 bytes each; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

# Texts handed to a Python worker at once; long texts then stay within its memory.
BATCH_ROWS = "1000"


def prepare_python(spark: SparkSession) -> None:
    """Make this package importable in Python workers and send them texts in small batches."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


@lru_cache(maxsize=1)
def worker_table(make: Callable, *source):
    """The one large table that a Python worker keeps from task to task.

    The table of the next operator takes its place, so that a chain of them needs no more memory
    than the largest one.
    """
    return make(*source)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new shared folder and return it as a table read from there."""
    spark = df.sparkSession
    folder = fresh_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def without_rows(docs: DataFrame, dropped: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``docs`` whose ``keys`` are not in ``dropped``; nulls equal each other."""
    dropped = written(dropped.select([F.col(k).alias(f"_dropped_{k}") for k in keys]), "dropped")
    few = dropped.count() <= BROADCAST_ROWS
    same = [docs[k].eqNullSafe(dropped[f"_dropped_{k}"]) for k in keys]
    return docs.join(F.broadcast(dropped) if few else dropped.hint("shuffle_hash"), same,
                     "left_anti")
