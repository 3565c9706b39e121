"""Large tables as numbered pages, each of which can be read without the others.

Every page is a folder of its own, so a reader of one page touches no other. A small index lists
the first and last key of each page, for readers who know only the last key that they have seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.keys import dense_index


def write_pages(rows: DataFrame, key: str, size: int, folder: str,
                page: str = "page", position: str = "position") -> None:
    """Cut ``rows``, in ascending order of the unique ``key``, into pages of ``size`` rows.

    Adds the number of the page and the position within it, both from 1. Only the last page may
    be shorter. The folder must be new. A null key comes first.
    """
    spark = rows.sparkSession
    place = F.col("_place")
    numbered = dense_index(rows, [key], "_place").withColumn(
        page, (F.floor(place / size) + 1).cast("int")).withColumn(
        position, (place % size + 1).cast("int")).drop("_place")
    # Tasks hold ranges of keys, so a page comes from neighbouring tasks and in few files.
    numbered.limit(0).write.parquet(f"{folder}/columns")  # so that no rows can be read, too
    numbered.write.partitionBy(page).parquet(f"{folder}/pages")
    read_pages(spark, folder).groupBy(page).agg(
        F.min(key).alias("first"), F.max(key).alias("last")).write.parquet(f"{folder}/index")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages; a filter on the page number reads those pages alone."""
    columns = spark.read.parquet(f"{folder}/columns").schema
    return spark.read.schema(columns).parquet(f"{folder}/pages")


def page_after(spark: SparkSession, folder: str, key: str, last, page: str = "page") -> DataFrame:
    """The rows that follow the key ``last``, as far as the page that they begin on goes."""
    index = spark.read.parquet(f"{folder}/index")
    number = index.where(F.col("last") > last).agg(F.min(page)).first()[0]
    return read_pages(spark, folder).where((F.col(page) == F.lit(number)) & (F.col(key) > last))
