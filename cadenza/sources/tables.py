"""Typed readers for the source tables.

Every table is read with its explicit schema (never inferred), so a drifting file
fails loudly instead of changing types downstream. Parquet scans push filters and
column selections down, so callers only pay for the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.schemas import SOURCE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A glob over the table's file(s), usable as a file-stream source whether the
    table is one Parquet file or a folder of part files."""
    return f"{base_dir.rstrip('/')}/{name}.parquet*"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(base_dir, name))


class SourceTables:
    """Lazy accessor for the source tables under one folder: ``src.usuario`` etc."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


# Tables with what the sources gained after the first extract.
SECOND_EXTRACT = {"usuario": "usuario_nuevo", "cancion": "cancion_nueva", "fecha": "fecha_nueva",
                  "interacciones": "interacciones_nuevas"}


class GrownSources(SourceTables):
    """The source tables after their second extract.

    Its rows replace those with the same id (the first column). Events are never replaced, only
    added with higher ids, so that a filter on new events reads no old ones.
    """

    def __getattr__(self, name: str) -> DataFrame:
        table = super().__getattr__(name)
        if name not in SECOND_EXTRACT:
            return table
        added = self.spark.read.schema(table.schema).parquet(
            table_path(self.base_dir, SECOND_EXTRACT[name]))
        if name != "interacciones":
            key = table.columns[0]
            table = table.join(added.select(key), key, "left_anti")
        return table.unionByName(added)
