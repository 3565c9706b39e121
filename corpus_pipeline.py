"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, table_folder)`` and works on all documents that the stage before
it kept. All but the last return the columns of ``documents``. Between stages the documents are
written to the shared work folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm import decontamination, exact_dedup, jaccard_join, language_id, packing
from cadenza.llm.queries import documents, tokenizer_file
from cadenza.llm.staging import written
from cadenza.sources.tables import table_path


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without text or in a language that cannot be told."""
    return language_id.drop_unidentified(docs, language_id.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the longest of the texts that differ in blanks only."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % common five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, spark.read.parquet(table_path(base_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Lay the remaining documents out in sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), length=2048, separator=1)


STAGES = [
    ("language", keep_identified),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``; returns the packed pieces."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
