"""Jobs over the text tables of one folder; each takes ``(spark, table_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (bpe_codec, decontamination, exact_dedup, jaccard_join, language_id,
                         licence_scan, packing, quality, secret_scan, token_counts)
from cadenza.sources.tables import table_path


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out quarter."""
    docs = documents(spark, base_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train_language_model(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1,024 tokens."""
    return token_counts.count_tokens(documents(spark, base_dir),
                                     tokenizer_file("byte_bpe_50k.json"), limit=1024)


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe_codec.encode(documents(spark, base_dir).select("doc_id", "text"), path)
    decoded = bpe_codec.decode(encoded, path, text_col="decoded")
    return decoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the copy that stays, and how many copies there are."""
    return exact_dedup.find_copies(documents(spark, base_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    items = spark.read.parquet(table_path(base_dir, "benchmark"))
    found = decontamination.find_contamination(documents(spark, base_dir), items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard_join.near_duplicates(documents(spark, base_dir))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where it names them."""
    found = licence_scan.find_licences(documents(spark, base_dir))
    names = F.filter("places", lambda place: place["is_name"])
    return found.withColumn("names", names).select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min(F.col("names")["start"]).alias("first_word"),
        F.array_max(F.col("names")["start"]).alias("last_word"),
        licence_scan.label_list(F.col("names")).alias("base_labels"),
        licence_scan.label_list(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.col("places")["score"]), F.lit(0.0)).alias("score"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, and how many of them look live or copied.

    A document's source owns it, and each document counts as a repository of its own.
    """
    found = secret_scan.find_secrets(documents(spark, base_dir))

    def count(kind: secret_scan.Kind) -> Column:
        number = secret_scan.KINDS.index(kind)
        return F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("long")

    patterned = F.filter("secrets", lambda s: s["kind"] < len(secret_scan.PATTERN_KINDS))
    return found.select(
        "doc_id", count(secret_scan.ASSIGNED).alias("n_assign"),
        count(secret_scan.ACCESS_KEY).alias("n_access"), count(secret_scan.HEX).alias("n_hex"),
        F.sha2(secret_scan.span_list(patterned), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["copied"])).cast("long").alias("n_copied"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every token of every document goes in training sequences of 2,048 tokens."""
    pieces = packing.pack(documents(spark, base_dir), tokenizer_file("word_bpe_49k.json"),
                          length=2048, separator=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is likely to be good.

    Grades come from the labels: 0 toxic, 1 of low quality, 2 good.
    """
    docs = documents(spark, base_dir)
    labels = spark.read.parquet(table_path(base_dir, "labels")).select(
        "doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
            F.col("quality") == 1, 2).alias("grade"))
    rated = labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2).join(
        docs.select("doc_id", "text"), "doc_id")
    model = quality.train_grades(rated)
    return quality.predict_grades(docs, model, wanted=2).withColumn(
        "keep", F.col("p_wanted") >= 0.5)
