"""Jobs over a folder of tables: each applies one operation to its whole table.

Every function takes the session and the folder that holds
``documents.parquet`` and ``benchmark.parquet``.  The tokenizer definition
is the file ``word_bpe_49k.json`` in the folder that the environment
variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import (
    bpe,
    decontamination,
    language,
    licences,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    sharding,
    token_files,
)
from wardlens.sources.workspace import work_dir

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and the web policy's verdict for every document."""
    rows = quality.ledger(quality.measure(documents(spark, sf_dir)))
    return rows.select(
        "doc_id",
        *quality.MEASURES[:5],
        (~quality.passes("base@1")).alias("base_failed"),
        quality.passes("web@1").alias("kept"),
        "fail_bits",
        *quality.MEASURES[5:],
    )


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses when passages of earlier documents are cut out."""
    return repeated_passages.removal_digests(documents(spark, sf_dir))


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents by shard and report where each one lies."""
    out = work_dir(spark, "shards")
    stored = sharding.write_shards(documents(spark, sf_dir), SHARDS, out)
    return stored.select("doc_id", "slot", "shard", F.length("text").cast("long").alias("stored_chars"))


def stored_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids to seekable files and read them back."""
    out = work_dir(spark, "tokens")
    token_files.write_token_files(documents(spark, sf_dir), tokenizer or tokenizer_file(), out)
    return token_files.stored_checksums(spark, out)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language from four fifths of the labelled ones."""
    docs = documents(spark, sf_dir)
    kept_out = language.held_out(F.col("doc_id"))
    prototypes = language.learn_prototypes(docs.where(~kept_out))
    return language.predict_language(docs, prototypes, ["doc_id"]).select(
        "doc_id", kept_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_digests(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document and digest both results."""
    return bpe.encoding_digests(documents(spark, sf_dir), tokenizer or tokenizer_file())


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return licences.find_licences(documents(spark, sf_dir))


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.find_overlaps(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree by 80 in 100, and which document of each is kept."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, sf_dir), width=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and say where every piece lies."""
    return packing.packed_pieces(documents(spark, sf_dir), tokenizer or tokenizer_file("byte_bpe_50k.json"))
