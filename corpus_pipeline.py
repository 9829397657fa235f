"""From raw documents to token ids in five stages.

Each stage is a function of the session, the documents that the stage
before it kept, and the folder of tables.  ``run`` stores what a stage
returns as Parquet under ``spark.checkpoint.dir`` and reads it again for the
next one, so a lost executor costs no more than the running stage.  All
stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import bpe, decontamination, language, near_duplicates, repeated_passages
from wardlens.llm.queries import documents, tokenizer_file
from wardlens.llm.stages import unused
from wardlens.sources.sinks import write_table
from wardlens.sources.workspace import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the recognised language in ``lang``; documents without a letter go.

    If no document is labelled there is nothing to learn from, and ``lang`` stays as it is.
    """
    prototypes = language.learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found, score = (unused(c, docs.columns) for c in ("lang_pred", "score"))
    known = language.predict_language(docs, prototypes, added=(found, score))
    return known.where(F.col(found) != language.UNKNOWN).withColumn("lang", F.col(found)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and count the characters that are left."""
    left = repeated_passages.without_repeated_passages(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs, tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_texts),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; returns the stored token ids."""
    folder, docs = work_dir(spark, "corpus"), documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name.replace(' ', '_')}")
    return docs
