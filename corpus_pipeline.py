"""Prepares a corpus for training: five stages from raw documents to token ids.

Every stage takes the session, the documents that the stage before it left, and
the folder of the tables, and returns documents. `run` stores each stage's
result in the shared folder, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanpanel.llm.byte_bpe import with_tokens
from loanpanel.llm.decontaminate import drop_contaminated
from loanpanel.llm.line_dedup import drop_repeated_lines
from loanpanel.llm.ngram_join import keep_one_of_each
from loanpanel.llm.quality import keep_good
from loanpanel.plans.sinks import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects texts that are too short, repeat themselves or are mostly symbols."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that stand in an earlier document, or earlier in the same one."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return keep_one_of_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that are largely passages of the benchmark, and cuts such passages out of the others."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's token ids."""
    return with_tokens(docs)


STAGES = [("quality", quality), ("lines", lines), ("near duplicates", near_duplicates), ("benchmark", benchmark), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table, in order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
