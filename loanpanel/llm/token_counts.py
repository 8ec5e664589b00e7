"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are never recomputed. A batch of changes is reduced to signed sums and
appended to a ledger under the batch's name; totals are sums over the ledger.
Only a batch's last commit counts, so a retried commit changes nothing, and one
with other changes takes the place of the first.
"""

from __future__ import annotations

import os
import time

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm import words as w
from loanpanel.llm.pieces import SPLIT_PATTERN, Remembered, cut, load_ranks
from loanpanel.plans.sinks import scratch_path, stored

GROUP = ("source", "lang", "tokenizer")
FIRST_VERSION, NEXT_VERSION = "byte_bpe_50k", "byte_bpe_multi_50k"

_COUNTERS: dict[str, Remembered] = {}


def count_tokens(text: Column, version: str, folder: str | None = None) -> Column:
    """Tokens of a text column under the rank file `version` of `folder`; none for null or empty texts."""
    ranks = load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken"))

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        if version not in _COUNTERS:
            encoding = tiktoken.Encoding(version, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
            _COUNTERS[version] = Remembered(lambda new: [len(encoding.encode_ordinary(p)) for p in new])
        known, out = _COUNTERS[version], []
        for part in w.pieces_of(texts):
            split = [cut(t or "") for t in part.to_pylist()]
            known.learn(split)
            out += [sum([known[p] for p in pieces]) for pieces in split]
        return pa.array(out, pa.int64())

    return counts(text)


def inserts(counted: DataFrame) -> DataFrame:
    """Changes that add rows of (source, lang, tokenizer, n_tokens)."""
    return counted.select(*GROUP, F.lit(1).alias("docs"), F.col("n_tokens").alias("tokens"))


def deletes(counted: DataFrame) -> DataFrame:
    """Changes that take rows out which were inserted with these same values."""
    return counted.select(*GROUP, F.lit(-1).alias("docs"), (-F.col("n_tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace rows: what they were goes out, what they are now comes in."""
    return deletes(before).unionByName(inserts(after))


def commit(changes: DataFrame, ledger: str, batch: str) -> None:
    """Append the signed sums of one batch of changes to the ledger at the path `ledger`.

    Groups may have null keys; a null token count adds nothing, and groups that
    come out at nothing are left out. A batch without changes is committed too.
    """
    sums = changes.groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum(F.coalesce("tokens", F.lit(0))).alias("tokens"))
    nothing = changes.sparkSession.createDataFrame([(None, None, None, 0, 0)], "source string, lang string, tokenizer string, docs long, tokens long")
    rows = sums.where("docs != 0 or tokens != 0").unionByName(nothing)
    rows.withColumns({"batch": F.lit(batch), "committed": F.lit(time.time_ns())}).write.mode("append").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens of each group over the last commit of every batch; emptied groups are left out."""
    rows = spark.read.parquet(ledger)
    last = rows.groupBy("batch").agg(F.max("committed").alias("committed"))
    counted = rows.join(last, ["batch", "committed"]).groupBy(*GROUP).agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
    return counted.where("n_docs != 0 or n_tokens != 0")


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Token totals of the corpus through three batches of changes.

    All documents come in as counted by the first vocabulary. Exact copies go
    out, all but the one of smallest id. What is left in other languages than
    English is then recounted by the multilingual vocabulary.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    first = docs.withColumn("n_tokens", count_tokens(F.col("text"), FIRST_VERSION))
    recounted = F.when(F.coalesce(F.col("lang"), F.lit("")) != "en", count_tokens(F.col("text"), NEXT_VERSION))
    counted = stored(
        first.select("doc_id", "source", "lang", "n_tokens", F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"), recounted.alias("next")),
        "token-counts",
    )
    kept = counted.groupBy("content").agg(F.min("doc_id").alias("first"))
    marked = counted.join(kept, "content").withColumn("copy", ~F.col("doc_id").eqNullSafe(F.col("first")))
    old = marked.withColumn("tokenizer", F.lit(FIRST_VERSION))
    changed = marked.where("not copy and next is not null")
    ledger = scratch_path(spark, "token-ledger")
    commit(inserts(old), ledger, "corpus")
    commit(deletes(old.where("copy")), ledger, "exact copies")
    new = changed.select("source", "lang", F.lit(NEXT_VERSION).alias("tokenizer"), F.col("next").alias("n_tokens"))
    commit(revisions(changed.withColumn("tokenizer", F.lit(FIRST_VERSION)), new), ledger, "multilingual vocabulary")
    return totals(spark, ledger)
