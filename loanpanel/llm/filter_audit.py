"""How corpus filters interact: what each removes in every order in which they could run.

Every document gets a mask of the filters that it fails. The number of
documents with each mask is all that is needed to say what any order of the
filters removes at each of its steps.

One filter looks at other documents: it fails exact copies of earlier texts.
Texts are far too large to shuffle for that. Instead each text adds one to a
few counters, picked by its hash, out of a fixed set of them: a counting Bloom
filter. Tasks count on their own, and Spark adds their counters up. A text with
a counter at one has no copy anywhere. Only the texts left, the copies and a
few others, are grouped by their full text to find the first of each group.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.llm.marks import mark, with_mark
from loanpanel.plans.sinks import stored

#: Counters for each document; with two picked by a text, about one unique text in twenty is taken for a possible copy.
COUNTERS_PER_TEXT = 8
#: At most so many counters, whose marks take 128 MB in each executor. Beyond 10^8 texts more of them are grouped than need be.
MOST_COUNTERS = 1 << 30

_WORD_BREAK = r"[\x20\x09-\x0D]+"


def _picks(text_hash: Column, counters: int) -> list[Column]:
    """The counters of a text, from both halves of its hash. `counters` is a power of two."""
    return [F.shiftrightunsigned(text_hash, bits).bitwiseAND(F.lit(counters - 1)) for bits in (0, 32)]


def _marks(hashes: DataFrame, counters: int) -> DataFrame:
    """Count all of `hashes`, and mark the counters that are beyond one."""
    counts = hashes.select(F.explode(F.array(*_picks(F.col("hash"), counters))).alias("counter")).groupBy("counter").count()
    return stored(mark(counts.where("count > 1"), F.col("counter")), "copy-marks")


def _possible_copies(rows: DataFrame, marks: DataFrame, counters: int) -> DataFrame:
    """Those `rows` whose `hash` has no counter at one."""
    for pick in _picks(F.col("hash"), counters):
        rows = with_mark(rows, pick, marks, "marked").where("marked").drop("marked")
    return rows


def failed_filters(docs: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """doc_id, part and `mask` of every row of `docs` (doc_id, text, part).

    Bit i of `mask` stands for the i-th of `filters`, each a condition under
    which a document fails; a null condition is a pass. The bit after them
    stands for an exact copy of a text with a smaller doc_id. Null texts count
    as empty ones. A row without an id is no copy, and makes no other row one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("part", F.lit("")).alias("part"))
    own = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    text_hash = F.xxhash64("text").alias("hash")
    masks = stored(docs.select("doc_id", "part", own.alias("mask"), text_hash), "filter-masks")

    with_id = masks.where("doc_id is not null")
    counters = min(MOST_COUNTERS, 1 << (COUNTERS_PER_TEXT * with_id.count()).bit_length())
    marks = _marks(with_id, counters)
    texts = _possible_copies(docs.where("doc_id is not null").select("doc_id", "text", text_hash), marks, counters)
    first = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "hash", F.lit(True).alias("is_first"))
    # What may be a copy and is not the first of its text is one.
    copies = _possible_copies(with_id, marks, counters).select("doc_id", "hash").distinct().join(first.distinct(), ["doc_id", "hash"], "left_anti")
    marked = masks.join(copies.withColumn("copy", F.lit(1 << len(filters))), ["doc_id", "hash"], "left")
    return marked.select("doc_id", "part", (F.col("mask") + F.coalesce("copy", F.lit(0))).alias("mask"))


def _steps(letters: str) -> Column:
    """Every order of the filters and step in it: filter_order, step, the step's filter and those before it as masks."""
    bit = {x: 1 << i for i, x in enumerate(letters)}
    rows = [
        {"filter_order": "".join(order), "step": i + 1, "own": bit[x], "before": sum(bit[y] for y in order[:i])}
        for order in permutations(letters)
        for i, x in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<filter_order: string, step: int, own: int, before: int>>")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str) -> DataFrame:
    """What every filter does at every place in every order, for each part of a corpus.

    `docs` and `filters` are as for `failed_filters`; filters have one letter
    each, and `copies` is that of the copy filter. `labels` (doc_id, quality,
    toxic) marks good documents by quality 1 and toxic ones by toxic 1; of
    repeated labels any that says so counts. Per part, filter_order and step,
    numbers of documents: kept, removed, redundant (fails this filter, but was
    removed before), unique_fails (fails no other filter), good_lost and
    toxic_lost (removed here), and shapley (what the filter removes, added up
    over all orders). A part with no failing document has all its rows too;
    an empty table has no parts.
    """
    letters = "".join(filters) + copies
    marks = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")])
    failed = failed_filters(docs, filters).join(marks, "doc_id", "left")
    counted = failed.groupBy("part", "mask").agg(F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic")])
    # A part has at most one entry for each mask.
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "quality", "toxic")).alias("masks"))
    rows = parts.select("part", "masks", F.inline(_steps(letters)))

    def total(what, chosen) -> Column:
        return F.aggregate(F.filter("masks", chosen), F.lit(0).cast("long"), lambda sum_, m: sum_ + what(m))

    own, before = F.col("own"), F.col("before")
    fails = lambda m: m.mask.bitwiseAND(own) > 0
    gone = lambda m: m.mask.bitwiseAND(before) > 0
    removed_here = lambda m: fails(m) & ~gone(m)
    number = lambda m: m.n
    orders = factorial(len(letters))
    return rows.select(
        "part",
        "filter_order",
        "step",
        total(number, lambda m: m.mask.bitwiseAND(own + before) == 0).alias("kept"),
        total(number, removed_here).alias("removed"),
        total(number, lambda m: fails(m) & gone(m)).alias("redundant"),
        total(number, lambda m: m.mask == own).alias("unique_fails"),
        total(lambda m: m.quality, removed_here).alias("good_lost"),
        total(lambda m: m.toxic, removed_here).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in as many orders.
        total(lambda m: m.n * (F.lit(orders) / F.bit_count(m.mask)).cast("long"), fails).alias("shapley"),
    )


def common_filters() -> dict[str, Column]:
    """Few words, few different words, many capitals, and characters of markup or code."""
    text = F.col("text")
    words = F.array_remove(F.split(text, _WORD_BREAK), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Audit the common filters and exact copies (E) over all documents, for each source."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("part", F.col("source"))
    return audit_filters(docs, spark.read.parquet(f"{root}/labels.parquet"), common_filters(), "E")
