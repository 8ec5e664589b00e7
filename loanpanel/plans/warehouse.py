"""A stored loan table that grows with the deliveries.

The table lies under one folder: ``loans``, partitioned by load, file quarter
and delivery folder, and ``loads``, the log of the file pairs in it. A load takes
the pairs that the log lacks, or whose files have arrived again since, and adds
partitions for exactly these. The log is written last and says which load of a
pair counts, so readers never see half a load, and one that was cut short is
simply done again. Nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpanel.functions.paths import folder_of, name_of, quarter_of
from loanpanel.plans.book import PAIR, REGULAR_FOLDERS, Book
from loanpanel.plans.feed import Feed
from loanpanel.plans.sinks import stored
from loanpanel.sources import landing

#: Where a loan row's files belong; these columns follow those of the loan table.
PARTITIONS = ["fileQuarter", "fileFolder"]


def _loads(spark: SparkSession, folder: str) -> DataFrame:
    """The load that counts for each pair, and when its files had arrived."""
    schema = "folder string, quarter string, arrived timestamp, load string"
    try:
        log = spark.read.schema(schema).parquet(f"{folder}/loads")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], schema)
    return log.groupBy(*PAIR).agg(F.max("arrived").alias("loaded"), F.max_by("load", "arrived").alias("load"))


def pairs_to_load(feed: Feed, folder: str) -> DataFrame:
    """File pairs of the regular deliveries that are new or have arrived again: folder, quarter, arrived and their paths."""
    files = landing.data_files(feed.listing).filter(F.col("folder").rlike(REGULAR_FOLDERS))
    pairs = files.groupBy(*PAIR).agg(F.max("arrived").alias("arrived"), F.collect_set("path").alias("paths"))
    return pairs.join(_loads(feed.spark, folder), PAIR, "left").filter("loaded is null or arrived > loaded").drop("loaded", "load")


def _only(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """The lines of some files. The range of their paths reaches the scan, which can skip what lies outside it."""
    low, high = paths.agg(F.min("path"), F.max("path")).first()
    return lines.filter(F.col("path").between(low, high)).join(paths, "path", "left_semi")


def load_deliveries(feed: Feed, folder: str) -> DataFrame:
    """Bring the loan table under ``folder`` up to date with the feed, and return the pairs that this load wrote.

    A regular delivery folder that lacks a file of a quarter stops the load
    before anything is written.
    """
    todo = stored(pairs_to_load(feed, folder), "pairs-to-load")
    if todo.isEmpty():
        return todo
    paths = todo.select(F.explode("paths").alias("path"))
    new = Feed(feed.spark, _only(feed.orig_lines, paths), _only(feed.perf_lines, paths), feed.listing, feed.rules, feed.levels, feed.as_of)
    static = F.col("fileStatic")
    load = F.lit(f"load-{uuid.uuid4().hex}")
    loans = Book(new).loan_table().withColumns({"load": load, "fileQuarter": quarter_of(name_of(static)), "fileFolder": folder_of(static)})
    # Few files for each partition, yet no task with more than its share of a large one.
    even = loans.hint("rebalance", *PARTITIONS).sortWithinPartitions(*PARTITIONS, "lnId")
    even.write.mode("append").partitionBy("load", *PARTITIONS).parquet(f"{folder}/loans")
    todo.select(*PAIR, "arrived", load.alias("load")).write.mode("append").parquet(f"{folder}/loads")
    return todo


def read_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The stored loan table with its file quarter and folder; a filter on either reads only what it names."""
    current = _loads(spark, folder).select("load", F.col("quarter").alias("fileQuarter"), F.col("folder").alias("fileFolder"))
    table = spark.read.parquet(f"{folder}/loans")
    return table.join(current, ["load", *PARTITIONS], "left_semi").select([c for c in table.columns if c != "load"])
