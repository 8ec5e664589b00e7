"""Which deliveries a book holds, and what stops a load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanpanel.plans import jobs
from loanpanel.plans.book import Book
from loanpanel.plans.feed import Feed


def without(feed: Feed, path: str) -> Feed:
    return Feed(feed.spark, feed.orig_lines, feed.perf_lines, feed.listing.filter(F.col("path") != path), feed.rules, feed.levels)


def test_a_missing_file_stops_the_book_and_late_files_do_not(spark, data_dir):
    feed = Feed.from_dir(spark, str(data_dir / "sf0.001"))
    folders = {r.folder for r in Book(feed).monthly.select("folder").distinct().collect()}
    assert folders and all(f.endswith(("/std/", "/excl/")) for f in folders)
    lost = feed.manifest.filter("folder like '%/std/' and quarter = '2016Q2'").first()
    with pytest.raises(ValueError, match="2016Q2 .*/std/ lacks its monthly file"):
        Book(without(feed, lost.monthly_path))


def test_other_arrivals_change_no_validated_value(spark, data_dir):
    feed = Feed.from_dir(spark, str(data_dir / "sf0.001"))
    early = feed.listing.limit(1).withColumn("arrived", F.lit(dt.datetime(2001, 1, 1)))
    other = Feed(spark, feed.orig_lines, feed.perf_lines, feed.listing.unionByName(early), feed.rules, feed.levels)
    failed = [f.monthly.filter("month = date'1970-01-01'").count() for f in (feed, other)]
    assert failed[0] == failed[1]


def test_appended_loans_read_back_like_one_load(spark, data_dir):
    root = str(data_dir / "sf0.001")
    whole, stored = jobs.load_directory(spark, root), jobs.stored_loan_table(spark, root)
    keys = ["lnId", "fileStatic", "fileMonthly"]
    as_text = lambda t: sorted(tuple(r) for r in t.select(*keys, F.hash(F.to_json(F.struct("monthly")))).collect())
    assert as_text(stored) == as_text(whole)
    assert [f.metadata.get("comment") for f in stored.schema] == [f.metadata.get("comment") for f in whole.schema]
    last = jobs.load_quarter(spark, root)
    pair = last.select("fileStatic", "fileMonthly").distinct().collect()
    assert len(pair) == 1
    assert last.count() == whole.filter((F.col("fileStatic") == pair[0].fileStatic)).count()
