"""Loading deliveries one after another gives the table that one load gives."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanpanel.plans import jobs
from loanpanel.plans.book import Book
from loanpanel.plans.feed import Feed
from loanpanel.plans.warehouse import load_deliveries, read_loans


def content(table) -> list:
    columns = [c for c in table.columns if c not in ("fileQuarter", "fileFolder")]
    return sorted(r[0] for r in table.select(F.to_json(F.struct(*columns))).collect())


def files(folder) -> dict[str, set[str]]:
    """Names of the stored files by partition."""
    out = {}
    for f in Path(folder, "loans").rglob("*.parquet"):
        out.setdefault(str(f.parent.relative_to(Path(folder, "loans"))), set()).add(f.name)
    return out


def test_each_load_writes_only_what_is_new(spark, data_dir, tmp_path):
    root, folder = str(data_dir / "sf0.001"), str(tmp_path / "warehouse")
    feed = jobs.feed(spark, root)
    changed = lambda listing, orig=None: Feed(feed.spark, feed.orig_lines if orig is None else orig, feed.perf_lines, listing, feed.rules, feed.levels)
    quarter = F.regexp_extract("path", r"(\d{4}Q\d)\.txt", 1)

    early = load_deliveries(changed(feed.listing.filter(quarter < "2017Q1")), folder)
    assert {r.quarter for r in early.collect()} == {f"{y}Q{q}" for y in (2014, 2015, 2016) for q in (1, 2, 3, 4)}
    first = files(folder)
    later = load_deliveries(feed, folder)
    assert {r.quarter for r in later.collect()} == {f"{y}Q{q}" for y in (2017, 2018, 2019) for q in (1, 2, 3, 4)}
    both = files(folder)
    assert {p: both[p] for p in first} == first and len(both) > len(first)
    assert load_deliveries(feed, folder).isEmpty() and files(folder) == both

    whole = jobs.load_directory(spark, root)
    table = read_loans(spark, folder)
    assert table.columns == [*whole.columns, "fileQuarter", "fileFolder"]
    assert content(table) == content(whole)
    assert all(table.schema[c].metadata.get("comment") for c in whole.columns if whole.schema[c].dataType.typeName() != "array")

    # One file arrives again with fewer loans.
    path = table.filter("fileQuarter = '2016Q2' and standard = 'Y'").first().fileStatic
    again = F.when(F.col("path") == path, F.lit(dt.datetime(2023, 1, 1))).otherwise(F.col("arrived"))
    fewer = feed.orig_lines.filter((F.col("path") != path) | (F.col("line_no") == 1))
    reload = changed(feed.listing.withColumn("arrived", again), fewer)
    assert load_deliveries(reload, folder).count() == 1
    after = files(folder)
    assert {p: after[p] for p in both} == both and len(after) == len(both) + 1
    assert content(read_loans(spark, folder)) == content(Book(reload).loan_table())


def test_a_missing_file_stops_the_load(spark, data_dir, tmp_path):
    feed = jobs.feed(spark, str(data_dir / "sf0.001"))
    lost = feed.manifest.filter("folder like '%/std/' and quarter = '2016Q2'").first().monthly_path
    holed = Feed(feed.spark, feed.orig_lines, feed.perf_lines, feed.listing.filter(F.col("path") != lost), feed.rules, feed.levels)
    with pytest.raises(ValueError, match="lacks its monthly file"):
        load_deliveries(holed, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()
