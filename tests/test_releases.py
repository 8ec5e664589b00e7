"""Restatements, releases and servicer transfers on small deliveries made up here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanpanel.operators import deliveries, portfolio
from loanpanel.plans import jobs
from loanpanel.plans.book import Book
from loanpanel.plans.feed import Feed
from loanpanel.rules import FieldRule, Layout
from loanpanel.sources.lines import scan

FIELDS = ("lnId", "servicer", "state")
LAYOUT = Layout("orig", tuple(FieldRule("orig", i, n, "text", None, None, None, "", False, n) for i, n in enumerate(FIELDS)))
FIRST, SECOND = dt.date(2022, 4, 4), dt.date(2022, 7, 5)


def releases(spark):
    orig = [("/a/x", 1, "L1|Old Bank|CA"), ("/a/x", 2, "L2|B|NY"), ("/a/x", 3, "L3||TX"), ("/a/x", 4, "|B|TX"), ("/a/x", 5, "L9|B")]
    later = [
        ("/r/x", 1, "L1| old  bank |CA", FIRST), ("/r/x", 2, "L3|C|TX", FIRST), ("/r/x", 3, "L1|New|CA", FIRST), ("/r/w", 9, "L1|Z|CA", FIRST),
        ("/s/x", 1, "L1|OLD BANK|NV", SECOND), ("/s/x", 2, "L2|B|NY", SECOND), ("/s/x", 3, "L3||TX", SECOND), ("/s/x", 4, "L4|D|TX", SECOND),
    ]
    schema = "path string, line_no bigint, line string"
    return spark.createDataFrame(orig, schema), spark.createDataFrame(later, schema + ", released date")


def test_release_changes(spark):
    got = {(r.released, r.lnId): (r.change, r.fields) for r in deliveries.release_changes(*releases(spark), LAYOUT).collect()}
    assert got == {
        (FIRST, "L1"): ("changed", ["servicer"]),
        (FIRST, "L2"): ("removed", []),
        (FIRST, "L3"): ("changed", ["servicer"]),
        (SECOND, "L1"): ("changed", ["servicer", "state"]),
        (SECOND, "L2"): ("added", []),
        (SECOND, "L3"): ("changed", ["servicer"]),
        (SECOND, "L4"): ("added", []),
    }


def test_servicer_transfers(spark):
    got = sorted(tuple(r) for r in deliveries.servicer_transfers(*releases(spark), LAYOUT).collect())
    assert got == [("L1", FIRST, 1, "OLD BANK", "NEW"), ("L1", SECOND, 2, "NEW", "OLD BANK")]


def test_restated_history(spark):
    schema = "lnId string, month date, path string, line_no bigint, upb float, dq int, reo string, zb string"
    month, failed = dt.date(2017, 5, 1), dt.date(1970, 1, 1)
    rows = [
        ("L1", month, "/late", 1, 5.0, 2, "N", "00"), ("L1", month, "/std", 1, 9.0, 0, "N", "00"), ("L1", month, "/std", 2, 8.0, 0, "N", "00"),
        ("L1", month, "/zz unlisted", 7, 1.0, 1, "N", "00"), ("L1", failed, "/std", 3, 1.0, 1, "N", "00"), ("L2", month, "/std", 4, 1.0, 1, "N", "00"),
    ]
    listing = spark.createDataFrame([("/std", dt.datetime(2022, 1, 3)), ("/late", dt.datetime(2022, 2, 1))], "path string, arrived timestamp")
    got = sorted(tuple(r) for r in deliveries.restated_history(spark.createDataFrame(rows, schema), listing).collect())
    assert got == [
        ("L1", month, 5.0, 2, "N", "00", "/late", 1, 1.0, 1, 4, True),
        ("L2", month, 1.0, 1, "N", "00", "/std", 4, 1.0, 1, 1, False),
    ]


def test_vintage_roll_rates_add_up_to_the_transition_matrix(spark, data_dir):
    book = Book(Feed.from_dir(spark, str(data_dir / "sf0.001")))
    rates = portfolio.vintage_roll_rates(book).cache()
    summed = {(r.from_state, r.to_state): r.n for r in rates.groupBy("from_state", "to_state").agg(F.sum("n").alias("n")).collect()}
    dated = Book(Feed.from_dir(spark, str(data_dir / "sf0.001")))
    dated.static = dated.static.filter("vintage != '1970Q1'")
    assert summed == {(r.from_state, r.to_state): r.n for r in portfolio.delinquency_transition_matrix(dated).collect()}
    shares = rates.groupBy("vintage", "age", "from_state").agg(F.sum("share").alias("s")).filter("abs(s - 1) > 1e-9")
    assert shares.count() == 0


def test_loan_versions(spark):
    got = sorted(tuple(r) for r in deliveries.loan_versions(*releases(spark), LAYOUT, FIRST).collect())
    assert got == [
        ("L1", 1, None, FIRST, "Old Bank", "CA"),
        ("L1", 2, FIRST, SECOND, "New", "CA"),
        ("L1", 3, SECOND, None, "OLD BANK", "NV"),
        ("L2", 1, None, FIRST, "B", "NY"),
        ("L2", 2, SECOND, None, "B", "NY"),
        ("L3", 1, None, FIRST, "", "TX"),
        ("L3", 2, FIRST, SECOND, "C", "TX"),
        ("L3", 3, SECOND, None, "", "TX"),
        ("L4", 1, SECOND, None, "D", "TX"),
    ]


def test_versions_in_force_are_each_delivery(spark, data_dir):
    root = str(data_dir / "sf0.001")
    versions = jobs.loan_versions(spark, root).cache()
    releases_ = spark.read.parquet(f"{root}/release_lines.parquet")
    for released in [r.released for r in releases_.select("released").distinct().collect()]:
        in_force = versions.filter((F.coalesce("valid_from", F.lit(dt.date(1900, 1, 1))) <= released) & (F.coalesce("valid_to", F.lit(dt.date(2100, 1, 1))) > released))
        feed = Feed.from_dir(spark, root)
        lines = scan(releases_.filter(F.col("released") == released), feed.orig).filter("lnId != ''")
        assert sorted(r.lnId for r in in_force.collect()) == sorted(r.lnId for r in lines.select("lnId").distinct().collect())
