"""Small feeds built from text lines for the tests."""

from __future__ import annotations

import datetime as dt

from loanpanel.plans.feed import Feed

AS_OF = dt.date(2022, 1, 1)


def lines_frame(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, line) for path, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def listing_frame(spark, paths: list[str], arrived: dt.datetime = dt.datetime(2022, 1, 3)):
    rows = [(p, 0, arrived) for p in paths]
    return spark.createDataFrame(rows, "path string, bytes bigint, arrived timestamp")


def small_feed(spark, rules, orig: dict[str, list[str]], perf: dict[str, list[str]]) -> Feed:
    rule_df, level_df = rules
    return Feed(
        spark,
        lines_frame(spark, orig),
        lines_frame(spark, perf),
        listing_frame(spark, [*orig, *perf]),
        rule_df,
        level_df,
        AS_OF,
    )
