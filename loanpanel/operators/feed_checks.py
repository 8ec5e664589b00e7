"""Checks of a delivery feed: joins that drop loans, repeats, gaps and links.

Each check is a grouping or a join on declared keys; none of them gathers a
loan's rows in one place except through map-side combined aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanpanel.functions.loan import FAILED_MONTH, months_between_firsts, standard_flag
from loanpanel.operators.history import LOAN_KEYS
from loanpanel.operators.validate import validate
from loanpanel.plans.loan_table import JOIN_KEYS
from loanpanel.plans.sinks import lineage_cut
from loanpanel.rules import Layout
from loanpanel.sources.lines import computed_once

MONTHLY_LOAN = ["folder", "quarter", "fileMonthly", "lnId"]


def loans_per_pair(monthly: DataFrame) -> DataFrame:
    """Monthly row count per (pair, performance file, loan)."""
    return monthly.groupBy(*MONTHLY_LOAN).agg(F.count("*").cast("int").alias("n_months"))


def join_static_history(static: DataFrame, monthly: DataFrame) -> DataFrame:
    """Origination rows matched to their loan's history in the paired file."""
    s = static.select(*JOIN_KEYS, "fileStatic", "line_no")
    return s.join(loans_per_pair(monthly), JOIN_KEYS, "inner").select(
        "fileStatic", "line_no", "lnId", "fileMonthly", "n_months"
    )


def loans_without_history(static: DataFrame, monthly: DataFrame) -> DataFrame:
    """Origination rows whose loan has no monthly row in the paired file."""
    keys = monthly.select(*JOIN_KEYS).distinct()
    s = static.select(*JOIN_KEYS, "fileStatic", "line_no", "vintage")
    return s.join(keys, JOIN_KEYS, "left_anti").select(
        "fileStatic", "line_no", "lnId", "vintage", standard_flag(F.col("fileStatic")).alias("standard")
    )


def history_without_loans(static: DataFrame, monthly: DataFrame) -> DataFrame:
    """Loans with monthly rows but no origination row in the paired file."""
    keys = static.select(*JOIN_KEYS).distinct()
    return (
        loans_per_pair(monthly)
        .join(keys, JOIN_KEYS, "left_anti")
        .select("fileMonthly", "lnId", F.col("n_months").cast("bigint").alias("n_rows"))
    )


def duplicate_static_loans(scanned_static: DataFrame, fields: list[str]) -> DataFrame:
    """Loan ids on two or more origination lines, exact repeats told from conflicts."""
    versions = scanned_static.groupBy("lnId", "path", F.array(*fields).alias("_v")).agg(F.count("*").alias("_n"))
    agg = versions.groupBy("lnId").agg(
        F.sum("_n").alias("n_lines"),
        F.countDistinct("path").alias("n_files"),
        F.countDistinct("_v").alias("n_variants"),
    )
    return agg.filter(F.col("n_lines") >= 2).select(
        "lnId",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.col("n_files").cast("bigint").alias("n_files"),
        F.col("n_variants").cast("bigint").alias("n_variants"),
        (F.col("n_variants") == 1).alias("identical"),
    )


def duplicate_history_months(scanned_monthly: DataFrame, perf: Layout, as_of: dt.date) -> DataFrame:
    """Loan months reported more than once in a performance file, with versions.

    Each row's text goes through validation beside its month. Versions are
    counted by grouping first on the whole text, which Spark pre-aggregates
    map-side.
    """
    with_text = scanned_monthly.withColumn("text", F.array(*perf.input_names))
    rows = validate(with_text, perf, as_of, "text")
    versions = rows.groupBy("fileMonthly", "lnId", "month", "text").agg(F.count("*").alias("_n"))
    agg = versions.groupBy("fileMonthly", "lnId", "month").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count("*").cast("bigint").alias("n_variants")
    )
    return agg.filter(F.col("n_rows") >= 2)


def history_gaps(monthly: DataFrame) -> DataFrame:
    """Loans whose distinct valid months skip calendar months."""
    months = monthly.filter(F.col("month") != F.lit(FAILED_MONTH)).select(*LOAN_KEYS, "month").distinct()
    agg = months.groupBy(*LOAN_KEYS).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("n_months")
    )
    span = months_between_firsts(F.col("first_month"), F.col("last_month")) + 1
    out = agg.withColumn("n_missing", (span - F.col("n_months")).cast("bigint"))
    return out.filter(F.col("n_missing") > 0).select(
        *LOAN_KEYS, "first_month", "last_month", F.col("n_months").cast("bigint").alias("n_months"), "n_missing"
    )


def rows_after_payoff(monthly: DataFrame) -> DataFrame:
    """Monthly rows reported after the loan's first zero-balance month.

    The first zero-balance month is the smallest validated month (a failed
    month counts as 1970-01-01) of a row whose zero-balance code is set.

    The rows are first reduced to one per loan and month, combined map-side.
    Only the months after a payoff are joined back to the rows, so a loan with
    a large share of the rows meets no task as a whole.
    """
    months = computed_once(monthly, *LOAN_KEYS, "month", "zb").groupBy(*LOAN_KEYS, "month").agg(
        F.max(~F.col("zb").isin("00", "X")).alias("_paid")
    )
    first = F.min(F.when(F.col("_paid"), F.col("month"))).over(Window.partitionBy(*LOAN_KEYS))
    late = months.withColumn("zb_month", first).filter(F.col("month") > F.col("zb_month")).drop("_paid")
    rows = computed_once(monthly, *LOAN_KEYS, "path", "line_no", "month", "upb")
    return rows.join(late, [*LOAN_KEYS, "month"]).select(
        *LOAN_KEYS, "zb_month", "path", "line_no", "month", "upb"
    )


def harp_refinance_chains(spark: SparkSession, static: DataFrame) -> DataFrame:
    """Follow relief-refinance links from each refinanced loan to its chain's first loan.

    Links are followed one step per round with an equi-join of the open
    chains to the link table; each chain carries the ids it has visited, so
    a cycle stops it and names its smallest id as the root.  Rounds run until
    no chain is open; the lineage is cut every round.
    """
    links = (
        static.filter((F.col("harp") == "Y") & (F.col("preHarpLnId") != ""))
        .groupBy("lnId")
        .agg(F.min("preHarpLnId").alias("target"))
    )
    links = lineage_cut(spark, links)
    present = static.select(F.col("lnId").alias("root_id")).distinct().withColumn("root_present", F.lit(True))
    open_ = links.select(
        F.col("lnId").alias("start"),
        F.col("target").alias("cur"),
        F.lit(1).alias("depth"),
        F.array("lnId").alias("seen"),
    )
    done_parts = []
    while True:
        step = open_.join(links.select(F.col("lnId").alias("cur"), "target"), "cur", "left")
        cycle = F.array_contains("seen", F.col("cur"))
        # A chain ends at an id without a link, or when its current id was seen.
        ended = step.filter(F.col("target").isNull() | cycle)
        cyc_root = F.array_min(F.slice("seen", F.array_position("seen", F.col("cur")).cast("int"), 1 << 30))
        done_parts.append(
            lineage_cut(
                spark,
                ended.select(
                    F.col("start").alias("lnId"),
                    F.when(cycle, cyc_root).otherwise(F.col("cur")).alias("root_id"),
                    F.col("depth").cast("int").alias("depth"),
                ),
            )
        )
        nxt = step.filter(F.col("target").isNotNull() & ~cycle).select(
            "start",
            F.col("target").alias("cur"),
            (F.col("depth") + 1).alias("depth"),
            F.concat("seen", F.array("cur")).alias("seen"),
        )
        open_ = lineage_cut(spark, nxt)
        if open_.isEmpty():
            break
    out = done_parts[0]
    for p in done_parts[1:]:
        out = out.unionByName(p)
    return out.join(present, "root_id", "left").select(
        "lnId", "root_id", "depth", F.coalesce("root_present", F.lit(False)).alias("root_present")
    )


def loan_count_reconciliation(
    manifest: DataFrame, static: DataFrame, monthly: DataFrame, malformed: DataFrame
) -> DataFrame:
    """Loan counts per complete file pair, with every drop explained."""
    pairs = manifest.filter(F.col("static_path").isNotNull() & F.col("monthly_path").isNotNull())
    # One row per loan of a pair, with its origination rows and whether it has monthly rows.
    loans = static.groupBy(*JOIN_KEYS).agg(F.count("*").alias("_rows")).join(
        monthly.select(*JOIN_KEYS).distinct().withColumn("_paid", F.lit(True)), JOIN_KEYS, "full"
    )
    delivered, reported = F.col("_rows").isNotNull(), F.col("_paid").isNotNull()
    counts = loans.groupBy("folder", "quarter").agg(
        F.sum("_rows").alias("static_rows"),
        F.count_if(delivered).alias("static_loans"),
        F.count_if(reported).alias("monthly_loans"),
        F.sum(F.when(reported, F.col("_rows"))).alias("joined_rows"),
        F.sum(F.when(~reported, F.col("_rows"))).alias("static_without_history"),
        F.count_if(~delivered).alias("history_without_static"),
    )
    bad = malformed.groupBy("path").agg(F.count("*").alias("_bad"))
    bad_pairs = (
        pairs.select("folder", "quarter", F.explode(F.array("static_path", "monthly_path")).alias("path"))
        .join(bad, "path", "inner")
        .groupBy("folder", "quarter")
        .agg(F.sum("_bad").alias("malformed"))
    )
    out = pairs.select("folder", "quarter")
    for part in (counts, bad_pairs):
        out = out.join(part, ["folder", "quarter"], "left")
    cols = [
        "static_rows", "static_loans", "monthly_loans", "joined_rows",
        "static_without_history", "history_without_static", "malformed",
    ]
    return out.select("folder", "quarter", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
