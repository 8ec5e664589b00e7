"""Data-quality results: failure counts per loan, per field and per delivery.

Failure flags come from the validated rows' ``failed`` arrays (field names
in field order), never from comparing values with sentinels, because a
sentinel such as -1 can also be a legal value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpanel.functions.paths import name_of, quarter_of
from loanpanel.operators import history as H
from loanpanel.plans.loan_table import JOIN_KEYS, failing_fields
from loanpanel.rules import Layout


def monthly_counts_by_loan(monthly: DataFrame, perf: Layout, keys: list[str]) -> DataFrame:
    """Per loan: row count and the sorted (field, cntFail) of fields that failed."""
    fields = failing_fields(perf)
    return monthly.groupBy(*keys).agg(*H.monthly_failure_aggs(fields)).select(
        *keys, "n_rows", H.monthly_failure_column(fields)
    )


def qa_monthly_counts(monthly: DataFrame, perf: Layout) -> DataFrame:
    """One row per loan and failed field: rows that failed it and the loan's rows."""
    per_loan = monthly_counts_by_loan(monthly, perf, H.LOAN_KEYS)
    return per_loan.select(*H.LOAN_KEYS, "n_rows", F.inline("monthly_counts")).select(
        *H.LOAN_KEYS, "field", "cntFail", "n_rows"
    )


def qa_static_counts(static: DataFrame) -> DataFrame:
    """One row per loan of an origination file and failed field; repeats pool."""
    return (
        static.select("fileStatic", "lnId", F.explode("failed").alias("field"))
        .groupBy("fileStatic", "lnId", "field")
        .agg(F.count("*").cast("int").alias("cntFail"))
    )


def _joined_counts(static: DataFrame, monthly: DataFrame, perf: Layout) -> DataFrame:
    per_loan = monthly_counts_by_loan(monthly, perf, [*JOIN_KEYS, "fileMonthly"])
    return static.select(*JOIN_KEYS, "fileStatic", "line_no", "failed").join(per_loan, JOIN_KEYS, "inner")


def attach_qa(static: DataFrame, monthly: DataFrame, perf: Layout) -> DataFrame:
    """Each joined loan row's static failures and monthly failure counts; never null."""
    j = _joined_counts(static, monthly, perf)
    return j.select(
        "fileStatic",
        "line_no",
        "lnId",
        F.array_sort("failed").alias("static_failed"),
        F.coalesce("monthly_counts", F.array().cast("array<struct<field:string,cntFail:int>>")).alias(
            "monthly_counts"
        ),
    )


def qa_summary(static: DataFrame, monthly: DataFrame, perf: Layout) -> DataFrame:
    """The loan table's ``qa`` and ``allFail`` for each joined loan row."""
    j = _joined_counts(static, monthly, perf)
    qa, all_fail = H.quality_lists()
    return j.select("fileStatic", "line_no", "lnId", qa.alias("qa"), all_fail.alias("allFail"))


def field_failure_rates(static: DataFrame, monthly: DataFrame, orig: Layout, perf: Layout) -> DataFrame:
    """Failed share of rows per layout, file quarter and field, zeros included.

    One aggregation per layout counts the rows and, for every field, those that failed it.
    """
    parts = []
    for layout, rows in ((orig, static), (perf, monthly)):
        names = [r.name for r in layout.rules]
        counts = [F.count_if(F.array_contains("failed", n)).alias(f"n {n}") for n in names]
        per_quarter = rows.groupBy(quarter_of(name_of(F.col("path"))).alias("quarter")).agg(F.count("*").alias("n_rows"), *counts)
        fields = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"n {n}").alias("n_failed")) for n in names])
        parts.append(per_quarter.select(F.lit(layout.name).alias("layout"), "quarter", "n_rows", F.inline(fields)))
    out = parts[0].unionByName(parts[1])
    return out.select("layout", "quarter", "field", "n_rows", "n_failed", (F.col("n_failed") / F.col("n_rows")).alias("fail_share"))


def raw_field_profile(scanned: DataFrame, layout: Layout, rsd: float = 0.01) -> DataFrame:
    """Blanks, approximate distinct values and extremes of every raw field.

    Each line is unfolded into one (field, text) row per field and grouped by
    field; every aggregate combines map-side, so a task sends at most one
    partial result per field.
    """
    names = layout.input_names
    cells = scanned.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("text")) for n in names])).alias("c")
    ).select("c.field", "c.text")
    non_blank = F.when(F.col("text") != "", F.col("text"))
    agg = cells.groupBy("field").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("text") == "").alias("n_blank"),
        F.approx_count_distinct(non_blank, rsd).alias("approx_distinct"),
        F.min(non_blank).alias("min_text"),
        F.max(non_blank).alias("max_text"),
    )
    return agg.select(
        F.lit(layout.name).alias("layout"),
        "field",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_blank").cast("bigint").alias("n_blank"),
        F.col("approx_distinct").cast("bigint").alias("approx_distinct"),
        "min_text",
        "max_text",
    )
