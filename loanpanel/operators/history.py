"""Per-loan aggregates of the validated monthly rows.

Every aggregate here groups by (``fileMonthly``, ``lnId``) and is built from
functions that Spark combines map-side (``max``, ``count``, ``collect_list``)
so that a loan with a huge number of rows is pre-reduced in every task before
the shuffle.  "Last" events are found as the maximum of a struct whose first
field is the month, which needs no window and no sort of a whole loan.

Two predicates pick event rows:

* foreclosure: ``abs(fclLoss) + abs(fclExp) + abs(fclProNet + fclProMi +
  fclProMw) != 0`` in double arithmetic; sentinels take part;
* modification: ``modTLoss != 0 or modCLoss != 0 or stepMod = 'Y'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanpanel.functions.loan import FAILED_MONTH
from loanpanel.sources.lines import computed_once

LOAN_KEYS = ["fileMonthly", "lnId"]

# Fields of one history element, in the order that also breaks ties
# between rows of the same month.
HISTORY_FIELDS = [
    "month", "upb", "dq", "reo", "age", "rTermLgl", "mod", "zb", "curRate", "defrl",
    "payPl", "dqDis", "intUpb", "accrInt", "eLtv", "bap",
]

# Foreclosure amounts in the order that breaks ties between rows of one month.
FCL_AMOUNTS = [
    "fclProNet", "fclProMi", "fclProMw", "fclExp", "fclLExp", "fclPExp", "fclTaxes", "fclMExp", "fclLoss",
]

TERMINAL_FIELDS = ["lpDt", "defectDt", "zbDt", "zbUpb"]


def _double(name: str) -> Column:
    return F.col(name).cast("double")


def is_foreclosure() -> Column:
    d = _double
    return (
        F.abs(d("fclLoss")) + F.abs(d("fclExp")) + F.abs(d("fclProNet") + d("fclProMi") + d("fclProMw"))
    ) != 0


def is_modification() -> Column:
    return (F.col("modTLoss") != 0) | (F.col("modCLoss") != 0) | (F.col("stepMod") == "Y")


def history_struct() -> Column:
    return F.struct(*[F.col(c) for c in HISTORY_FIELDS])


def history_agg() -> Column:
    """Month-ordered history; ties break on the remaining fields."""
    return F.sort_array(F.collect_list(history_struct())).alias("monthly")


def terminal_aggs() -> list[Column]:
    return [F.max(c).alias(c) for c in TERMINAL_FIELDS]


def _foreclosure() -> Column:
    return F.when(is_foreclosure(), F.struct(F.col("month"), *[F.col(c) for c in FCL_AMOUNTS]))


def foreclosure_agg() -> Column:
    return F.max(_foreclosure()).alias("_fcl")


def last_foreclosures(monthly: DataFrame, keys: list[str], *maxima: str) -> DataFrame:
    """Month and amounts of each loan's last foreclosure row, and its greatest values of the columns ``maxima``.

    Spark sorts the rows whose greatest struct it looks for. Few rows are
    foreclosures, so grouping by these first, by hash, leaves about one row per
    loan to sort instead of its whole history.
    """
    greatest = [F.max(c).alias(c) for c in maxima]
    events = monthly.select(*keys, _foreclosure().alias("_event"), *maxima).groupBy(*keys, "_event").agg(F.count("*"), *greatest)
    return events.groupBy(*keys).agg(F.max("_event").alias("_fcl"), *greatest).select(*keys, *foreclosure_columns(), *maxima)


def foreclosure_columns() -> list[Column]:
    """Month and amounts of the last foreclosure row; 1970-01-01 and zeros if none."""
    return [F.coalesce(F.col("_fcl.month"), F.lit(FAILED_MONTH)).alias("fclMonth")] + [
        F.coalesce(F.col(f"_fcl.{c}"), F.lit(0).cast("float")).alias(c) for c in FCL_AMOUNTS
    ]


def modification_agg() -> Column:
    ev = F.struct(F.col("month").alias("modMonth"), F.col("modCLoss"), F.col("stepMod"))
    return F.sort_array(F.collect_list(F.when(is_modification(), ev))).alias("mod")


def modification_total_agg() -> Column:
    return F.max(F.when(is_modification(), F.struct(F.col("month"), F.col("modTLoss")))).alias("_modt")


def modification_total_column() -> Column:
    """Total loss of the last modification event, even when 0; 0 without one."""
    return F.coalesce(F.col("_modt.modTLoss"), F.lit(0).cast("float")).alias("modTLoss")


def collect_history(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy(*LOAN_KEYS).agg(history_agg())


def numbered_history(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Monthly rows with ``pos``, their 1-based place in the loan's history.

    A place is the number of rows in earlier months plus the place within the
    month, so no task sorts or holds more than one month of a loan.
    """
    rows = computed_once(monthly, *keys, *HISTORY_FIELDS)
    earlier = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    per_month = computed_once(monthly, *keys, "month").groupBy(*keys, "month").agg(F.count("*").alias("_n"))
    before = per_month.select(*keys, "month", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*keys, "month").orderBy(*HISTORY_FIELDS))
    placed = rows.withColumn("_within", within).join(before, [*keys, "month"])
    return placed.select(*keys, (F.col("_before") + F.col("_within")).cast("int").alias("pos"), *HISTORY_FIELDS)


def terminal_values(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy(*LOAN_KEYS).agg(*terminal_aggs())


def foreclosure_resolution(monthly: DataFrame) -> DataFrame:
    return last_foreclosures(monthly, LOAN_KEYS)


def modification_events(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy(*LOAN_KEYS).agg(modification_agg())


def modification_total_loss(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy(*LOAN_KEYS).agg(modification_total_agg()).select(*LOAN_KEYS, modification_total_column())


def monthly_failure_aggs(fields: list[str]) -> list[Column]:
    """Row count and, per field, the number of rows that failed it."""
    return [F.count("*").cast("int").alias("n_rows")] + [
        F.count_if(F.array_contains("failed", f)).cast("int").alias(f"_fail_{f}") for f in fields
    ]


def monthly_failure_column(fields: list[str]) -> Column:
    """(field, cntFail) of the fields that failed at least once, sorted by field."""
    items = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_fail_{f}").alias("cntFail")) for f in fields])
    return F.array_sort(F.filter(items, lambda x: x["cntFail"] > 0)).alias("monthly_counts")


def failed_names_agg() -> Column:
    """Names of the failed fields of all rows, for loans whose rows are collected anyway; most rows have none."""
    return F.flatten(F.collect_list(F.when(F.size("failed") > 0, F.col("failed")))).alias("_failed_names")


def failed_names_column() -> Column:
    """What ``monthly_failure_column`` gives, from the collected names."""
    count = lambda f: F.size(F.filter("_failed_names", lambda x: x == f))
    items = F.transform(F.array_distinct("_failed_names"), lambda f: F.struct(f.alias("field"), count(f).alias("cntFail")))
    return F.array_sort(items).alias("monthly_counts")


def quality_lists() -> tuple[Column, Column]:
    """``qa`` and ``allFail`` of a loan row that has ``failed``, ``monthly_counts`` and ``n_rows``.

    ``qa`` lists the failed origination fields with a count of 1, then the
    monthly fields with the number of rows that failed. ``allFail`` names the
    first, then the monthly fields that failed in every row.
    """
    static_failed = F.array_sort("failed")
    once = F.transform(static_failed, lambda f: F.struct(f.alias("field"), F.lit(1).alias("cntFail")))
    always = F.filter("monthly_counts", lambda q: q["cntFail"] == F.col("n_rows"))
    return F.concat(once, F.col("monthly_counts")), F.concat(static_failed, F.transform(always, lambda q: q["field"]))


def loan_months(monthly: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per loan and valid month: the month's report and flags over its rows.

    The report is the last history element of that month (the greatest
    element in history order).  Failed months are left out.  This is the grain
    of all book-level analytics; it has at most one row per calendar month of
    a loan, however many restated rows the feed holds.
    """
    keys = keys or LOAN_KEYS
    rows = computed_once(monthly, *keys, *HISTORY_FIELDS, "modTLoss", "modCLoss", "stepMod")
    valid = rows.filter(F.col("month") != F.lit(FAILED_MONTH))
    return valid.groupBy(*keys, "month").agg(
        F.max(history_struct()).alias("report"),
        F.count("*").alias("n_rows"),
        F.max((F.col("dq") >= 3).cast("int")).alias("any_dq3"),
        F.max(((F.col("dq") >= 3) | (F.col("reo") == "Y")).cast("int")).alias("any_serious"),
        F.max(((F.col("dq") == 0) & (F.col("reo") == "N")).cast("int")).alias("any_current"),
        F.max(is_modification().cast("int")).alias("any_mod"),
        F.max(
            (((F.col("dq") >= 3) | (F.col("reo") == "Y")) & (F.col("dqDis") != "Y")).cast("int")
        ).alias("any_serious_not_disaster"),
        F.count_if(F.col("dq") >= 3).alias("n_dq3"),
    )
